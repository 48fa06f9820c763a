"""Text operators against brute force, the tokenizer libraries, exact round trips and held-out accuracy."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatcast.llm import queries
from flatcast.llm.components import connected_components
from flatcast.llm.near_dedup import CHUNK_VALUES, CHUNKS, candidate_links, near_duplicates, shingle_set
from flatcast.llm.pseudonyms import permute, with_pseudonyms
from flatcast.llm.sentencepiece_codec import PieceCodec
from flatcast.llm.token_files import WaveletMatrix, count_in_files, find_in_files, read_places, write_token_files
from flatcast.llm.url_filter import HostRule, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r[0]: r[1] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def by_id(frame, key="doc_id"):
    return {r[key]: r.asDict() for r in frame.collect()}


def test_quality_measures(spark, tables, texts):
    for doc, got in by_id(queries.judge_quality(spark, tables)).items():
        words = WORD.findall(texts[doc])
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts, covered = Counter(windows), set()
        for k, window in enumerate(windows):
            if counts[window] > 1:
                covered.update(range(k, k + 5))
        lines = [line for line in texts[doc].split("\n") if WORD.search(line)]
        assert (got["n_words"], got["word_chars"]) == (len(words), sum(map(len, words)))
        assert (got["n_symbols"], got["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", texts[doc])), len(lines) - len(set(lines)))
        assert got["n_repeat_words"] == len(covered)
        assert got["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_exact_copies(spark, tables, texts):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[text].append(doc)
    for doc, got in by_id(queries.find_exact_copies(spark, tables)).items():
        same = groups[texts[doc]]
        assert (got["keep_id"], got["group_size"], got["kept"]) == (max(same), len(same), doc == max(same))
        assert got["text_sha256"] == hashlib.sha256(texts[doc].encode()).hexdigest()


def test_exact_copies_of_many_blocks(spark):
    from flatcast.llm.exact_dedup import BLOCK_CHARS, text_copies

    # Made-up long texts: two equal pairs, and one that differs in its last character only.
    long = "".join(chr(97 + k % 23) for k in range(5 * BLOCK_CHARS))
    rows = [(1, long), (2, long), (3, long[:-1] + "!"), (4, long[: 3 * BLOCK_CHARS]), (5, long[: 3 * BLOCK_CHARS])]
    got = by_id(text_copies(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {k: v["keep_id"] for k, v in got.items()} == {1: 2, 2: 2, 3: 3, 4: 5, 5: 5}


def linked_groups(texts, width, percent):
    """The smallest reachable id of each document, by comparing all pairs."""
    sets = {doc: shingle_set(text, width) for doc, text in texts.items()}
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_near_copies(spark, tables, texts):
    got = by_id(queries.find_near_copies(spark, tables))
    assert {k: (v["n_shingles"], v["component_id"]) for k, v in got.items()} == linked_groups(texts, 3, 85)


def test_large_family_is_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("flatcast.llm.near_dedup.BLOCK_DOCUMENTS", 7)
    random = np.random.default_rng(3)
    base = [f"w{k}" for k in range(60)]
    texts = {}
    for doc in range(60):
        words = list(base)
        for place in random.integers(0, 60, random.integers(0, 6)):
            words[place] = f"x{doc}"
        texts[doc] = " ".join(words)
    got = by_id(near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 85))
    assert {k: (v["n_shingles"], v["component_id"]) for k, v in got.items()} == linked_groups(texts, 3, 85)


def test_near_signatures_are_linked_whatever_else_shares_their_key(spark, monkeypatch):
    monkeypatch.setattr("flatcast.llm.near_dedup.KEY_MEMBERS", 2)

    def signature(*values):
        """Equal to all others in the first chunk; every other chunk begins with `values` and goes on with zeros."""
        rows = np.zeros((CHUNKS, CHUNK_VALUES), "<u2")
        rows[1:, : len(values)] = values
        return bytearray(rows.tobytes())

    # 10 and 11 are near each other, and 20 to 22 are a chain whose ends are far apart; only the first chunk gives common keys.
    rows = [(k, signature(*[100 + k] * CHUNK_VALUES)) for k in (1, 2, 3, 4)]
    pair = [(10, signature(10, *[50] * (CHUNK_VALUES - 1))), (11, signature(50, 11, *[50] * (CHUNK_VALUES - 2)))]
    chain = [(20, signature()), (21, signature(7, 7)), (22, signature(7, 7, 7, 7))]
    for found, near in ((rows + pair + chain, {(10, 11), (20, 21), (21, 22)}), (chain, {(20, 21), (21, 22)})):
        links = candidate_links(spark.createDataFrame(found, "id long, signature binary")).collect()
        assert {tuple(sorted(link)) for link in links} == near


def test_pairs_at_the_default_similarity_rarely_miss_every_key():
    same = 0.8
    met = same**CHUNK_VALUES + CHUNK_VALUES * (1 - same) * same ** (CHUNK_VALUES - 1)
    assert (1 - met) ** CHUNKS < 1e-5


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


def test_token_counts_and_files(spark, tables, texts):
    import tokenizers

    model = tokenizers.Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    counts, files, start = by_id(queries.count_document_tokens(spark, tables)), by_id(queries.store_token_ids(spark, tables)), 0
    for doc in sorted(texts):
        ids = model.encode(texts[doc], add_special_tokens=False).ids
        assert (counts[doc]["n_bytes"], counts[doc]["n_tokens"]) == (len(texts[doc].encode()), len(ids))
        stored = np.array([*ids, 0], "<u4")
        assert (files[doc]["start"], files[doc]["n_tokens"], files[doc]["ids_crc32"]) == (start, len(stored), crc32(stored.tobytes()))
        start += len(stored)


def test_token_files_are_searched_without_unpacking_them(spark, tables, texts, tmp_path):
    import tokenizers

    path = queries.tokenizer_path("byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet").repartition(3), f"{tmp_path}/files", path)
    files = spark.read.parquet(f"{tmp_path}/files")
    encoded = tokenizers.Tokenizer.from_file(path).encode_batch([texts[doc] for doc in sorted(texts)], add_special_tokens=False)
    ids = np.concatenate([[*e.ids, 0] for e in encoded])
    often, rare = np.bincount(ids).argmax(), ids.max()
    asked = [0, int(often), int(rare), 60_000]
    assert {r["token"]: r["n"] for r in count_in_files(files, asked).collect()} == {t: (ids == t).sum() for t in asked}
    places = {(t, int(at)) for t in asked for at in np.flatnonzero(ids == t)}
    assert sorted(map(tuple, find_in_files(files, asked).collect())) == sorted(places)
    some = [0, 1, len(ids) // 2, len(ids) - 1, len(ids), 1]
    assert {r["place"]: r["token"] for r in read_places(files, some).collect()} == {k: ids[k] for k in some if k < len(ids)}


@pytest.mark.parametrize("length", [1, 512, 3000, 20_000])
def test_wavelet_matrix_answers_like_an_array(length):
    ids = np.random.default_rng(1).choice([0, 3, 3, 700, 50_000, 50_256], length).astype(np.uint32)
    matrix = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.from_bytes(*matrix.to_bytes(), len(ids), len(matrix.planes))
    assert (matrix.decode() == ids).all()
    places = [k for k in (0, 511, 512, length - 1) if k < length]
    assert [matrix.access(k) for k in places] == ids[places].tolist()
    for token in (0, 3, 4, 50_256, 1 << 20):
        assert matrix.count(token, 100, 2100) == (ids[100:2100] == token).sum()
        assert [at for some in matrix.find(token) for at in some] == np.flatnonzero(ids == token).tolist()


def test_pieces_equal_the_library(texts):
    import sentencepiece

    path = queries.tokenizer_path("piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), PieceCodec(path)
    samples = [*texts.values(), "", " ", "  a   b ", "\n\n x\n", "日本語 テキスト😀😀 x", "a" * 60, "▁▁ a▁b", "snake_case(x);\n\tend"]
    found = [np.frombuffer(data, np.int32).tolist() for data in codec.encode(samples)]
    assert found == library.encode(samples)
    assert [codec.decode(ids) for ids in found] == library.decode(found)


def test_unigram_pieces_have_the_best_score(tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as pb

    # A tiny made-up vocabulary with fixed scores.
    model = pb.ModelProto()
    model.trainer_spec.model_type = pb.TrainerSpec.UNIGRAM
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    for piece, score in {"▁": -3, "a": -2, "b": -2.5, "ab": -3.1, "▁a": -2.2, "ba": -2.7, "bab": -4.9, "▁ab": -4.4}.items():
        model.pieces.add(piece=piece, score=score)
    path = tmp_path / "tiny.model"
    path.write_bytes(model.SerializeToString())
    samples = ["abab baba", "aabbab", "b ab", "axxb", ""]
    found = [np.frombuffer(data, np.int32).tolist() for data in PieceCodec(str(path)).encode(samples)]
    assert found == sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(samples)


def test_held_out_languages(spark, tables):
    labels = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = queries.identify_document_languages(spark, tables).where("held_out and lang_pred <> 'und'").join(labels, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_mix_meets_its_targets(spark, tables):
    rows = queries.mix_sources(spark, tables).collect()
    assert rows == queries.mix_sources(spark, tables).collect() or sorted(rows) == sorted(queries.mix_sources(spark, tables).collect())
    taken, target, most = Counter(), {}, Counter()
    for r in rows:
        key = (r["source_size"], r["target"])
        taken[key] += r["taken"]
        target[key] = r["target"]
        most[key] = max(most[key], r["size"])
        assert r["taken"] <= 3 * r["size"]
    assert all(abs(taken[k] - target[k]) <= most[k] for k in target)
    assert sum(target.values()) == pytest.approx(sum(k[0] for k in target))


def test_targets_stop_at_three_times_a_source(spark):
    from flatcast.llm.mixing import source_targets

    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 20)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(sizes, [5, 2, 1]).collect()}
    # a and the unnamed source are filled three times; b and c share the other 1,940 by 2 to 1.
    assert got == pytest.approx({"a": 30, None: 60, "b": 1940 * 2 / 3, "c": 1940 / 3})


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal values for the test.
    text = "Pay 4111 1111 1111 1111 or 4111-1111-1111-1111, call +1 (743) 555-3824, mail jo.doe7@x.example.com, born 1984-02-29."
    rows = [(1, text), (2, "host 10.0.0.255 not 10.0.0.256, card 4111111111111112 is invalid, 2023-02-30 too"), (3, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(with_pseudonyms(frame, "key"))
    new = got[1]["text"]
    assert got[1]["n_replaced"] == 5 and re.sub(r"\d", "9", new[:60]) == re.sub(r"\d", "9", text[:60])
    cards = re.findall(r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", new)
    assert cards[0].replace(" ", "") == cards[1].replace("-", "") != "4111111111111111"
    assert not any(part in new for part in ("4111", "555-3824", "jo.doe7", "1984-02-29")) and "@x.example.com" in new
    assert got[2]["n_replaced"] == 1 and "10.0.0.255" not in got[2]["text"]
    assert all(part in got[2]["text"] for part in ("10.0.0.256", "4111111111111112", "2023-02-30"))
    assert got[3] == {"doc_id": 3, "text": None, "n_replaced": 0}
    assert by_id(with_pseudonyms(frame, "other"))[1]["text"] != new


def test_phone_numbers_in_short_groups(spark):
    # Made-up phone numbers for the test.
    numbers = ["+45 12 34 56 78", "+47 22 12 34 56", "+33 6 12 34 56 78"]
    rows = [(k, f"call {n} now") for k, n in enumerate(numbers)] + [(k + 10, f"call {n} now, room 123") for k, n in enumerate(numbers)]
    got = by_id(with_pseudonyms(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    for k, number in enumerate(numbers):
        assert got[k]["n_replaced"] == 1 and number not in got[k]["text"]
        assert got[k + 10]["text"] == got[k]["text"] + ", room 123"


def test_cards_beside_other_numbers(spark):
    # Made-up texts around a card number for tests.
    texts = ["4111 1111 1111 1111", "4111 1111 1111 1111 12/27", "4111111111111111 123", "2 4111111111111111"]
    got = by_id(with_pseudonyms(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    card = got[0]["text"]
    plain = card.replace(" ", "")
    assert plain != "4111111111111111"
    assert [got[k]["text"] for k in (1, 2, 3)] == [f"{card} 12/27", f"{plain} 123", f"2 {plain}"]


def test_values_in_other_usual_forms(spark):
    # Made-up personal values for the test.
    texts = [
        "Order 2024 4111 1111 1111 1111", "ref 12345 4111 1111 1111 1111", "4111 1111 1111 1111 5500 0000 0000 0004",
        "743 555 3824", "0043 1 5880 1234", "+43 1 5880 1234", "ünï@example.com", "4111 1111 1111 1111 2024-02-29",
    ]
    got = by_id(with_pseudonyms(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    new = [got[k]["text"] for k in range(len(texts))]
    card = new[0][-19:]
    assert card != texts[0][-19:] and new[0] == f"Order 2024 {card}" and new[1] == f"ref 12345 {card}"
    assert new[2].startswith(card) and not new[2].endswith("5500 0000 0000 0004")
    assert new[7].startswith(card) and not new[7].endswith("2024-02-29")
    assert new[3] != texts[3] and new[4] != texts[4] and new[4][4:] == new[5][3:]
    assert re.fullmatch(r"\w{3}@example\.com", new[6]) and new[6] != texts[6]
    assert [got[k]["n_replaced"] for k in range(len(texts))] == [1, 1, 2, 1, 1, 1, 1, 2]


def test_no_valid_card_number_is_left(spark):
    """Every number that passes the check digit is replaced, in made-up texts of random numbers."""
    rng = random.Random(5)
    number = lambda: "".join(rng.choice("0123456789") for _ in range(rng.choice((1, 2, 3, 4, 4, 4, 5, 6, 13, 16, 21))))
    texts = [" ".join(rng.choice((number, number, number, lambda: "and"))() for _ in range(rng.randrange(1, 40))) for _ in range(600)]
    texts.append(" ".join(["7"] * 20_000))
    got = by_id(with_pseudonyms(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))

    def valid(digits: str) -> bool:
        doubled = (int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0

    n_cards = 0
    for doc, text in enumerate(texts):
        words, cards = [(m.start(), m.end()) for m in re.finditer(r"\S+", text)], []
        for first, (begin, _) in enumerate(words):
            spans = [(begin, end) for _, end in words[first : first + 19]]
            digits = {(b, e): text[b:e].replace(" ", "") for b, e in spans}
            cards += [span for span in spans if digits[span].isdigit() and valid(digits[span])]
        changed = [(b, e) for b, e in cards if got[doc]["text"][b:e] != text[b:e]]
        # A number can keep its digits only where one that begins before it was replaced and shares a part with it.
        assert all(any(b <= begin < e for b, e in changed) for begin, _ in cards)
        n_cards += len(cards)
    assert n_cards > 300


def test_plans_do_not_show_the_key(spark, capsys):
    hidden = with_pseudonyms(spark.createDataFrame([(1, "call 743 555 3824")], "doc_id long, text string"), "made-up secret")
    hidden.collect()
    hidden.explain("extended")
    hidden.explain("formatted")
    shown = capsys.readouterr().out
    assert "Physical Plan" in shown and "made-up secret" not in shown


def test_permutation_is_one_to_one(spark):
    values = F.array((F.col("id") % 17).cast("int"), (F.col("id") / 17).cast("int"))
    moved = spark.range(17 * 43).select(permute(values, F.array(F.lit(17), F.lit(43)), F.lit("key"), "test").alias("v"))
    assert moved.distinct().count() == 17 * 43
    assert moved.where("v[0] between 0 and 16 and v[1] between 0 and 42").count() == 17 * 43


def test_url_rules_and_models(spark):
    rules = [HostRule("block", "bad.com/"), HostRule("allow", "good.com/"), HostRule("allow", "bad.com/docs/")]
    rows = [(k, f"https://w{k}.bad.com/casino-win-{k}") for k in range(200)]
    rows += [(1000 + k, f"https://w{k}.good.com/science/paper{k}") for k in range(200)]
    rows += [(1, "http://BAD.com/docs/x?q"), (2, "https://notbad.com/casino-win-7"), (3, "https://other.org/science/paper5"), (4, None)]
    rows = [(k + 10_000 * (k < 1000 and "//w" not in (u or "")), u) for k, u in rows]
    got = by_id(judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules), "page_id")
    assert (got[10_001]["host"], got[10_001]["path"], got[10_001]["rule"]) == ("bad.com", "/docs/x", "bad.com/docs/")
    assert [got[k]["verdict"] for k in (10_001, 5, 1005)] == ["allow", "block", "allow"]
    assert [(got[k]["rule"], got[k]["verdict"]) for k in (10_002, 10_003)] == [(None, "block"), (None, "allow")]
    assert (got[10_004]["host"], got[10_004]["path"], got[10_004]["verdict"]) == ("", "", "allow")


