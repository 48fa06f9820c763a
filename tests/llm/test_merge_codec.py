"""Token ids by merge queries, against the tiktoken library on whole and odd texts."""

import base64
import os
import random

import tiktoken

from flatcast.llm.merge_codec import WORD_PATTERN, encode_and_decode
from flatcast.llm.queries import tokenizer_path

RANKS = tokenizer_path("byte_bpe_50k.tiktoken")


def library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def compare(spark, texts):
    docs = spark.createDataFrame([(k, t, [k], b"x") for k, t in enumerate(texts)], "doc_id long, text string, ids array<int>, decoded binary")
    found = {r["doc_id"]: r for r in encode_and_decode(docs, RANKS).collect()}
    encoding = library()
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        assert found[k]["ids"] == encoding.encode_ordinary(text or ""), text
        assert bytes(found[k]["decoded"]) == (text or "").encode()


def test_odd_texts(spark):
    # Made-up texts: runs that overlap with themselves, unbroken letters, unusual spaces, special strings.
    letters = random.Random(1)
    unbroken = "".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    digits = "".join(letters.choices("0123456789", k=1_500))
    texts = [None, "", " ", "\n\n \t x", "a" * 9_999, "=" * 5_000 + "ab" * 3_000, unbroken, digits]
    texts += ["<|endoftext|> it's WE'LL 12,5 €", "日本語 naïve 　\x1c x", "same text", "same text", "👩‍👩‍👧 ñ̃"]
    compare(spark, texts)
    assert encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0


def test_random_texts(spark):
    signs = random.Random(2)
    alphabet = "aabcdeeehilnorstu THE  \n\t'.,-_01289éñß中 \U0001f600"
    compare(spark, ["".join(signs.choices(alphabet, k=signs.randrange(80))) for _ in range(3_000)])


def test_documents_come_back_whole(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    compare(spark, [r["text"] for r in docs])
