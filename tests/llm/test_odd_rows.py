"""Every text operator on null, empty, long and repeated rows, an empty table, and columns with clashing names."""

import os

import pytest

import corpus_pipeline
from flatcast.llm.exact_dedup import text_copies
from flatcast.llm.language_id import identify_languages
from flatcast.llm.mixing import mix_documents, mix_sizes
from flatcast.llm.near_dedup import near_duplicates
from flatcast.llm.pseudonyms import with_pseudonyms
from flatcast.llm.quality_rules import passing_documents, quality_report
from flatcast.llm.queries import HOST_RULES, tokenizer_path
from flatcast.llm.sentencepiece_codec import encode_documents
from flatcast.llm.token_counts import token_counts
from flatcast.llm.token_files import read_token_files, write_token_files
from flatcast.llm.url_filter import judge_urls
from flatcast.session import run_folder
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, id long, size int, name string, digest string, kept boolean"
LONG = "eine lange Zeile ohne Ende " * 20_000


@pytest.fixture(scope="module")
def rows():
    # Made-up texts for the test: null, empty, blank, long, equal and repeated ones.
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, LONG), (5, "the cat sat on the mat"), (6, "the cat sat on the mat")]
    texts += [(7, "a b"), (7, "a b"), (None, "no id here"), (8, "x" * 50_000), (9, "naïve 日本語 \x1c <|endoftext|> z")]
    return [(i, t, None if k % 3 else "de", None if k % 4 else "web", 1, 2, "n", "d", None) for k, (i, t) in enumerate(texts)]


def tokens_in_files(docs):
    folder = run_folder(docs.sparkSession, "test")
    write_token_files(docs, folder, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(docs.sparkSession.read.parquet(folder))


OPERATORS = {
    "urls": lambda d: judge_urls(d, HOST_RULES, "doc_id", "text"),
    "near copies": near_duplicates,
    "quality": quality_report,
    "token files": tokens_in_files,
    "mix": lambda d: mix_sizes(d, [5, 2, 1]),
    "token counts": lambda d: token_counts(d, tokenizer_path("byte_bpe_50k.json")),
    "pieces": lambda d: encode_documents(d, tokenizer_path("piece_bpe_32k.model")),
    "exact copies": text_copies,
    "languages": lambda d: identify_languages(d, F.lit(True)),
    "pseudonyms": lambda d: with_pseudonyms(d, "k"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(spark, rows, name):
    docs = spark.createDataFrame(rows, COLUMNS)
    found = sorted(str(r["doc_id"]) for r in OPERATORS[name](docs).collect())
    assert found == sorted(str(r[0]) for r in rows)
    assert OPERATORS[name](spark.createDataFrame([], COLUMNS)).count() == 0


def test_stages_keep_columns_and_survive_an_empty_table(spark, rows):
    for data in (rows, []):
        docs = spark.createDataFrame(data, COLUMNS)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, "")
            assert out.columns == docs.columns
            out.count()


def test_documents_return_as_often_as_the_mix_takes_them(spark):
    docs = spark.createDataFrame([(k, "w " * (k % 5 + 1), f"s{k % 3}") for k in range(300)], "doc_id long, text string, source string")
    times = {r["doc_id"]: r["times"] for r in mix_sizes(docs, [5, 2, 1]).collect()}
    copies = {r["doc_id"]: r["count"] for r in mix_documents(docs, [5, 2, 1]).groupBy("doc_id").count().collect()}
    assert copies == {k: v for k, v in times.items() if v}


def test_passing_documents_are_those_reported_as_kept(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r[0] for r in quality_report(docs).where("kept").select("doc_id").collect()}
    assert kept == {r[0] for r in passing_documents(docs).select("doc_id").collect()}
    assert 0 < len(kept) < docs.count()
