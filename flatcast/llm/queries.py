"""The text operators applied to whole tables, one function for each job.

Each function takes a session and the folder that holds the tables.  Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names,
unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast.llm.exact_dedup import text_copies
from flatcast.llm.language_id import identify_languages
from flatcast.llm.lexical_search import search_documents
from flatcast.llm.merge_codec import encode_and_decode
from flatcast.llm.mixing import mix_sizes
from flatcast.llm.near_dedup import near_duplicates
from flatcast.llm.pseudonyms import with_pseudonyms
from flatcast.llm.quality_rules import quality_report
from flatcast.llm.sentencepiece_codec import encode_documents
from flatcast.llm.token_counts import token_counts
from flatcast.llm.token_files import read_token_files, write_token_files
from flatcast.llm.url_filter import HostRule, judge_urls
from flatcast.llm.whitening import whiten
from flatcast.session import run_folder

HOST_RULES = (
    HostRule("block", "net/"),
    HostRule("allow", "example.net/en/"),
    HostRule("block", "example.com/de/"),
    HostRule("allow", "org/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOKEN_LIMIT = 1024
# For trying out only: pseudonyms are as safe as their key.
EXAMPLE_KEY = "example key"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def judge_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Which crawled pages to keep, by host rules and character models of their URLs."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), HOST_RULES)


def find_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(_documents(spark, tables), width=3, percent=85)


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it is kept."""
    return quality_report(_documents(spark, tables))


def store_token_ids(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents into token files, and list where each one lies in them."""
    folder = run_folder(spark, "token-files")
    write_token_files(_documents(spark, tables), folder, tokenizer_path("byte_bpe_50k.json", tokenizers))
    return read_token_files(spark.read.parquet(folder))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mix_sizes(_documents(spark, tables), SOURCE_WEIGHTS)
    return mixed.withColumn("taken", F.col("size") * F.col("times"))


def count_document_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 1,024."""
    return token_counts(_documents(spark, tables), tokenizer_path("byte_bpe_50k.json", tokenizers), TOKEN_LIMIT)


def encode_pieces(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of each document, checked by decoding them."""
    return encode_documents(_documents(spark, tables), tokenizer_path("piece_bpe_32k.model", tokenizers))


def find_exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with equal texts, and which one stays."""
    return text_copies(_documents(spark, tables))


def identify_document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return identify_languages(_documents(spark, tables), learn=fold != 2)


def hide_personal_values(spark: SparkSession, tables: str, key: str = EXAMPLE_KEY) -> DataFrame:
    """All documents with mail addresses, phone and card numbers, IP addresses and dates under pseudonyms."""
    return with_pseudonyms(_documents(spark, tables), key)


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings along their four main components, each with variance 1."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"), components=4)


def encode_merged_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    encoded = encode_and_decode(_documents(spark, tables), tokenizer_path("byte_bpe_50k.tiktoken", tokenizers))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def search_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search_documents(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"), top=50)
