"""Turn raw documents into a mixed, deduplicated and encoded training corpus.

Low-quality documents go first, then exact and near copies, so that later
stages handle less and source sizes are counted on what is really left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatcast.llm.exact_dedup import without_copies
from flatcast.llm.mixing import mix_documents
from flatcast.llm.near_dedup import without_near_copies
from flatcast.llm.quality_rules import passing_documents
from flatcast.llm.queries import SOURCE_WEIGHTS, tokenizer_path
from flatcast.llm.sentencepiece_codec import encode_documents
from flatcast.session import run_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return passing_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_copies(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", filter_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_by_weight),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a folder after all stages; each stage's result is written before the next reads it."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        part = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(part)
        docs = spark.read.parquet(part)
    return docs
