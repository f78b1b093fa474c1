"""From raw documents to token ids: drop poor texts, near duplicates and benchmark leaks, mask secrets, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.llm.bpe import encode_documents
from streetpulse.llm.buckets import sent_if_small
from streetpulse.llm.contamination import find_items
from streetpulse.llm.credentials import mask_secrets
from streetpulse.llm.minhash import near_duplicates
from streetpulse.llm.quality import THRESHOLD, with_quality
from streetpulse.session import scratch_path, shared_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(sent_if_small(dropped.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    score = max(docs.columns, key=len) + "_score"  # no column has this name
    scored = with_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), column=score)
    return scored.where(F.col(score) >= THRESHOLD).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all others."""
    shared_dir(spark)
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    shared_dir(spark)
    return _without(docs, find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by their kind in square brackets."""
    shared_dir(spark)
    return mask_secrets(docs)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return encode_documents(docs, decode=True)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_credentials),
    ("token_ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written below the shared folder and read again."""
    path = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
