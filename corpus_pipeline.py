"""Prepares a text corpus for training: drops toxic, repeated and benchmark texts, masks personal data, encodes the rest.

Each stage takes the session, the documents its predecessor kept and the folder of the
given tables.  All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.llm import bpe, decontaminate, neardup, pii, toxicity
from monokey.llm.texts import stored


def _rows(docs: DataFrame) -> DataFrame:
    """Texts with their whole row as id, so that a text's result comes back with the row and needs no join."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity classifier rates below one half."""
    weights = toxicity.learn_weights(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.toxic_scores(_rows(docs), weights, "row").filter("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates; rows without an id all stay."""
    groups = neardup.near_duplicates(docs)
    extra = stored(groups.filter("component_id != doc_id").select("doc_id").distinct(), "repeated-documents")
    return docs.join(F.broadcast(extra) if extra.count() <= neardup.SENT_IDS else extra, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of which less than one word in twenty lies in a benchmark passage."""
    found = decontaminate.overlaps(_rows(docs), spark.read.parquet(f"{tables}/benchmark.parquet"), "row")
    return found.filter(~decontaminate.is_contaminated()).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents (little-endian, four bytes each) and their number."""
    encoded = bpe.encode(docs.select(F.struct("doc_id", "lang", "source").alias("row"), "text"), bpe.tokenizer_spec(), "row")
    return encoded.select("row.*", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_texts", drop_benchmark_texts),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
