"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder) and returns documents again; ``run`` writes every
stage's result to the shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.joins import join_small
from riskstream.llm.language import identify, train
from riskstream.llm.leaks import find_leaks
from riskstream.llm.mixing import mix_sources
from riskstream.llm.near_copies import near_copy_classes
from riskstream.llm.secrets import mask_secrets
from riskstream.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language isn't recognised: null or letterless text, and text that
    is like none of the languages learned."""
    model = train(docs)
    return docs.withColumn("_language", identify(model, F.col("text"))).where("_language.accepted").select(*docs.columns)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those in ``ids`` (doc_id), which are usually few."""
    return join_small(docs, ids.distinct().checkpoint(), "doc_id", "left_anti").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    classes = near_copy_classes(docs)
    return _without(docs, classes.where("doc_id > class_id").select("doc_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets that look live; ``n_chars`` follows the text."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, numbered by ``copy`` from 1.

    A column ``copy`` that the documents have is replaced; other columns are kept."""
    taken = mix_sources(docs, to="_mix").where("_mix.copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("_mix.copies").cast("int")))
    return taken.select(*[c for c in docs.columns if c.lower() != "copy"], copies.alias("copy"))


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
