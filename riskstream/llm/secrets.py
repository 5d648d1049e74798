"""Secrets in text, told apart by who owns them.

A key that a single owner holds is probably live; one that many owners and repositories
carry was copied from an example. Candidates are hashed and counted over the corpus by
distinct owner and repository. Assignments, access keys and long hexadecimal strings are
always candidates; other strings that mix letters and digits like a generated key are
reported only when the counts say that they belong to few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.spans import by_position, count_of, find_spans, listed, mask, no_spans
from riskstream.session import checkpoint_root

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# A shorter run can't hold a match that starts later in it, so the least length is part
# of the pattern here.
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}+"
OPAQUE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+"
KINDS = ["assign", "access", "hex", "opaque"]


def _looks_generated(value: Column) -> Column:
    """Upper- and lower-case letters and several digits, and few repeated characters."""
    varied = F.size(F.array_distinct(F.split(value, "")))
    return (value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9][^0-9]+[0-9][^0-9]+[0-9]")
            & (varied >= 14))


def candidate_spans(text: Column) -> tuple[Column, Column]:
    """Spans of the three sure kinds, and of opaque strings, which may overlap the former."""
    sure = F.concat(find_spans(text, ASSIGN, "assign", lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= 12),
                    find_spans(text, ACCESS, "access"), find_spans(text, HEX, "hex"))
    return sure, find_spans(text, OPAQUE, "opaque", _looks_generated)


def _secret(span: Column) -> Column:
    """The secret itself: for an assignment, what is assigned."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGN, 1)).otherwise(span["value"])


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id", example_owners: int = 5) -> DataFrame:
    """Return (key, text_hash, base, live, opaque), one row per row of ``docs``.

    ``base`` holds the assignments, access keys and hexadecimal strings; ``live`` those of
    them that fewer than ``example_owners`` owners, or fewer repositories, carry; ``opaque``
    the other generated-looking strings for which the same holds. A null owner or
    repository counts as one more. Null and empty texts have no spans; repeated rows stay
    repeated and get equal spans.
    """
    checkpoint_root(docs.sparkSession)
    sure, opaque = candidate_spans(F.col("text"))
    found = (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                         F.xxhash64(F.coalesce(F.col(owner).cast("string"), F.lit(""))).alias("owner"),
                         F.xxhash64(F.coalesce(F.col(repository).cast("string"), F.lit(""))).alias("repository"))
             .withColumn("base", sure).withColumn("maybe", opaque)
             .select("key", F.xxhash64("text").alias("text_hash"), "owner", "repository", "base",
                     F.filter("maybe", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"])
                                                           & (s["start"] < b["end"]))).alias("maybe")).checkpoint())
    spans = (found.select("key", "text_hash", "owner", "repository", F.explode(F.concat("base", "maybe")).alias("span"))
             .withColumn("secret", F.xxhash64(_secret(F.col("span")))))
    # Two levels of grouping count distinct owners and repositories without holding the
    # set of a very common secret in one place.
    owners = spans.select("secret", "owner").distinct().groupBy("secret").agg(F.count(F.lit(1)).alias("owners"))
    repositories = (spans.select("secret", "repository").distinct().groupBy("secret")
                    .agg(F.count(F.lit(1)).alias("repositories")))
    rare = (owners.join(repositories, "secret")
            .where((F.col("owners") < example_owners) | (F.col("repositories") < example_owners)).select("secret"))
    live = (spans.join(rare, "secret", "left_semi").groupBy(F.col("key").alias("k"), F.col("text_hash").alias("h"))
            .agg(F.collect_set("span").alias("own")))
    own = F.coalesce("own", no_spans())
    return (found.join(live, F.col("key").eqNullSafe(F.col("k")) & (F.col("text_hash") == F.col("h")), "left")
            .select(F.col("key").alias(key), "text_hash", "base",
                    F.sort_array(F.filter(own, lambda s: s["kind"] != "opaque")).alias("live"),
                    F.sort_array(F.filter(own, lambda s: s["kind"] == "opaque")).alias("opaque")))


def mask_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: str | int) -> DataFrame:
    """``docs`` with live-looking secrets in ``text`` replaced by their kind, such as
    ``[access]``; widely copied examples stay. All rows and columns are kept."""
    spans = scan_secrets(docs, key, text, **options).select(
        F.col(key).alias("_key"), F.col("text_hash").alias("_hash"),
        F.concat("live", "opaque").alias("_spans")).where(F.size("_spans") > 0).dropDuplicates(["_key", "_hash"])
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(F.coalesce(F.col(text), F.lit(""))) == F.col("_hash"))
    masked = F.when(F.col("_spans").isNotNull(), mask(F.col(text), F.col("_spans"))).otherwise(F.col(text))
    return docs.join(spans, same, "left").withColumn(text, masked).select(*docs.columns)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the base spans' positions, all
    spans, and how many look live. Sources are the owners, documents the repositories."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    count = [count_of(F.col("base"), k).alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *count, F.sha2(listed(by_position(F.col("base"), KINDS)), 256).alias("base_sha256"),
                        listed(by_position(F.concat("base", "opaque"), KINDS)).alias("spans"),
                        F.size("live").cast("long").alias("n_live"))
