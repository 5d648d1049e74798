"""Structured Streaming jobs: the console views, the enrichment publisher, merges into
tables, and bounded runs.

The transforms are the batch ones from :mod:`riskstream.plans`; only sources, sinks,
watermarks, triggers and checkpoints are added here. Every job that must survive a
restart writes its offsets and state to a checkpoint folder, which must be on shared
storage on a cluster (see :func:`riskstream.session.checkpoint_root`).
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def print_rows(df: DataFrame, prefix: str = "") -> None:
    """Print every row as a JSON line, in the task that holds it.

    Rows don't pass through this process, so any number can be printed. In a local session
    the lines appear in its terminal, on a cluster in the executors' logs (``stderr``), in no
    set order. A task that is run again prints its rows again."""
    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting = 0
            for line in batch.column(0).to_pylist():
                data = f"{prefix}{line}\n".encode()
                waiting += len(data)
                if waiting > 4096:  # a pipe takes this much at once, so lines of several tasks don't mix
                    sys.stdout.buffer.flush()
                    waiting = len(data)
                sys.stdout.buffer.write(data)
            sys.stdout.buffer.flush()
            yield batch.slice(0, 0)

    line = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    df.select(line.alias("line")).mapInArrow(show, "line string").write.format("noop").mode("overwrite").save()


def start_console(df: DataFrame, truncate: bool = False, num_rows: int | None = None,
                  checkpoint: str | None = None) -> StreamingQuery:
    """Print each micro-batch's new rows (append mode): all of them, as :func:`print_rows` does,
    or the first ``num_rows`` as a table in this process, its values cut if ``truncate``. Without
    a checkpoint the query replays the source from its starting offsets on every start."""
    writer = df.writeStream.outputMode("append")
    if num_rows is None:
        writer = writer.foreachBatch(lambda batch, number: print_rows(batch, f"[{number}] "))
    else:
        writer = writer.format("console").option("truncate", str(truncate).lower()).option("numRows", str(num_rows))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def start_recorded_console(df: DataFrame, log: str, checkpoint: str, *, label: str = "",
                           available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Print each micro-batch's new rows, all of them, as JSON lines and keep them under ``log``.

    A batch is written first and printed from there by :func:`print_rows`. It counts once its
    number is in the log: a batch repeated after a failure is neither printed nor kept again if
    it got that far before. So a log belongs to one checkpoint. :func:`read_printed` returns its
    rows.
    """
    def show(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        if number in {r["number"] for r in _printed_batches(spark, log).where(F.col("number") == number).collect()}:
            batch.write.format("noop").mode("overwrite").save()
            return
        path = f"{log}/rows/{number}-{uuid.uuid4().hex}"
        batch.write.parquet(path)
        print_rows(spark.read.schema(df.schema).parquet(path), f"{label}[{number}] ")
        spark.createDataFrame([(number, path)], _PRINTED).coalesce(1).write.mode("append").parquet(f"{log}/batches")

    return start_batch_handler(df, show, checkpoint, available_now=available_now, processing_time=processing_time)


_PRINTED = "number long, path string"


def _printed_batches(spark: SparkSession, log: str) -> DataFrame:
    if not path_exists(spark, f"{log}/batches"):
        return spark.createDataFrame([], _PRINTED)
    return spark.read.schema(_PRINTED).parquet(f"{log}/batches")


def read_printed(spark: SparkSession, log: str, schema: StructType) -> DataFrame:
    """Every row that a :func:`start_recorded_console` stream with this ``log`` has printed."""
    # One short entry for each micro-batch.
    paths = [r["path"] for r in _printed_batches(spark, log).groupBy("number").agg(F.min("path").alias("path")).collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def kafka_sink_options(servers: str, topic: str, checkpoint: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint}


def start_kafka_sink(df: DataFrame, servers: str, topic: str, checkpoint: str, *,
                     available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Publish ``key``/``value`` rows to a Kafka topic; offsets and state are kept in
    ``checkpoint`` so a restart resumes where the last committed batch ended."""
    writer = (df.select("key", "value").writeStream.format("kafka")
              .options(**kafka_sink_options(servers, topic, checkpoint)).outputMode("append"))
    return _trigger(writer, available_now, processing_time).start()


def start_file_sink(df: DataFrame, path: str, checkpoint: str, *, fmt: str = "parquet",
                    partition_by: list[str] | None = None, available_now: bool = False,
                    processing_time: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Append rows to files under ``path``. The file sink records committed files in
    ``path/_spark_metadata``, so readers never see a batch twice after a restart."""
    writer = (df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, processing_time).start()


def start_batch_handler(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, *,
                        output_mode: str = "append", available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for each micro-batch (``foreachBatch``)."""
    writer = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    return _trigger(writer, available_now, processing_time).start()


def run_until_done(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any. A query
    that is still running after ``timeout_seconds`` is stopped and raises ``TimeoutError``."""
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"the stream did not finish in {timeout_seconds} seconds")
    if query.exception():
        raise query.exception()


def latest_wins_merge(table_path: str, key: list[str], order: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that upserts each micro-batch into a Parquet table by
    ``key``, keeping the row greatest in ``order``.

    The merged table is written as a new version and a pointer file names the
    current version, so a failure mid-write leaves the old version readable. Taking
    the greatest row is idempotent: re-running a batch on the same records, or
    replaying them under another checkpoint, changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _, current, _ = read_versioned(spark, table_path)
        rows = batch if current is None else current.unionByName(batch)
        ordered = F.struct(*[F.col(c) for c in order])
        others = [c for c in batch.columns if c not in key]
        merged = rows.groupBy(*key).agg(F.max_by(F.struct(*others), ordered).alias("_row")).select(
            *key, *[F.col(f"_row.{c}").alias(c) for c in others])
        write_versioned(merged, table_path)
    return merge


def keyed_append_merge(table_path: str, key: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that adds rows whose ``key`` is not yet in the table;
    replays and re-runs of the same source records leave the table unchanged."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _, current, _ = read_versioned(spark, table_path)
        fresh = batch.dropDuplicates(key)
        if current is not None:
            fresh = current.unionByName(fresh.join(current.select(*key), key, "left_anti"))
        write_versioned(fresh, table_path)
    return merge


def _log(table_path: str) -> str:
    return f"{table_path}/_commits"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def read_versioned(spark: SparkSession, table_path: str) -> tuple[str | None, DataFrame | None, str | None]:
    """(version, rows, marker) of the latest committed version of a table written by
    :func:`write_versioned`; all None before the first commit."""
    if not path_exists(spark, _log(table_path)):
        return None, None, None
    # Version names start with a zero-padded number, so the greatest line is the
    # latest commit; the maximum is taken in Spark and one row comes back.
    latest = spark.read.text(_log(table_path)).agg(F.max(F.trim("value"))).first()[0]
    version, _, marker = latest.partition("\t")
    return version, spark.read.parquet(f"{table_path}/{version}"), marker


def read_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current rows of a versioned table, or None before the first commit."""
    return read_versioned(spark, table_path)[1]


def write_versioned(df: DataFrame, table_path: str, marker: str = "") -> str:
    """Write ``df`` as the table's next version, then commit it by appending one line
    to the table's commit log. Nothing is overwritten or deleted: every version has
    its own uniquely named folder, and a failure before the commit leaves a folder
    no reader looks at. (The commit log holds one short line per version.)"""
    spark = df.sparkSession
    current, _, _ = read_versioned(spark, table_path)
    number = int(current[1:13]) + 1 if current else 0
    version = f"{version_name(number)}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{table_path}/{version}")
    spark.createDataFrame([(f"{version}\t{marker}",)], "v string").coalesce(1).write.mode("append").text(
        _log(table_path))
    return version


def version_name(number: int) -> str:
    return f"v{number:012d}"


def replace_table(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as the table's next version and switch readers to it in one step,
    so a reader sees either the old table or the new one, never a mix. Returns the
    version written."""
    return write_versioned(df, table_path)
