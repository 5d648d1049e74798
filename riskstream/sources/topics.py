"""Reading topic records and the sorted-set dump, in batch and as streams.

Topic records always have the Kafka source's layout (key, value, topic, partition,
offset, timestamp, timestampType), whether they come from a broker or from Parquet
files that hold landed records. Downstream transforms see no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.schemas import SNAPSHOT_MEMBER, TOPIC_RECORD

RISK_TABLE = "risk_topic"
CHANGE_TABLE = "change_topic"
SNAPSHOT_TABLE = "customer_zset"

_TOPIC_COLUMNS = [f.name for f in TOPIC_RECORD.fields]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread_small_scan(df: DataFrame, identity: list[str]) -> DataFrame:
    """Spread a scan that yields far fewer partitions than the cluster has cores.

    Decoding JSON is the costly step of every job and runs where the rows are. A
    landed table with few row groups is read by few tasks, so it is redistributed
    first, hashed on the record identity so that a retried task gets the same rows;
    a large table already has a split per row group and is left as it is, adding no
    shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > cores:
        return df
    return df.repartition(cores, *[F.col(c) for c in identity])


def read_topic_table(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """Landed topic records from Parquet (a file or a folder of files). ``spread``
    spreads a scan of few row groups before decoding; reads of narrow columns that
    are not decoded skip it."""
    df = spark.read.schema(TOPIC_RECORD).parquet(path).select(*_TOPIC_COLUMNS)
    return spread_small_scan(df, ["topic", "partition", "offset"]) if spread else df


def read_risk_topic(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    return read_topic_table(spark, table_path(folder, RISK_TABLE), spread)


def read_change_topic(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    return read_topic_table(spark, table_path(folder, CHANGE_TABLE), spread)


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The customer sorted-set dump: one row per member with its score."""
    return spread_small_scan(spark.read.schema(SNAPSHOT_MEMBER).parquet(table_path(folder, SNAPSHOT_TABLE)),
                             ["member"])


def topic_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      pattern: str = "*.parquet") -> DataFrame:
    """Stream landed topic records from the Parquet files of a folder, oldest first.

    New files appended to the folder are picked up by later micro-batches. Streaming
    needs a folder, not a single file, so ``pattern`` selects the files inside it.
    """
    reader = (spark.readStream.schema(TOPIC_RECORD).option("pathGlobFilter", pattern)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*_TOPIC_COLUMNS)


def topic_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a landed topic table: a folder ``name``.parquet of part files, or else the files
    of ``folder`` whose names begin with ``name``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return topic_file_stream(spark, table_path(folder, name))
    return topic_file_stream(spark, folder, pattern=f"{name}*.parquet")


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = True) -> dict:
    """Options for Spark's Kafka source subscribed to one topic.

    ``starting_offsets`` is ``earliest``, ``latest`` or the JSON per-partition form
    ``{"topic": {"0": 42}}``. It only applies when a query starts without a checkpoint;
    afterwards the checkpoint's offsets win.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """Subscribe to a Kafka topic as a stream (needs the spark-sql-kafka package)."""
    return (spark.readStream.format("kafka").options(**kafka_options(servers, topic, **kwargs))
            .load().select(*_TOPIC_COLUMNS))


def kafka_topic_batch(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                      ending_offsets: str = "latest") -> DataFrame:
    """Read a bounded offset range of a Kafka topic as a batch DataFrame."""
    opts = kafka_options(servers, topic, starting_offsets)
    opts["endingOffsets"] = ending_offsets
    opts.pop("failOnDataLoss")
    return spark.read.format("kafka").options(**opts).load().select(*_TOPIC_COLUMNS)
