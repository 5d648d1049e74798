"""Topic and snapshot readers (Parquet, file streams, Kafka)."""

from riskstream.sources.topics import (CHANGE_TABLE, RISK_TABLE, SNAPSHOT_TABLE, kafka_options,
                                       kafka_topic_batch, kafka_topic_stream, read_change_topic,
                                       read_risk_topic, read_snapshot, read_topic_table, table_path,
                                       topic_file_stream)

__all__ = [
    "CHANGE_TABLE", "RISK_TABLE", "SNAPSHOT_TABLE", "kafka_options", "kafka_topic_batch",
    "kafka_topic_stream", "read_change_topic", "read_risk_topic", "read_snapshot",
    "read_topic_table", "table_path", "topic_file_stream",
]
