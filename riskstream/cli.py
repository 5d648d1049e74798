"""Command-line entry point, for ``spark-submit riskstream/cli.py ...`` or
``python -m riskstream.cli ...``.

Subcommands:

- ``scores-console``: print every risk record's (customer, score) as it arrives.
- ``birth-years-console``: print (email, birthYear) of complete customers as they arrive.
- ``publish``: join both topics and publish keyed JSON to the results topic, resuming
  from the checkpoint.
- ``batch JOB FOLDER OUT``: run one batch job over landed tables and write its rows
  to Parquet at OUT (a new folder).

Sources are Kafka (``--servers``) or landed Parquet files (``--folder``); the Kafka
connector must be on the classpath for the former.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskstream.plans import analytics, customers, enrichment, risk, series, steps, streams, topics
from riskstream.session import build_session
from riskstream.sources.topics import CHANGE_TABLE, RISK_TABLE, kafka_topic_stream, topic_table_stream
from riskstream.streaming.pipelines import (console_customer_birth_years, console_risk_scores,
                                            start_keyed_json_to_files, start_keyed_json_to_kafka)

JOB_MODULES = (risk, customers, series, enrichment, topics, streams, analytics, steps)


def find_job(name: str):
    """The batch job called ``name`` in the plans modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"no batch job named {name!r}")


def _stream(spark: SparkSession, args, topic: str, table: str) -> DataFrame:
    if args.servers:
        return kafka_topic_stream(spark, args.servers, topic, starting_offsets=args.starting_offsets)
    return topic_table_stream(spark, args.folder, table)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riskstream")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("scores-console", "birth-years-console", "publish"):
        p = sub.add_parser(name)
        p.add_argument("--servers", help="Kafka bootstrap servers")
        p.add_argument("--folder", help="folder of landed topic files, instead of Kafka")
        p.add_argument("--risk-topic", default="risk-events")
        p.add_argument("--change-topic", default="store-changes")
        p.add_argument("--starting-offsets", default="earliest")
        p.add_argument("--available-now", action="store_true",
                       help="process everything available, then stop (a bounded backfill)")
        if name == "publish":
            p.add_argument("--results-topic", default="risk-results")
            p.add_argument("--results-path", help="write results to files here instead of Kafka")
            p.add_argument("--checkpoint", required=True)
    b = sub.add_parser("batch")
    b.add_argument("job")
    b.add_argument("folder")
    b.add_argument("out")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "batch":
        find_job(args.job)(spark, args.folder).write.parquet(args.out)
        return
    if not (args.servers or args.folder):
        raise SystemExit("give --servers or --folder")
    if args.command == "scores-console":
        query = console_risk_scores(_stream(spark, args, args.risk_topic, RISK_TABLE))
    elif args.command == "birth-years-console":
        query = console_customer_birth_years(_stream(spark, args, args.change_topic, CHANGE_TABLE))
    else:
        risk_stream = _stream(spark, args, args.risk_topic, RISK_TABLE)
        change_stream = _stream(spark, args, args.change_topic, CHANGE_TABLE)
        trigger = {"available_now": args.available_now}
        if args.results_path:
            query = start_keyed_json_to_files(risk_stream, change_stream, args.results_path, args.checkpoint,
                                              **trigger)
        else:
            query = start_keyed_json_to_kafka(risk_stream, change_stream, args.servers, args.results_topic,
                                              args.checkpoint, **trigger)
    if args.available_now and args.command != "publish":
        query.processAllAvailable()
        query.stop()
        return
    query.awaitTermination()


if __name__ == "__main__":
    main()
