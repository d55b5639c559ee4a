"""Run a pipeline stage as a job: `python -m cartlane <stage> [options]`.

Stages:
  bronze    land the topic into the bronze table (Kafka or broker-record files)
  silver    rebuild the clean table from bronze (or from broker-record files)
  gold      publish abandoned carts and hourly statistics from the clean table
  recovery  send pending carts their recovery message and record it in the ledger

Every table NAME has three options: --NAME is its location, --NAME-format its format (parquet
by default) and --NAME-option KEY=VALUE passes an option on to Spark's reader or writer and may
be repeated. Locations are Hadoop-compatible paths, or names where the format has them:
`--warehouse shop --warehouse-format bigquery` writes shop.abandoned_carts and shop.hourly_stats.
"""

from __future__ import annotations

import argparse
import json
import logging

from pyspark.sql import SparkSession

from cartlane.plans import jobs
from cartlane.schemas import BRONZE
from cartlane.sources.ledger import Ledger
from cartlane.sources.merged_table import MergedTable
from cartlane.sources.tables import Target
from cartlane.sources.topic import TopicSource
from cartlane.streaming.bronze import start_bronze, start_merged_bronze


def _add_table(parser, name: str, about: str, required: bool = True, location=None) -> None:
    (location or parser).add_argument(f"--{name}", required=required and location is None, help=about)
    parser.add_argument(f"--{name}-format", default="parquet", help="its format, e.g. delta or bigquery")
    parser.add_argument(f"--{name}-option", action="append", default=[], metavar="KEY=VALUE",
                        help="option for its reader or writer; repeatable")


def _table(args: argparse.Namespace, name: str) -> Target:
    options = dict(option.split("=", 1) for option in getattr(args, f"{name}_option"))
    return Target(getattr(args, name), getattr(args, f"{name}_format"), options)


def _args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cartlane", description=__doc__.splitlines()[0])
    stages = parser.add_subparsers(dest="stage", required=True)

    bronze = stages.add_parser("bronze", help="land the topic into the bronze table")
    bronze.add_argument("--kafka", help="bootstrap servers; omit to read broker-record files")
    bronze.add_argument("--topic", help="topic to subscribe to (with --kafka)")
    bronze.add_argument("--files", help="folder or file of Parquet broker records")
    _add_table(bronze, "table", "bronze table")
    bronze.add_argument("--checkpoint", required=True, help="checkpoint location")
    bronze.add_argument("--merge-every", type=int, metavar="BATCHES",
                        help="keep --table as a merged table and merge its small files this often")
    bronze.add_argument("--once", action="store_true", help="land what is available and stop")

    silver = stages.add_parser("silver", help="rebuild the clean table")
    source = silver.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="Parquet broker records")
    source.add_argument("--merged-bronze", help="bronze table landed with --merge-every")
    _add_table(silver, "bronze", "bronze table", location=source)
    _add_table(silver, "table", "clean table")

    gold = stages.add_parser("gold", help="publish the gold tables")
    _add_table(gold, "silver", "clean table")
    _add_table(gold, "lake", "folder of the lake gold tables")
    _add_table(gold, "warehouse", "folder or dataset of the warehouse gold tables")
    gold.add_argument("--min-span-minutes", type=float, default=0,
                      help="keep only carts whose session lasted at least this long")

    rec = stages.add_parser("recovery", help="dispatch recovery messages")
    _add_table(rec, "carts", "published abandoned-carts table")
    _add_table(rec, "history", "table of sends from before the ledger", required=False)
    rec.add_argument("--ledger", required=True, help="folder of the ledger and its outbox")
    rec.add_argument("--run-id", help="run id; default recovery-YYYYMMDD-HHMM")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    args = _args(argv)
    spark = SparkSession.builder.appName(f"cartlane-{args.stage}").getOrCreate()
    if args.stage == "bronze":
        source = (TopicSource(args.kafka, format="kafka", topic=args.topic) if args.kafka
                  else TopicSource(args.files))
        if args.merge_every:
            landing = start_merged_bronze(spark, source, MergedTable(args.table), args.checkpoint,
                                          available_now=args.once, merge_every=args.merge_every)
        else:
            landing = start_bronze(spark, source, _table(args, "table"), args.checkpoint, available_now=args.once)
        landing.awaitTermination()
    elif args.stage == "silver":
        target = _table(args, "table")
        if args.bronze or args.merged_bronze:
            bronze = (MergedTable(args.merged_bronze).read(spark) if args.merged_bronze
                      else _table(args, "bronze").read(spark, BRONZE))
            _, counts = jobs.refresh_silver_from_bronze(spark, bronze, target)
        else:
            _, counts = jobs.refresh_silver(spark, spark.read.parquet(args.files), target)
        print(json.dumps(counts))
    elif args.stage == "gold":
        targets = jobs.GoldTargets.within(_table(args, "lake"), _table(args, "warehouse"))
        silver = jobs.read_silver(spark, _table(args, "silver"))
        _, _, summary = jobs.run_gold(spark, silver, targets, args.min_span_minutes)
        print(json.dumps(summary.first().asDict()))
    elif args.stage == "recovery":
        now = jobs.utc_now()
        history = _table(args, "history") if args.history else None
        _, counts = jobs.recovery_run(spark, _table(args, "carts"), Ledger(args.ledger.rstrip("/"), history),
                                      args.run_id or f"recovery-{now:%Y%m%d-%H%M}", now)
        print(json.dumps(counts))


if __name__ == "__main__":
    main()
