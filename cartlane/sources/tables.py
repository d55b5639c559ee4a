"""Batch reads and writes of lake and warehouse tables.

Formats are parameters: Parquet by default, and any format Spark can load
(`delta`, `bigquery`, ...) with its options passed straight through when the
connector is on the classpath.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlane.schemas import conform

log = logging.getLogger("cartlane")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` in a folder of `<name>.parquet` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_records(records: DataFrame) -> DataFrame:
    """Spread broker records over every core before the CPU-heavy JSON parse.

    A topic dump written as a few large row groups scans as a few tasks; when
    the scan has fewer partitions than the cluster has cores, the records are
    hash-partitioned by their position (partition, offset), which keeps the
    assignment deterministic for retried tasks. Large inputs already scan in
    many tasks and pass through unchanged.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores, "partition", "offset")


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shopper-event topic's broker records from a folder of Parquet tables."""
    return spread_records(read_input(spark, tables_dir, "cart_messages"))


@dataclass(frozen=True)
class Target:
    """One place a table is published to: a path or table name, a format, options."""

    location: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    def member(self, table: str) -> Target:
        """A table in this place: `folder/table` in a folder, `dataset.table` in a dataset."""
        place = self.location.rstrip("/")
        return replace(self, location=f"{place}/{table}" if "/" in place else f"{place}.{table}")

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        if schema is not None and self.format in ("parquet", "json", "csv", "orc"):
            reader = reader.schema(schema)
        df = reader.load(self.location)
        return conform(df, schema) if schema is not None else df


def overwrite(df: DataFrame, target: Target, schema: T.StructType | None = None,
              count_as: str | None = None) -> int | None:
    """Replace the table at `target` (data and schema) with `df`.

    With `count_as`, the rows written are counted during the write itself and
    logged under that name; the count is returned.
    """
    if schema is not None:
        df = conform(df, schema)
    observation = None
    if count_as:
        observation = Observation(count_as)
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = df.write.format(target.format).mode("overwrite").options(**target.options)
    if target.format == "delta":
        writer = writer.option("overwriteSchema", "true")
    if target.partition_by:
        writer = writer.partitionBy(*target.partition_by)
    writer.save(target.location)
    if observation is None:
        return None
    rows = int(observation.get.get("rows", 0))
    log.info("%s: %d rows written to %s", count_as, rows, target.location)
    return rows


def append(df: DataFrame, target: Target, schema: T.StructType | None = None) -> None:
    """Append `df` to the table at `target`."""
    if schema is not None:
        df = conform(df, schema)
    writer = df.write.format(target.format).mode("append").options(**target.options)
    if target.partition_by:
        writer = writer.partitionBy(*target.partition_by)
    writer.save(target.location)
