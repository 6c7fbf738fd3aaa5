"""Reading the telemetry tables from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapyard.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the telemetry tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Scan a history table (a Parquet file, or a folder partitioned by
    ``event_date``).  Filters on ``event_date`` prune partitions."""
    return spark.read.schema(schemas.HISTORY).parquet(path)


def distinct_copies(df: DataFrame, keys=("station_id", "seq")) -> DataFrame:
    """Keep one row of each group of copies.  Rows that agree on the key are
    whole copies of each other (a redelivered packet), so any one is kept."""
    return df.dropDuplicates(list(keys))


def on_day(df: DataFrame, day, column: str = "event_date") -> DataFrame:
    """Keep rows of one UTC day; on a partition column this prunes partitions."""
    if day is None:
        return df
    from swapyard.functions.time import date_literal

    return df.filter(F.col(column) == date_literal(day))
