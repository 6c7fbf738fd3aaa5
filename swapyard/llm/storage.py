"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new, unique path below ``spark.checkpoint.dir``.  The folder is
    created by whoever writes to it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once and read it back: cuts its lineage, so that a lost
    executor costs a read and not a recomputation."""
    path = shared_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Name of a locator beside the columns of a caller's table.
LOCATOR = "_stored_at"


def with_locator(docs: DataFrame, name: str = LOCATOR) -> DataFrame:
    """Add column ``name``, the file and row in which a document is stored.
    Documents that are not read from files are stored first."""
    where = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select("*", where.alias(name))
    except AnalysisException:
        return stored(docs, "documents").select("*", where.alias(name))
