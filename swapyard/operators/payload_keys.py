"""What payloads are made of: their keys and JSON types over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.functions.json import object_entries
from swapyard.functions.topics import topic_kind

KEY = ["station_id", "seq"]


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT: number, string, boolean, null, object or array."""
    kind = F.schema_of_variant(value)
    plain = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    found = F.when(value.isNull(), "null").when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
    for name, json_name in plain.items():
        found = found.when(kind == name, json_name)
    return found.otherwise("number")


def payload_key_history(history: DataFrame, accepted: DataFrame) -> DataFrame:
    """How many payloads of a station and topic kind have each top-level key
    with each type, and from when to when.  A packet that is archived too
    counts once, as archived.

    Keys are counted in each task before they are shuffled, so a station with
    very many payloads is a few rows there.
    """
    landed = accepted.dropDuplicates(KEY).join(history.select(*KEY), KEY, "left_anti")
    columns = lambda at: ["station_id", topic_kind(F.col("topic")).alias("kind"), F.col(at).alias("at"), "payload"]
    payloads = history.select(*columns("created_at")).unionByName(landed.select(*columns("received_at")))
    entries = payloads.select("station_id", "kind", "at", F.explode(object_entries(F.col("payload"))).alias("entry"))
    typed = entries.select("station_id", "kind", F.col("entry.key").alias("key"), json_type(F.col("entry.value")).alias("type"), "at")
    return typed.groupBy("station_id", "kind", "key", "type").agg(F.count("*").alias("payloads"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))
