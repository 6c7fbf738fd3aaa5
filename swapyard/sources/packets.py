"""Landed packets: subscription filter, decoding and quarantine.

Packets arrive from the broker as ``(station_id, seq, received_at, topic,
value bytes)``.  A redelivered packet keeps its ``seq``, so copies share the
key ``(station_id, seq)`` and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.functions.time import utc_date
from swapyard.functions.topics import DEFAULT_SUBSCRIPTION, matches_subscription
from swapyard.sources import schemas
from swapyard.sources.tables import distinct_copies

#: Bytes of landed files that a stream takes in one micro-batch.
MAX_BYTES_PER_TRIGGER = 1 << 30

REASONS = ("bad_utf8", "bad_json", "not_object")


def read_packets(
    spark: SparkSession,
    path: str,
    topic_filter: str | None = DEFAULT_SUBSCRIPTION,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read landed packets with the declared schema and keep those under the
    subscribed topic filter (``None`` keeps every topic).

    In batch, copies of a packet are reduced to one row.  A stream leaves that
    to its stateful consumer, which can do it with bounded state.  Its
    micro-batches are bounded by the size of the files, whatever their number,
    or by a number of files where one is given.
    """
    if streaming:
        bound = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", max_bytes_per_trigger)
        df = spark.readStream.schema(schemas.PACKETS).option(*bound).parquet(path)
    else:
        df = spark.read.schema(schemas.PACKETS).parquet(path)
    if topic_filter is not None:
        df = df.filter(matches_subscription(F.col("topic"), topic_filter))
    if not streaming:
        df = distinct_copies(df)
    return df


def rejection_reason(value: Column) -> Column:
    """Why a packet's bytes are not one UTF-8 JSON object, NULL when they are.

    ``bad_utf8`` for invalid UTF-8; ``bad_json`` for NULL or empty bytes, text
    that is not exactly one JSON value (truncation, single quotes, trailing
    text), NaN or Infinity tokens and repeated keys; ``not_object`` for any
    other JSON value such as ``[1]`` or ``null``.
    """
    text = value.cast("string")
    return (
        F.when(value.isNotNull() & ~F.is_valid_utf8(value), F.lit("bad_utf8"))
        .when(value.isNull() | (F.length(value) == 0), F.lit("bad_json"))
        .when(~J.exactly_one_json_value(text), F.lit("bad_json"))
        .when(~J.is_object_text(text), F.lit("not_object"))
    )


def decode_packets(packets: DataFrame) -> DataFrame:
    """Decode every packet, accepting or rejecting it with a reason.

    Output: ``station_id, seq, received_at, topic, accepted, reason, payload``
    plus the raw ``value`` for the quarantine writer.  Accepted plus rejected
    always equals the input.
    """
    reason = rejection_reason(F.col("value"))
    return (
        packets.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("payload", F.when(F.col("accepted"), F.col("value").cast("string")))
    )


def decoded_columns(decoded: DataFrame) -> DataFrame:
    """The decoded packet columns, without the raw bytes."""
    return decoded.select("station_id", "seq", "received_at", "topic", "accepted", "reason", "payload")


def accepted_packets(decoded: DataFrame) -> DataFrame:
    """The accepted packets of a decoded frame.  Their payload is taken from
    the bytes as it is, so they are not checked again for it."""
    return decoded.filter(F.col("accepted")).withColumn("payload", F.col("value").cast("string"))


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of a decoded frame."""
    return accepted_packets(decoded), decoded.filter(~F.col("accepted"))


def quarantine_rows(rejected: DataFrame) -> DataFrame:
    """Rejected packets with their reason and raw bytes."""
    return rejected.select(
        "station_id",
        "seq",
        "received_at",
        "topic",
        "reason",
        "value",
        utc_date(F.col("received_at")).alias("event_date"),
    )


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected packets, partitioned by UTC day, replacing only the days
    present in this batch."""
    (
        quarantine_rows(rejected)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )
