"""The packet archive: one compact table that grows by merging.

A merge adds the packets that the archive does not hold yet, wherever they
belong in time, and brings the software energy of the meter rows after them up
to date.  Days in which nothing changes keep their files; a day that changes is
written anew in few files.  A small table lists the folder of every day.  It is
switched last and in one step, so readers see the archive before or after a
merge and never a part of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapyard.functions import json as J
from swapyard.functions.topics import is_meter
from swapyard.operators.energy import energy_fields, integrate_power, meter_readings
from swapyard.plans.ingest import ENERGY_KEYS, HISTORY_COLUMNS, history_rows
from swapyard.sources import schemas
from swapyard.sources.packets import decode_packets, quarantine_rows, split_decoded
from swapyard.streaming.snapshots import Snapshot

KEY = ["station_id", "seq"]
CLOSING = "station_id string, event_date date, created_at timestamp, seq long, power_w double, total_kwh double"


class Archive:
    """The archive below the folder ``root``.  Folders of earlier versions
    stay, so that readers who have opened them can finish."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._days = Snapshot(spark, f"{self.root}/days")

    def quarantine(self) -> DataFrame | None:
        """Packets that did not decode, with their reason and bytes."""
        return Snapshot(self.spark, f"{self.root}/quarantine").read()

    def day_folders(self) -> dict:
        """The folder in which each day lies now."""
        days = self._days.read()
        return {row.event_date: row.folder for row in days.collect()} if days else {}

    def read(self, days: list | None = None) -> DataFrame:
        """The archive's rows, of all days or of some."""
        folders = [folder for day, folder in self.day_folders().items() if days is None or day in days]
        if not folders:
            return self.spark.createDataFrame([], schemas.HISTORY)
        return self.spark.read.schema(schemas.HISTORY).parquet(*folders)

    def _closings(self) -> DataFrame:
        """Each station's last usable meter reading of every day and the
        energy up to it: what the days after it build on."""
        days = self._days.read()
        return self.spark.read.schema(CLOSING).parquet(days.first().closings) if days else self.spark.createDataFrame([], CLOSING)

    def merge_packets(self, packets: DataFrame) -> None:
        """Merge landed packets, copies and late ones too.  Those that do not
        decode go to ``quarantine`` below the archive, each once."""
        # Packets are checked once and stored with the outcome, which both halves read.
        landed = decode_packets(packets.dropDuplicates(KEY)).drop("payload")
        accepted, rejected = split_decoded(self._stored(landed, f"{self.root}/merges/landed-{uuid.uuid4().hex}"))
        rejected, quarantine = quarantine_rows(rejected), Snapshot(self.spark, f"{self.root}/quarantine")
        known = quarantine.read()
        if known is not None:
            rejected = known.unionByName(rejected.join(known.select(*KEY), KEY, "left_anti"))
        quarantine.write(rejected, (quarantine.current() or (0,))[0] + 1)
        self.merge(history_rows(accepted))

    def merge(self, rows: DataFrame) -> None:
        """Merge history rows.  Those whose ``station_id`` and ``seq`` the
        archive holds are left out, so merging again changes nothing, and rows
        may come in any order and in any number of lots."""
        version = (self._days.current() or (0,))[0] + 1
        work = f"{self.root}/merges/{version}-{uuid.uuid4().hex}"
        archived = self.read()
        new = self._stored(rows.select(*HISTORY_COLUMNS).dropDuplicates(KEY).join(archived.select(*KEY), KEY, "left_anti"), f"{work}/new")
        if new.isEmpty():
            return
        # Energy changes from a station's first new meter row on.
        since = self._stored(new.where(is_meter(F.col("topic"))).groupBy("station_id").agg(F.min("event_date").alias("since")), f"{work}/since")
        both = archived.select(*HISTORY_COLUMNS, F.lit(False).alias("new")).unionByName(new.select(*HISTORY_COLUMNS, F.lit(True).alias("new")))
        metered = self._stored(self._with_energy(both.join(since, "station_id").where(F.col("event_date") >= F.col("since")), since), f"{work}/metered")
        changed = metered.where("changed").select("event_date").union(new.select("event_date")).distinct()
        days = [row.event_date for row in changed.collect()]
        payloads = metered.where("changed").select(*KEY, F.col("payload").alias("_payload"))
        rewritten = self.read(days).select(*HISTORY_COLUMNS).unionByName(new.select(*HISTORY_COLUMNS)).join(payloads, KEY, "left")
        rewritten = rewritten.withColumn("payload", F.coalesce("_payload", "payload")).select(*HISTORY_COLUMNS, F.col("event_date").alias("day"))
        rewritten.hint("rebalance", "day").write.partitionBy("day").parquet(f"{work}/days")
        closing = F.max_by(F.struct("created_at", "seq", "power_w", "total_kwh"), F.when(F.col("power_w").isNotNull(), F.struct("created_at", "seq")))
        closings = metered.groupBy("station_id", "event_date").agg(closing.alias("last")).where("last is not null").select("station_id", "event_date", "last.*")
        earlier = self._closings().join(since, "station_id", "left").where("since is null or event_date < since").drop("since")
        earlier.unionByName(closings).write.parquet(f"{work}/closings")
        folders = self.day_folders() | {day: f"{work}/days/day={day}" for day in days}
        days_now = self.spark.createDataFrame(sorted(folders.items()), "event_date date, folder string")
        self._days.write(days_now.withColumn("closings", F.lit(f"{work}/closings")).coalesce(1), version)

    def _stored(self, table: DataFrame, folder: str) -> DataFrame:
        table.write.parquet(folder)
        return self.spark.read.schema(table.schema).parquet(folder)

    def _with_energy(self, rows: DataFrame, since: DataFrame) -> DataFrame:
        """Meter rows with their energy so far, their payload with it, and
        whether that differs from what is archived."""
        before = self._closings().join(since, "station_id").where(F.col("event_date") < F.col("since"))
        before = before.groupBy("station_id").agg(F.max_by(F.struct("created_at", "seq", "power_w", "total_kwh"), "event_date").alias("carried"))
        meter = meter_readings(rows)
        # The last reading before them goes ahead of the rows, at energy 0.
        first = before.select("station_id", "carried.created_at", "carried.seq", "carried.power_w")
        running = integrate_power(meter.unionByName(first, allowMissingColumns=True)).where(F.col("topic").isNotNull())
        running = running.join(before, "station_id", "left").withColumn("total_kwh", F.col("total_kwh") + F.coalesce("carried.total_kwh", F.lit(0.0)))
        found, stored = energy_fields(running), J.parse(F.col("payload"), ENERGY_KEYS)
        values = dict(zip(ENERGY_KEYS, (F.col("sw_kwh"), F.col("energy_difference"))))
        same = [J.number(F.col("_v"), key).eqNullSafe(value) for key, value in values.items()]
        return found.withColumn("_v", stored).select(
            *KEY, "created_at", "event_date", "power_w", "total_kwh", J.set_keys(F.col("payload"), values).alias("payload"), (F.col("new") | ~(same[0] & same[1])).alias("changed")
        )
