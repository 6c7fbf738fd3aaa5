"""Exact duplicates, found by a stream whose keyed state never expires."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.llm.storage import LOCATOR, shared_folder, stored, with_locator

#: Parts into which the rows of one digest are dealt for the byte check.
SALTS = 16
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "4",
}


def normalised(text: Column) -> Column:
    """The text as it is compared: runs of ASCII white space become one
    space, null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def known_texts(arrivals: DataFrame) -> DataFrame:
    """The stream's state, one entry per ``digest``: the first document by id
    with its locator, and how many documents have the digest.  Without a
    watermark no entry ever expires.  Copies are counted inside each task
    before they are sent to the state."""
    return arrivals.groupBy("digest").agg(F.min("document").alias("keep"), F.count("*").alias("group_size"))


def run_stream(landing: str, arrivals: DataFrame, checkpoint: str, out: str) -> None:
    """Bring the state at ``checkpoint`` up to date with all files in
    ``landing`` and append the changed entries to ``out``.  A later run with
    the same folders goes on with the files that have landed since."""
    spark, partitions = arrivals.sparkSession.newSession(), "spark.sql.shuffle.partitions"
    for key, value in (STATE | {partitions: arrivals.sparkSession.conf.get(partitions)}).items():
        spark.conf.set(key, value)

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/batch={batch}")

    stream = spark.readStream.schema(arrivals.schema).parquet(landing)
    query = (
        known_texts(stream).writeStream.outputMode("update").foreachBatch(save)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _differing(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests under which not all texts have the same bytes.  Only texts
    that hit a known digest are compared, a large group in several parts."""
    hits = groups.where("group_size > 1").select("digest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    dealt = texts.withColumn("salt", F.pmod(F.xxhash64("locator"), F.lit(SALTS)).cast("int"))
    parts = dealt.join(hits, ["digest", "salt"]).groupBy("digest", "salt").agg(F.min("body").alias("low"), F.max("body").alias("high"))
    return parts.groupBy("digest").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low != high").select("digest")


def _classes(located: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    spark, locator = located.sparkSession, F.col(LOCATOR).alias("locator")
    texts = located.select(F.col(id_col).alias("doc_id"), locator, normalised(F.col(text_col)).alias("body"))
    texts = texts.withColumn("digest", digest(F.col("body")))
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "locator").alias("document")
    folder = shared_folder(spark, "exact-duplicates")
    texts.select("digest", document).write.parquet(f"{folder}/landing")
    arrivals = spark.read.schema(texts.select("digest", document).schema).parquet(f"{folder}/landing")
    groups = known_texts(arrivals)
    if not arrivals.isEmpty():
        run_stream(f"{folder}/landing", arrivals, f"{folder}/state", f"{folder}/groups")
        changes = spark.read.schema(groups.schema).parquet(f"{folder}/groups")
        groups = changes.groupBy("digest").agg(F.min("keep").alias("keep"), F.max("group_size").alias("group_size"))
    differing = stored(_differing(texts, groups), "differing")
    if not differing.isEmpty():
        clash = texts.join(differing, "digest").withColumn("digest", F.concat_ws("/", "digest", F.hex("body")))
        clash = stored(clash.select("digest", document), "differing")
        arrivals = arrivals.join(differing, "digest", "left_anti").union(clash)
        groups = groups.join(differing, "digest", "left_anti").union(known_texts(clash))
    return arrivals.join(groups, "digest").select(
        "document.doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("document.locator") == F.col("keep.locator")).alias("kept"),
        F.substring_index("digest", "/", 1).alias("digest"),
        "document.locator",
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the document of the
    same text that stays, the one with the smallest id), ``group_size``,
    ``kept``, ``digest`` and ``locator``.

    The state finds documents of equal digest; their full bytes decide.
    Should two texts share a digest, its documents are grouped by text.

    Null and empty texts are equal.  A null id is larger than any other.  Of
    repeated rows the first stored one stays.  No rows give no rows.
    """
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return _classes(with_locator(narrow), "doc_id", "text", digest)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each text, columns unchanged."""
    located = with_locator(docs)
    gone = _classes(located, id_col, text_col, sha256).where("not kept").select(F.col("locator").alias(LOCATOR))
    return located.join(gone, LOCATOR, "left_anti").select(*docs.columns)
