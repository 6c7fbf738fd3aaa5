"""Session helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def ship_to_executors(spark: SparkSession) -> None:
    """Let Python workers run the streaming folds without this package being
    installed on the executors: the streaming modules are pickled by value
    with the functions Spark sends to the workers, which then need only
    pandas and numpy.  Nothing is written to disk."""
    from pyspark import cloudpickle

    from swapyard.streaming import copies, folds, jobs

    for module in (copies, folds, jobs):
        cloudpickle.register_pickle_by_value(module)


#: What a stream remembers lies on the executors' disks, not in their memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def keep_state_on_disk(spark: SparkSession) -> None:
    """Streams that this session starts from now on keep their state on disk.
    One that goes on from a checkpoint keeps it as it did before."""
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "swapyard") -> SparkSession:
    """A local session configured as the jobs expect: UTC session time,
    adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
