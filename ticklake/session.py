"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "ticklake",
                  shuffle_partitions: int | None = None, advisory_partition_mb: int = 256,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with UTC time, adaptive execution and no web UI.

    On a cluster pass ``master=None`` and let spark-submit decide. Set
    ``shuffle_partitions`` generously for large tables (for example a few
    times the executor cores, or input size / 256 MB); adaptive execution
    then coalesces small shuffle partitions towards ``advisory_partition_mb``
    and splits skewed ones, so partitions fit executor memory either way.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.ui.enabled": "false",
        # Stream state lives on disk and in checkpoints, not in executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints below it, so that a lost
    executor never takes state with it. Raises if the session names none.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir)")
    return found.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its lineage (eagerly).

    Uses the SparkContext's checkpoint folder, taking it from the session's
    ``spark.checkpoint.dir`` setting when the context has none yet. A lost
    executor cannot take the result with it, unlike a local checkpoint.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one job's output."""
    return f"{shared_dir(spark)}/ticklake/{name}-{uuid.uuid4().hex[:12]}"
