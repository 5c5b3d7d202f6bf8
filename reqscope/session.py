"""Spark session helpers.

All times in the request log are zone-free (``timestamp_ntz``). The operators
avoid zone-dependent functions where they can; where Spark needs a zoned
timestamp (watermarks), the session must run in UTC so that the conversion is
the identity on wall-clock time.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app_name: str = "reqscope", shuffle_partitions: int = 8,
                  extra_conf: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session configured for the library.

    AQE is on so that shuffle partitions are coalesced at runtime and skewed
    join partitions (one hot endpoint can hold a large share of all rows) are
    split. Streaming state lives in RocksDB (off the JVM heap, spilling to
    local disk and checkpointed), since windowed percentiles keep a value
    histogram per window and endpoint. The UI is off: jobs run unattended.
    ``driver_memory`` matters in local mode only, where the driver runs the
    tasks.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Run the session in UTC so zone-free times convert without shifting."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    This is the session's checkpoint directory (``spark.checkpoint.dir``), which
    a cluster points at shared storage. Where none is configured, a local session
    gets a fresh local folder; on a cluster that is an error, as executors don't
    see each other's folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.split("[")[0] != "local":
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="reqscope-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared directory for one run of a job."""
    import uuid

    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
