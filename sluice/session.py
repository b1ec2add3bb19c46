"""Session settings and the shared work location.

Jobs that write tables need a folder every executor can reach. On a cluster
that is the folder named by ``spark.checkpoint.dir``; it is read from the
session and never invented. Only a local-mode session without the setting
gets a fresh temporary folder, so that tests and single-machine runs work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time for the naive timestamps, ANSI
# casts so malformed text fails instead of turning NULL, and adaptive query
# execution so partition counts, broadcast choices and skewed joins are
# decided from the real shuffle sizes at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
}


MIB = 1024 * 1024


def sizing_settings(input_bytes: int, total_cores: int, partition_bytes: int = 128 * MIB) -> dict[str, str]:
    """Scan and shuffle settings sized to the input and the cluster.

    Scans are split into ``partition_bytes`` pieces. The first shuffle of a
    job gets enough partitions for its input to arrive in pieces of about
    that size, and at least two waves of tasks; adaptive execution then
    merges small partitions back to the same target, so the count only has
    to be large enough, never exact.
    """
    wanted = -(-input_bytes // partition_bytes)
    partitions = max(2 * total_cores, wanted)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }


def build_session(master: str = "local[*]", app_name: str = "sluice",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the package's defaults and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL defaults on an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a new temporary folder, which is then
    set on the session; any other session without one is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    root = tempfile.mkdtemp(prefix="sluice-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
