"""Session set-up and the shared folder where jobs keep outputs and state."""

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "ledgerlens", master: str = None, shuffle_partitions: int = None) -> SparkSession:
    """A session with adaptive execution on; ``master`` only for local runs."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs with state need it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; stateful jobs need a shared folder for their state")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str = None) -> str:
    """A folder for one run of ``job`` below the checkpoint folder.

    A ``run_id``, given here or as the session's ``spark.ledgerlens.runId``,
    names a stable folder, so a stopped run can resume and a daily job can
    continue its tables; otherwise every call gets a new folder."""
    run_id = run_id or spark.conf.get("spark.ledgerlens.runId", None) or uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/ledgerlens/{job}/{run_id}"
