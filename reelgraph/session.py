"""Session set-up and the shared folder used to cut lineage and keep job state.

Iterative graph jobs and streaming jobs need a folder every executor can
reach. It comes from the session's ``spark.checkpoint.dir``. Only a local
session (``local[...]`` master, one machine) may fall back to a fresh
temporary folder; on a cluster an unset checkpoint folder is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "reelgraph",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the context).
    A local session without one gets a fresh temporary folder; a cluster
    session without one is refused, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and _is_local(spark):
        configured = tempfile.mkdtemp(prefix="reelgraph-checkpoint-")
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder for one run's state."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return it with a
    short plan. Used once per round by the iterative jobs so their plans do not
    grow and a lost executor recomputes one round, not the whole loop."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_measured(df: DataFrame) -> DataFrame:
    """``df`` written to a fresh table in the checkpoint folder and read back, for a loop that joins its state with itself.

    Unlike a checkpoint the table has a known size. Estimated sizes of such joins
    multiply from round to round, until planning takes longer than the work.
    """
    path = new_state_dir(df.sparkSession, "state")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Spark's own file listing."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except Exception as err:  # Spark raises AnalysisException [PATH_NOT_FOUND]
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise
