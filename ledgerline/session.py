"""Session helpers: shared storage locations and a session for command-line use.

Jobs that write side outputs, checkpoints or stream state need a folder
every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; exports go to ``spark.ledgerline.exportDir`` when
set, otherwise beside the checkpoints. Only a local-mode session without
either setting falls back to a fresh temporary folder, so tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

EXPORT_DIR_CONF = "spark.ledgerline.exportDir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run's side outputs (exports, stream state)."""
    base = spark.conf.get(EXPORT_DIR_CONF, None)
    if not base:
        base = checkpoint_root(spark).rstrip("/") + "/ledgerline"
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Write ``df`` as Parquet to the shared checkpoint folder and return the written table.

    Used where one result feeds several actions (for example four exports
    of one long table) so that it is computed once and survives the loss
    of executors. Readers get column pruning and a known size. Rows come
    back in no particular order.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ordered_checkpoint(df):
    """Checkpoint a sorted ``df`` in the shared folder, keeping the order of its rows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(app_name: str = "ledgerline", cores: str = "*") -> SparkSession:
    """A local session with the settings the library is tested with."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
