"""Session helpers: the shared working folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    context). Jobs that write tables or stream checkpoints put them under it,
    so every executor sees them and a lost executor loses nothing. A session
    that runs in one process and names no folder gets a temporary one.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.split("[")[0] == "local":
        folder = tempfile.mkdtemp(prefix="estatelens-")
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/estatelens/{job}/{uuid.uuid4().hex}"


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    Lookup tables are small by design, but their size is checked before the
    hint is applied; beyond the bound the join falls back to a shuffle join
    chosen by the optimizer.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared folder and read it back.

    Cuts the lineage (a lost executor does not replay the upstream work),
    computes the input exactly once, and later readers get column pruning
    and filter pushdown on the stored table.
    """
    spark = df.sparkSession
    path = f"{new_output_dir(spark, 'materialized')}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)
