"""Session helpers: a shared working folder and session defaults.

Jobs that write intermediate or final tables put them under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a real cluster). Only when
that setting is absent, as in local runs and tests, a fresh folder is created here and
registered as the checkpoint directory, so later lineage cuts land in the same place.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when unset."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder"
            )
        root = tempfile.mkdtemp(prefix="riskloom-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    base = checkpoint_root(spark)
    path = f"{base}/{job}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def table_path(table_dir: str, name: str) -> str:
    """Location of one Parquet table inside a table folder."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def materialize(df, job: str):
    """Write ``df`` once as Parquet in a fresh folder below the checkpoint root and
    return the table read back: a lineage cut that computes the input only once."""
    spark = df.sparkSession
    path = f"{work_dir(spark, job)}/table"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
