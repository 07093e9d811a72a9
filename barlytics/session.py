"""Where jobs write their tables: a run folder under ``spark.checkpoint.dir``.

On a cluster ``spark.checkpoint.dir`` names a shared folder every executor
can reach; jobs that write tables or cut lineage put them there, one fresh
sub-folder per run.  Only a local-mode session without the setting gets a
temporary folder, created here and registered as its checkpoint folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job output"
            )
        root = tempfile.mkdtemp(prefix="barlytics-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
