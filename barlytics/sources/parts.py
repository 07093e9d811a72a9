"""Tables that grow in parts, each of which counts only once it is committed.

The rows of a part go to a folder of their own, and its row in the commit log
is written last.  Readers keep to the parts that the log names, so that a job
cut off anywhere leaves no trace and can simply start again.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions import ticker_bucket


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def write_part(rows: DataFrame, table_dir: str, *split: str) -> str:
    """Write rows, which have a Ticker, as a new part and return its name.

    Folders within the part are split by the columns ``split`` and by ticker
    bucket.  Adaptive execution divides a bucket that is too large for one task.
    """
    part = f"part-{uuid.uuid4().hex}"
    bucketed = rows.withColumn("bucket", ticker_bucket(F.col("Ticker"))).hint("rebalance", *split, "bucket")
    bucketed.write.partitionBy(*split, "bucket").parquet(f"{table_dir}/part={part}")
    return part


def read_parts(
    spark: SparkSession, table_dir: str, schema: str, commits: DataFrame, buckets: list[int] | None = None
) -> DataFrame:
    """The rows of the parts named in ``commits``, from the ticker ``buckets``
    given (only their folders are read) or from all."""
    rows = read_or_empty(spark, table_dir, f"{schema}, part string, bucket int")
    if buckets is not None:
        rows = rows.where(F.col("bucket").isin(buckets))
    return rows.join(commits.select("part"), "part", "left_semi")
