"""Gap-free numbering in a global order.

``row_number()`` over a window with no partition moves every row into one
task.  Instead the rows are range-partitioned and sorted, each partition's
size is counted, and a running sum over the (few) partition sizes gives every
partition its offset; a row's number is its partition's offset plus its
position inside the partition.  The sorted rows are checkpointed first so the
counting pass and the numbering pass see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billforge.session import checkpoint_dir


def gap_free_index(df: DataFrame, order: list[str], name: str = "idx", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, …`` in the total order ``order``."""
    checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ordered.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, F.col("_off") + F.col("_mid") - F.col("_first") + F.lit(start)) \
        .drop("_pid", "_mid", "_first", "_off")
