"""Sharding by weighted rendezvous hashing of record keys.

Every shard draws a number for a key, and the highest wins.  The draws of the
other shards stay as they are when one is added or removed, so a new shard only
takes rows into itself, and a removed one only gives its own away.  A shard of
twice the weight wins twice as many keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts into which a shard is cut for numbering its rows.
PARTS = 1024


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key; null keys count as one key and share a shard.

    A draw is -weight / ln(u) with u even between 0 and 1 from the hash of key
    and shard number.
    """
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12)
        u = (bits.cast("double") + 0.5) / F.lit(float(2 ** 52))
        draws.append(F.struct((-F.lit(float(weight)) / F.log(u)).alias("draw"), F.lit(shard).alias("shard")))
    return F.greatest(*draws)["shard"] if len(draws) > 1 else F.lit(0)


def number_in_shards(df: DataFrame, shard: str, order: Sequence[str], parts: int = PARTS) -> DataFrame:
    """Add ``slot``, numbering each shard's rows from 0 without a gap.

    A shard may hold a large share of all rows, so its rows are numbered in
    parts by hash, each behind the rows of the parts before it.  Rows that are
    equal in ``order`` may swap their numbers.
    """
    placed = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(shard, "_part").agg(F.count("*").alias("_rows"))
              .select(shard, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*order))
    return (placed.withColumn("_within", within).join(starts, [shard, "_part"])
            .withColumn("slot", F.col("_start") + F.col("_within") - 1)
            .drop("_part", "_within", "_start"))
