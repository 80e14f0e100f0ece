"""Join helpers.

Rule tables (runs, VAT rates, discount rules) are small, but no operator
assumes it.  Joins are written plainly and the planner decides: it
broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides,
and adaptive execution re-checks the real size of shuffled sides at run time.
``dimension`` makes that threshold explicit for a rule table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: list[str], order: list, tasks: int | None = None) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order`` (a total order).

    The rows are shuffled by key before they are sorted, so they are sorted once,
    in tasks whose size follows the shuffle and not the files read, or in as many
    as ``tasks``.  Columns that nothing reads later are not shuffled.
    """
    best = Window.partitionBy(*keys).orderBy(*order)
    dealt = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    picked = dealt.withColumn("_row", F.row_number().over(best)).where("_row = 1")
    return picked.select(*keys, *[c for c in df.columns if c not in keys])
