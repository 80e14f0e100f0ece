"""Hard negatives: vectors of another label that score just below a positive.

A batch of anchors is joined by a spanning tree of short edges.  An anchor's
scores differ from its parent's by at most the length of the edge times the
length of the candidate vector.  So each candidate's score is known within
bounds before it is worked out, and only candidates whose bounds overlap the
wanted window of scores are scored again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billforge.llm.components import kept

BATCH_ANCHORS = 2_048   # anchors in one tree
SHARD_VECTORS = 4_096   # candidates that meet a batch in one task


def matrix(vectors: pd.Series, largest: int) -> np.ndarray:
    """Rows of whole numbers in a type that holds their inner products exactly."""
    return np.stack(vectors.to_numpy()).astype(np.float64 if largest < 2 ** 53 else np.longdouble)


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """(node, parent, distance) from the first point on, each parent before its
    children; always the point closest to the tree is added.  The first point is
    its own parent."""
    points = points.astype(np.float64)
    squares = (points ** 2).sum(1)
    near, parent = np.full(len(points), np.inf), np.zeros(len(points), np.int64)
    tree, node = [(0, 0, 0.0)], 0
    for _ in range(len(points) - 1):
        near[node] = np.nan
        apart = np.maximum(squares + squares[node] - 2 * (points @ points[node]), 0)
        closer = apart < near
        near[closer], parent[closer] = apart[closer], node
        node = int(np.nanargmin(near))
        tree.append((node, int(parent[node]), float(np.linalg.norm(points[node] - points[parent[node]]))))
    return tree


def walk(anchors: np.ndarray, vectors: np.ndarray, wanted: Callable, use: Callable) -> None:
    """Score candidates for each anchor along the tree.  ``wanted(anchor, low,
    high)`` marks those to score by their bounds; ``use(anchor, places, scores)``
    gets the exact scores."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    low = np.full((len(anchors), len(vectors)), -np.inf)
    high = -low
    for node, parent, distance in spanning_tree(anchors):
        if node != parent:
            # The second term covers what rounding may add to a bound.
            reach = lengths * (distance * (1 + 1e-9) + 1e-12 * np.linalg.norm(anchors[node].astype(np.float64))) + 1
            low[node], high[node] = low[parent] - reach, high[parent] + reach
        places = np.flatnonzero(wanted(node, low[node], high[node]))
        scores = vectors[places] @ anchors[node]
        low[node, places] = high[node, places] = scores
        use(node, places, scores.astype(np.int64))


def same_width(anchors: pd.DataFrame, vectors: pd.DataFrame):
    """Pairs of anchors and candidates whose inner product exists, with matrices.
    Of rows with one id, the one of smallest label and vector counts."""
    if anchors.empty or vectors.empty:
        return
    vectors = vectors.assign(_order=vectors.v.map(tuple)).sort_values(["id", "label", "_order"]).drop_duplicates("id")
    for width, own in anchors.groupby(anchors.v.str.len()):
        fitting = vectors[vectors.v.str.len() == width]
        if len(fitting):
            most = [max(max(map(abs, map(int, (v.min(), v.max())))) for v in side.v) for side in (own, fitting)]
            largest = width * most[0] * most[1]
            yield own, fitting, matrix(own.v, largest), matrix(fitting.v, largest)


def best_positives(anchors: pd.DataFrame, vectors: pd.DataFrame, count: int) -> pd.DataFrame:
    """The best candidates of each anchor's own label in one shard."""
    found = []
    for own, fitting, a, v in same_width(anchors, vectors):
        ids, labels = fitting.id.to_numpy(), fitting.label.to_numpy()
        own_ids, own_labels = own.id.to_numpy(), own.label.to_numpy()

        def wanted(node, low, high):
            alike = (labels == own_labels[node]) & (ids != own_ids[node])
            if alike.sum() <= count:
                return alike
            return alike & (high >= np.partition(low[alike], -count)[-count])

        def use(node, places, scores):
            for at in np.lexsort((ids[places], -scores))[:count]:
                found.append((own_ids[node], ids[places[at]], scores[at]))

        walk(a, v, wanted, use)
    return pd.DataFrame(found, columns=["anchor_id", "id", "score"], dtype="int64")


def best_negatives(anchors: pd.DataFrame, vectors: pd.DataFrame, count: int, least: int, most: int) -> pd.DataFrame:
    """The best candidates of other labels in one shard whose score is between
    ``least`` and ``most`` percent of a positive's, for each positive."""
    found = []
    for own, fitting, a, v in same_width(anchors, vectors):
        ids, labels = fitting.id.to_numpy(), fitting.label.to_numpy()
        own_ids, own_labels = own.id.to_numpy(), own.label.to_numpy()
        # Whole scores: 100 * score must lie between least and most times the positive's.
        windows = [[(-(-least * int(p["score"]) // 100), most * int(p["score"]) // 100, p) for p in positives] for positives in own.positives]

        def wanted(node, low, high):
            overlap = np.zeros(len(ids), bool)
            for bottom, top, _ in windows[node]:
                overlap |= (high >= bottom) & (low <= top)
            return overlap & (labels != own_labels[node])

        def use(node, places, scores):
            order = np.lexsort((ids[places], -scores))
            places, falling = places[order], -scores[order]
            for bottom, top, positive in windows[node]:
                start, end = np.searchsorted(falling, -top), np.searchsorted(falling, -bottom, "right")
                for at in range(start, min(end, start + count)):
                    found.append((own_ids[node], positive["id"], positive["score"], ids[places[at]], -falling[at]))

        walk(a, v, wanted, use)
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "id", "score"], dtype="int64")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both sides are (id, label, v) with vectors of whole numbers.  An anchor's
    positives are the candidates of its label with the highest inner products; for
    each of them the best candidates of other labels follow whose score is between
    ``least`` and ``most`` percent of the positive's.  Ties go to the smaller id.

    Rows without a label take no part, and an anchor is no candidate of its own.
    Of rows with one id, the one of smallest label and vector counts.  Every batch
    of anchors meets every shard of candidates in a task of its own, and the short
    lists are merged at the end."""
    whole = lambda df: df.where("id is not null and label is not null")
    sizes = [max(1, -(-whole(df).count() // size)) for df, size in ((anchors, BATCH_ANCHORS), (vectors, SHARD_VECTORS))]
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = (whole(anchors).groupBy("id").agg(F.min(F.struct("label", "v")).alias("_row"))
             .select("id", "_row.*", F.pmod(F.xxhash64("id"), F.lit(sizes[0])).cast("int").alias("batch")))
    shards = (whole(vectors).withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(sizes[1])).cast("int"))
              .withColumn("batch", each(sizes[0])).groupBy("batch", "shard"))
    meet = lambda left: left.withColumn("shard", each(sizes[1])).groupBy("batch", "shard").cogroup(shards)
    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))

    alike = (meet(asked).applyInPandas(lambda a, v: best_positives(a, v, positives), "anchor_id long, id long, score long")
             .withColumn("_rank", best("anchor_id")).where(F.col("_rank") <= positives)
             .groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    paired = kept(asked.join(alike.withColumnRenamed("anchor_id", "id"), "id"))
    return (meet(paired).applyInPandas(lambda a, v: best_negatives(a, v, negatives, least, most),
                                       "anchor_id long, positive_id long, positive_score long, id long, score long")
            .withColumn("rank", best("anchor_id", "positive_id")).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
