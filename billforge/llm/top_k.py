"""Exact search for the highest inner products, block by block.

Vectors are turned into whole numbers.  A component and its sign make a term,
and a block of vectors keeps for each component its largest and smallest value.
The sum of the best that each term can give bounds every score in the block.
Each query visits blocks in falling order of that bound and stops when the
bound is below its k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256             # vectors with one set of bounds
SHARD_VECTORS = 8_192   # vectors that meet a batch of queries in one task
BATCH_QUERIES = 4_096


def whole_vectors(df: DataFrame, key: str, vector: str, scale: int, *others: str) -> DataFrame:
    """(id, v) and other columns asked for: vectors as floor(scale * x), leaving out
    those that are null, empty or hold null or non-finite components."""
    limit = F.lit(float("inf"))
    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < limit), F.lit(False)))
    return (df.where(F.col(key).isNotNull() & (F.size(vector) > 0)).where(finite)
            .select(F.col(key).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * scale)).alias("v"), *others))


def best_in(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of one shard for each query of one batch."""
    empty = pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
    if queries.empty or vectors.empty:
        return empty
    found = []
    for width, same in queries.groupby(queries.v.str.len()):
        fitting = vectors[vectors.v.str.len() == width]
        fitting = fitting.assign(_v=fitting.v.map(tuple)).drop_duplicates(["id", "_v"])
        if len(fitting):
            found += list(pruned_search(same.id.to_numpy(), np.stack(same.v.to_numpy()).astype(np.float64),
                                        fitting.id.to_numpy(), np.stack(fitting.v.to_numpy()).astype(np.float64), k))
    return pd.concat(found) if found else empty


def pruned_search(query_ids, q, ids, v, k) -> Iterator[pd.DataFrame]:
    # Vectors with the same strongest term stand together, which tightens bounds.
    strongest = np.abs(v).argmax(1)
    order = np.lexsort((ids, v[np.arange(len(v)), strongest] > 0, strongest))
    ids, v = ids[order], v[order]
    blocks = [slice(at, at + BLOCK) for at in range(0, len(v), BLOCK)]
    high, low = (np.stack([f(v[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    visits = np.argsort(-bounds, axis=1)
    scores = np.full((len(q), k), -np.inf)
    best = np.full((len(q), k), np.iinfo(np.int64).max)
    for turn in range(len(blocks)):
        at = visits[:, turn]
        open_ = bounds[np.arange(len(q)), at] >= scores[:, -1]
        if not open_.any():
            break
        for block in np.unique(at[open_]):
            rows = np.flatnonzero(open_ & (at == block))
            own = ids[blocks[block]]
            new = np.where(query_ids[rows, None] == own, -np.inf, q[rows] @ v[blocks[block]].T)
            all_scores = np.hstack([scores[rows], new])
            all_ids = np.hstack([best[rows], np.broadcast_to(own, new.shape)])
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[rows], best[rows] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
    query, place = np.nonzero(scores > -np.inf)
    yield pd.DataFrame({"query_id": query_ids[query], "id": best[query, place],
                        "score": scores[query, place].astype("int64")})


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's k best vectors other than those of its own id, ties to the
    smaller id: (query_id, rank, id, score).

    Both sides are (id, v).  Vectors are dealt into shards and queries into
    batches of a bounded size, every shard meets every batch in a task of its
    own, and the short lists of a query are merged at the end.  Scores are
    exact: products of whole numbers stay far below 2**53.
    """
    shards = F.ceil(F.count("*") / SHARD_VECTORS)
    batches = F.ceil(F.count("*") / BATCH_QUERIES)
    number = vectors.agg(F.greatest(shards, F.lit(1)).cast("int").alias("_shards"))
    count = queries.agg(F.greatest(batches, F.lit(1)).cast("int").alias("_batches"))
    sizes = {**number.first().asDict(), **count.first().asDict()}
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(sizes[n] - 1)))
    left = (queries.groupBy("id").agg(F.min("v").alias("v"))
            .withColumn("_batch", F.pmod(F.xxhash64("id"), F.lit(sizes["_batches"])).cast("int"))
            .withColumn("_shard", each("_shards")))
    right = (vectors.withColumn("_shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(sizes["_shards"])).cast("int"))
             .withColumn("_batch", each("_batches")))
    lists = (left.groupBy("_batch", "_shard").cogroup(right.groupBy("_batch", "_shard"))
             .applyInPandas(lambda a, b: best_in(a, b, k), "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
