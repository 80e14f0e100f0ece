"""Passages that stand earlier in the corpus are removed from later documents.

A repeat of ``window`` words holds a whole block of half as many words, wherever
the blocks of its text begin.  So the blocks of every document, side by side,
are indexed by hash, and every rolling window of that width is a probe.  Around
each hit the repeat is extended: the windows of full width that touch the hit
are compared, and all that stand earlier make up the exact repeats.

Documents are dealt into groups of some megabytes.  Hashes are sent packed, one
row for a group and a range of hashes, and each at most once per group, so a
passage that a large share of all documents holds costs a few rows only.
Between groups, windows are told apart by 96 bits of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.llm.words import hashed_words, mixed, window_hashes

# Groups exchange one row each, so larger corpora have larger groups: they grow
# with the square root of the corpus, up to 64 MB at 100 TB.
LEAST_GROUP_BYTES = 4_000_000
MOST_GROUP_BYTES = 64_000_000
LAST = np.iinfo(np.int64).max   # documents without a key come last


class Group:
    """The documents of one group as one row of words, in order of their keys."""

    def __init__(self, rows: pd.DataFrame):
        keys = rows["key"].fillna(LAST).astype("int64")
        self.rows = rows.assign(_key=keys, text=rows.text.fillna("")).sort_values(["_key", "text"], kind="stable")
        self.words, self.sizes = hashed_words([text.encode() for text in self.rows.text])
        self.ends = np.cumsum(self.sizes)
        self.document = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and starts of all windows that lie in one document."""
        hashes = window_hashes(self.words, width)
        starts = np.flatnonzero(np.arange(len(hashes)) + width <= self.ends[self.document[:len(hashes)]])
        return hashes[starts], starts

    def checks(self, width: int) -> np.ndarray:
        """Another 32 bits for each of these windows."""
        starts = self.windows(width)[1]
        return (window_hashes(mixed(self.words + np.uint64(width)), width)[starts] >> np.uint64(32)).astype(np.uint32)


def ranges(hashes: np.ndarray, count: int) -> Iterator[tuple[int, slice]]:
    """The runs of sorted hashes that belong to each of ``count`` equal ranges."""
    numbers = ((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])) if len(numbers) else []
    for start, end in zip(starts, [*starts[1:], len(numbers)]):
        yield int(numbers[start]), slice(start, end)


def packed(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns)


def anchors(rows: pd.DataFrame, width: int, count: int) -> pd.DataFrame:
    """Probes and reference blocks of one group by range of hashes.  Of a hash,
    32 bits are enough here: a chance hit only costs a needless comparison."""
    group = Group(rows)
    hashes, starts = group.windows(width)
    first = (group.ends - group.sizes)[group.document[starts]]
    blocks = np.unique(hashes[(starts - first) % width == 0])
    hashes = np.unique(hashes)
    own = dict(ranges(blocks, count))
    low = lambda x: x.astype(np.uint32).tobytes()
    number = int(rows["group"].iloc[0])
    return packed([(at, number, low(hashes[part]), low(blocks[own.get(at, slice(0, 0))])) for at, part in ranges(hashes, count)],
                  ["range", "group", "probes", "blocks"])


def hits(rows: pd.DataFrame) -> pd.DataFrame:
    """Which probes of each group equal a block of another group, one bit each."""
    blocks = [np.frombuffer(b, np.uint32) for b in rows.blocks]
    owners = np.repeat(rows["group"].to_numpy(), [len(b) for b in blocks])
    known = np.concatenate(blocks)
    order = np.lexsort((owners, known))
    known, owners = known[order], owners[order]
    found = []
    for number, probes in zip(rows["group"], rows.probes):
        probes = np.frombuffer(probes, np.uint32)
        left, right = np.searchsorted(known, probes), np.searchsorted(known, probes, "right")
        hit = right > left
        hit[hit] = (owners[left[hit]] != number) | (owners[right[hit] - 1] != number)
        if hit.any():
            found.append((number, int(rows["range"].iloc[0]), np.packbits(hit).tobytes()))
    return packed(found, ["group", "range", "bits"])


def candidates(rows: pd.DataFrame, found: pd.DataFrame, width: int, window: int, count: int) -> pd.DataFrame:
    """The windows around hits, each with the first document that holds it."""
    columns = ["range", "group", "hashes", "checks", "documents"]
    if rows.empty:
        return packed([], columns)
    group = Group(rows)
    hashes, starts = group.windows(width)
    unique, inverse, times = np.unique(hashes, return_inverse=True, return_counts=True)
    hit = times > 1
    parts = dict(ranges(unique, count))
    for at, bits in zip(found["range"], found.bits):
        part = parts[at]
        hit[part] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=part.stop - part.start).astype(bool)
    near = np.zeros(len(group.words) + 1, np.int64)
    near[starts + 1] = hit[inverse]
    near = np.cumsum(near)
    hashes, starts = group.windows(window)
    touched = near[starts + window - width + 1] > near[starts]
    unique, first = np.unique(hashes[touched], return_index=True)
    checks = group.checks(window)[touched][first]
    documents = group.rows._key.to_numpy()[group.document[starts[touched][first]]]
    number = int(rows["group"].iloc[0])
    return packed([(at, number, unique[part].tobytes(), checks[part].tobytes(), documents[part].astype(np.int64).tobytes())
                   for at, part in ranges(unique, count)], columns)


def later(rows: pd.DataFrame) -> pd.DataFrame:
    """For each group, the windows that an earlier document elsewhere holds."""
    hashes = [np.frombuffer(h, np.uint64) for h in rows.hashes]
    groups = np.repeat(rows["group"].to_numpy(), [len(h) for h in hashes])
    hashes, documents = np.concatenate(hashes), np.concatenate([np.frombuffer(d, np.int64) for d in rows.documents])
    checks = np.concatenate([np.frombuffer(c, np.uint32) for c in rows.checks])
    order = np.lexsort((groups, documents, checks, hashes))
    hashes, checks, groups = hashes[order], checks[order], groups[order]
    repeated = np.append(False, (hashes[1:] == hashes[:-1]) & (checks[1:] == checks[:-1]))
    hashes, checks, groups = hashes[repeated], checks[repeated], groups[repeated]
    order = np.argsort(groups, kind="stable")
    numbers, starts = np.unique(groups[order], return_index=True)
    return packed([(int(n), hashes[part].tobytes(), checks[part].tobytes()) for n, part in zip(numbers, np.split(order, starts[1:]))],
                  ["group", "hashes", "checks"])


def removed(rows: pd.DataFrame, found: pd.DataFrame, window: int) -> pd.DataFrame:
    """The documents of a group without the words that repeats cover."""
    columns = ["key", "n_words", "n_removed", "kept"]
    if rows.empty:
        return packed([], columns)
    group = Group(rows)
    hashes, starts = group.windows(window)
    repeat = np.ones(len(hashes), bool)
    repeat[np.unique(hashes, return_index=True)[1]] = False
    if len(found):
        known = np.concatenate([np.frombuffer(h, np.uint64) for h in found.hashes])
        order = np.argsort(known)
        at = order[np.minimum(np.searchsorted(known, hashes, sorter=order), len(known) - 1)]
        repeat |= (known[at] == hashes) & (np.concatenate([np.frombuffer(c, np.uint32) for c in found.checks])[at] == group.checks(window))
    change = np.zeros(len(group.words) + window + 1, np.int64)
    change[starts[repeat]] += 1
    change[starts[repeat] + window] -= 1
    covered = np.cumsum(change)[:len(group.words)] > 0
    out = []
    for key, text, end in zip(group.rows["key"], group.rows.text, group.ends):
        words = text.encode().split()
        gone = covered[end - len(words):end]
        left = [word for word, g in zip(words, gone.tolist()) if not g] if gone.any() else words
        out.append((None if pd.isna(key) else int(key), len(words), len(words) - len(left), b" ".join(left).decode()))
    return packed(out, columns).astype({"key": "Int64"})


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """(key, n_words, n_removed, kept): every document without the words covered
    by a window of ``window`` words that also starts earlier, in a smaller key or
    further up in the same document.  Kept words are joined by single spaces.

    Null texts have no words.  Rows of one key are taken in order of their text,
    and rows without a key come last."""
    width = window // 2
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = max(1, size // int(min(max(LEAST_GROUP_BYTES, 6.4 * size ** 0.5), MOST_GROUP_BYTES)))
    dealt = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.pmod(
        F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key)), F.lit(count)).alias("group"))
    probes = dealt.groupBy("group").applyInPandas(
        lambda rows: anchors(rows, width, count), "range long, group long, probes binary, blocks binary")
    found = probes.groupBy("range").applyInPandas(hits, "group long, range long, bits binary")
    exact = dealt.groupBy("group").cogroup(found.groupBy("group")).applyInPandas(
        lambda rows, hit: candidates(rows, hit, width, window, count), "range long, group long, hashes binary, checks binary, documents binary")
    repeats = exact.groupBy("range").applyInPandas(later, "group long, hashes binary, checks binary")
    return (dealt.groupBy("group").cogroup(repeats.groupBy("group"))
            .applyInPandas(lambda rows, known: removed(rows, known, window), "key long, n_words long, n_removed long, kept string")
            .withColumnRenamed("key", key))
