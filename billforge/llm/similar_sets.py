"""Documents linked by the Jaccard similarity of their word n-grams.

Candidates: a set that has members in more parts of the hash range than two
similar sets may differ in has one of these parts in common with each of them.
Sets that share a part form a neighbourhood, and every true link lies within one.

A common passage can join very different sets in one large neighbourhood.  So sets
first meet as parity sketches, a small part of their size: each n-gram flips one
bit, and two sets differ in at least as many n-grams as their sketches in bits.
What that bound does not part stays together.

Inside a neighbourhood, an index then lists the sets that hold each n-gram, in order
of set size.  A set's overlaps with all others are derived from those of the set
before it, which is often highly similar: only the n-grams in which the two
differ are looked up, and the head of each list, with sets too small to link,
is skipped.

Equal sets are handled as one.  They are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billforge.llm.components import components, kept
from billforge.llm.words import hashed_words, window_hashes

TEXTS_AT_ONCE = 500
TILE = 2_000            # sets that meet in one task, twice at most
SKETCH_TILE = 20_000    # the same for their sketches
BITMAP_BITS = 1 << 23
CLASS_GROWTH = 1.5
BAND_GROWTH = 2.0       # large neighbourhoods are compared in bands of set sizes


def gram_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes; A-Z count as a-z."""
    hashes, counts = hashed_words([(text or "").encode().lower() for text in texts])
    windows, start = window_hashes(hashes, width), 0
    for count in counts.tolist():
        grams = windows[start:start + count - width + 1] if count >= width else window_hashes(hashes[start:start + count], max(count, 1))
        grams = np.sort(grams)
        yield grams[np.append(True, grams[1:] != grams[:-1])] if len(grams) else grams
        start += count


def number_of(grams: np.ndarray) -> int:
    mixed = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return int((mixed.sum() + np.uint64(len(grams))).astype(np.int64))


def size_class(size: int) -> int:
    return int(np.floor(np.log(size) / np.log(CLASS_GROWTH) + 1e-9))


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two linked sets have one in common: one for each part
    of the hash range that holds members, within each class of sizes that holds
    a set of this size or a larger one it may link to.

    Sets of sizes m and n with similarity s differ in at most
    (m + n) * (1 - s) / (1 + s) members, and so in no more parts.  A set with
    members in more parts than that shares one of them with every set it is
    linked with.  If it has too few, as small sets may, it adds the keys of a
    cut into twice as many parts, and so on.  Of two linked sets, the one that
    stops first meets the other in its last cut.

    Only so many parts are needed as may differ, and one more: counted from the
    lowest, no more than those that differ stand before the first one in common."""
    size, keys = len(grams), []
    largest = size * 100 // percent
    mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    for own in range(size_class(size), size_class(largest) + 1):
        limit = CLASS_GROWTH ** (own + 1)
        differ = (size + min(largest, int(limit))) * (100 - percent) // (100 + percent)
        parts, filled = int(2 * limit * (100 - percent) / (100 + percent)) + 1, 0
        while filled <= differ:
            part = (grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            filled = len(starts)
            numbers = part[starts] + np.uint64((own << 32) + (parts << 40))
            key = (np.add.reduceat(mixed, starts) ^ (numbers * np.uint64(0xC2B2AE3D27D4EB4F))) * np.uint64(0xD6E8FEB86659FD93)
            keys.append((key ^ (key >> np.uint64(32)))[:differ + 1])
            parts *= 2
    return np.concatenate(keys).view(np.int64)


def parity_sketch(grams: np.ndarray) -> bytes:
    """One bit for each n-gram or more, a power of two and at least 64, of which
    every n-gram flips one.  Its halves combined by XOR are the sketch of half the size."""
    bits = 1 << max(6, (len(grams) - 1).bit_length())
    flips = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(bool), bitorder="little").tobytes()


def possible_links(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """As ``links``, but of all sets that may be linked by their sketches."""
    widths = np.array([len(sketch) for sketch in sketches])
    levels, first = {}, np.arange(len(sizes))
    for width in np.unique(widths)[::-1].tolist():
        # Sets stand in order of size: those with sketches of this width or wider are the last ones.
        own = np.frombuffer(b"".join(x for x in sketches if len(x) == width), np.uint64).reshape(-1, width // 8)
        wider = levels.get(width * 2)
        if wider is None and levels:
            above = min(levels)
            wider = levels[above]
            while wider.shape[1] * 8 > width * 2:
                wider = wider[:, :wider.shape[1] // 2] ^ wider[:, wider.shape[1] // 2:]
        levels[width] = own if wider is None else np.vstack([own, wider[:, :width // 8] ^ wider[:, width // 8:]])
    for i, size in enumerate(sizes.tolist()):
        least = int(np.searchsorted(sizes, -(-size * percent // 100)))
        if least == i:
            continue
        level = levels[int(widths[least])]
        start = len(sizes) - len(level)
        apart = np.bitwise_count(level[least - start:i - start] ^ level[i - start]).sum(1, dtype=np.int64)
        linked = np.flatnonzero(apart * (100 + percent) <= (sizes[least:i] + size) * (100 - percent)) + least
        groups = np.unique(first[linked])
        if len(groups):
            first[i] = groups[0]
            if len(groups) > 1:
                first[:i][np.isin(first[:i], groups[1:])] = groups[0]
    return first


def links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of some distinct sets, the first set of those it is linked with,
    directly or through others.  The sets stand in order of size."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    grams, members = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(count), sizes)
    order = np.argsort(members, kind="stable")
    starts = np.searchsorted(members[order], np.arange(len(grams) + 1))
    owners = owners[order]
    shared = np.diff(starts) > 1
    own = [part[shared[part]] for part in np.split(members, np.cumsum(sizes)[:-1])]

    def holders(wanted: np.ndarray, least: int) -> np.ndarray:
        lists = [owners[starts[g]:starts[g + 1]] for g in wanted]
        lists = [x[np.searchsorted(x, least):] if x[0] < least else x for x in lists]
        return np.bincount(np.concatenate(lists), minlength=count) if lists else np.zeros(count, np.int64)

    first = np.arange(count)
    overlap, before = np.zeros(count, np.int64), np.zeros(0, np.int64)
    for i in range(count):
        least = np.searchsorted(sizes, -(-sizes[i] * percent // 100))
        gone, new = np.setdiff1d(before, own[i], True), np.setdiff1d(own[i], before, True)
        if len(gone) + len(new) < len(own[i]):
            overlap = overlap - holders(gone, least) + holders(new, least)
        else:
            overlap = holders(own[i], least)
        before = own[i]
        common = overlap[least:i]
        linked = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[least:i] - common)) + least
        if len(linked):
            groups = np.unique(np.append(first[linked], i))
            first[np.isin(first[:i + 1], groups).nonzero()[0]] = groups[0]
    return first


def linked_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, percent: int = 90) -> DataFrame:
    """(key, size, component): a document's number of distinct n-grams, and the
    smallest key that it reaches by links of at least ``percent`` similarity.

    A text with fewer words than ``width`` is one n-gram.  Texts without words
    are linked with nothing.  Of documents without a key, those alone in their
    component have none there either.  ``percent`` must be above 50: less similar
    sets need not share a part."""
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")

    def described(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for rows in slices(parts):
            found = []
            for own, grams in zip(rows["key"], gram_sets(rows["text"], width)):
                number = number_of(grams) if len(grams) else None
                fresh = number is not None and number not in seen
                seen.add(number)
                found.append((None if pd.isna(own) else int(own), len(grams), number, part_keys(grams, percent) if fresh else [],
                              parity_sketch(grams) if fresh else None))
            yield pd.DataFrame({"key": pd.array([f[0] for f in found], "Int64"), "size": [f[1] for f in found],
                                "number": pd.array([f[2] for f in found], "Int64"), "parts": [f[3] for f in found],
                                "sketch": [f[4] for f in found]})

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    table = kept(rows.mapInPandas(described, "key long, size long, number long, parts array<long>, sketch binary"))

    parts = table.select(F.explode("parts").alias("part"), "number")
    near = (parts.withColumn("low", F.min("number").over(Window.partitionBy("part")))
            .where("number != low").select(F.col("number").alias("a"), F.col("low").alias("b")))
    sets = (table.where("sketch is not null").groupBy(F.col("number").alias("node"))
            .agg(F.min("size").alias("size"), F.min("sketch").alias("sketch")))
    areas = kept(neighbourhoods(near).join(sets, "node"))
    areas = kept(neighbourhoods(sketched_links(areas, percent)).join(areas.select("node", "size"), "node"))
    labels = components(true_links(rows, areas, width, percent))

    joined = table.select("key", "size", "number").join(labels.withColumnRenamed("node", "number"), "number", "left")
    joined = joined.withColumn("component", F.coalesce("component", "number"))
    smallest = joined.where("component is not null").groupBy("component").agg(F.min("key").alias("smallest"))
    return joined.join(smallest, "component", "left").select(
        F.col("key").alias(key), "size", F.coalesce("smallest", "key").alias("component"))


def slices(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, few at a time, which bounds a task's memory."""
    for rows in parts:
        for start in range(0, len(rows), TEXTS_AT_ONCE):
            yield rows.iloc[start:start + TEXTS_AT_ONCE]


def sets_of(rows: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, grams): once each, the sets that ``nodes`` names, and few others.

    A bitmap of fixed size keeps most others from being sent.  Copies of a set
    from several input partitions become one before the tasks that compare sets
    receive them."""
    bits = nodes.select(F.pmod(F.col("node"), F.lit(BITMAP_BITS)).alias("bit")).distinct().toPandas().bit
    bitmap = np.zeros(BITMAP_BITS, bool)
    bitmap[bits.to_numpy(dtype=np.int64)] = True
    sent = rows.sparkSession.sparkContext.broadcast(np.packbits(bitmap))

    def wanted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, seen = np.unpackbits(sent.value), set()
        for batch in slices(parts):
            found = {}
            for grams in gram_sets(batch["text"], width):
                number = number_of(grams)
                if len(grams) and known[number % BITMAP_BITS] and number not in seen:
                    seen.add(number)
                    found[number] = grams.tobytes()
            if found:
                yield pd.DataFrame({"node": list(found), "grams": list(found.values())})

    return rows.select("text").mapInPandas(wanted, "node long, grams binary").dropDuplicates(["node"])


def neighbourhoods(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``."""
    found = components(edges)
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())


MEETING = ["component", "band", "x", "y"]


def meetings(areas: DataFrame, tile: int, percent: int) -> DataFrame:
    """Every node of ``areas`` (node, component, size) with the tasks in which it
    meets the sets that it may be linked with.

    Large neighbourhoods are cut into bands of set sizes; a band also takes those
    sets below it that are large enough to link into it.  A band that is still large
    is cut into tiles, and each pair of tiles meets in a task of its own."""
    band = lambda size: F.floor(F.log(size) / F.log(F.lit(BAND_GROWTH)) + 1e-9).cast("int")
    own, highest = band(F.col("size")), band(F.col("size") * 100 / percent)
    large = areas.groupBy("component").agg((F.count("*") > tile).alias("large"))
    banded = areas.select("node", "component", "size").join(large, "component").withColumn("band", F.explode(
        F.when(F.col("large"), F.sequence(own, highest)).otherwise(F.array(F.lit(0)))))
    sizes = banded.groupBy("component", "band").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    placed = banded.join(sizes, ["component", "band"]).withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    return placed.select("node", "component", "band", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.struct(F.least("tile", other).alias("x"), F.greatest("tile", other).alias("y")))).alias("pair")
    ).select("node", "component", "band", "pair.*")


def edges_to(nodes: np.ndarray, first: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"a": nodes, "b": nodes[first]})[first != np.arange(len(nodes))]


def sketched_links(areas: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all sets which their sketches do not part."""
    def compared(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "node"])
        return edges_to(group.node.to_numpy(), possible_links(group["size"].to_numpy(), list(group.sketch), percent))

    return (areas.select("node", "size", "sketch").join(meetings(areas, SKETCH_TILE, percent), "node")
            .groupBy(*MEETING).applyInPandas(compared, "a long, b long"))


def true_links(rows: DataFrame, areas: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) between sets that are linked, enough to connect them all."""
    def compared(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(grams, np.uint64) for grams in group.grams]
        order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][:4].tolist()))
        nodes = group.node.to_numpy()[order]
        return edges_to(nodes, links([sets[i] for i in order], percent))

    return (sets_of(rows, areas, width).join(meetings(areas, TILE, percent), "node")
            .groupBy(*MEETING).applyInPandas(compared, "a long, b long"))
