"""Packing tokenised documents into sequences of fixed length.

Pieces that fill a sequence need no company.  The others are dealt into
partitions, and each is packed by best fit, longest pieces first.  Lower bounds
from dual-feasible functions then certify a partition's number of sequences.
Partitions with a gap to their bound give up the sequences that have room left;
those pieces are dealt anew among fewer partitions and packed again, as long as
that saves sequences.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billforge.llm.byte_bpe import SPLIT, tokenizer_tables
from billforge.llm.components import kept

PARTITION_PIECES = 8_192
ROWS_AT_ONCE = 256


class Encoder:
    """Token ids by a tokenizer JSON file.

    For byte-level files whose tokens are merged in the order of their ids, tiktoken
    gives the same ids at a fifth of the time.  It refuses some very long runs of
    white space, which are left to the other library."""

    def __init__(self, content: bytes):
        self.whole, self.fast = Tokenizer.from_str(content.decode()), None
        model = json.loads(content)
        split = model.get("pre_tokenizer") or {}
        if split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and not model.get("normalizer"):
            ids, merges, special = tokenizer_tables(model)
            merged = [ids.get(a + b, -1) for a, b in merges]
            if len(merged) + 256 == len(ids) and merged == sorted(merged) and merged[:1] != [-1]:
                self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ids,
                                              special_tokens={text: self.whole.token_to_id(text) for text in special})

    def encode(self, text: str) -> np.ndarray:
        if self.fast is not None:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
            except ValueError:
                pass
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=2)
def encoder(content: bytes) -> Encoder:
    """One encoder for each tokenizer file and Python worker."""
    return Encoder(content)


def pieces(documents: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
           capacity: int = 1024, end: int = 2) -> DataFrame:
    """(key, piece, start, length, ids): every document's token ids with ``end``
    behind them, as little-endian 32-bit numbers.

    Only documents longer than ``capacity`` are cut, into full pieces; the first one
    takes what is over.  A null text counts as empty, and each row is a document of
    its own, whatever its key."""
    with open(tokenizer_path, "rb") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, found = encoder(content.value).encode, []
        for rows in parts:
            for own, whole in zip(rows["key"], rows["text"]):
                ids = np.append(encode(whole or ""), np.array([end], "<u4"))
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                found += [(own, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                if len(found) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(found, columns=columns)
                    found = []
        if found:
            yield pd.DataFrame(found, columns=columns)

    columns = ["key", "piece", "start", "length", "ids"]
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return (rows.mapInPandas(cut, f"key {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("key", key))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length: longest first, into the fullest bin with room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room, levels, count = defaultdict(list), 0, 0     # levels: one bit for each amount of room
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = levels >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                levels ^= 1 << room
        else:
            own, room, count = count, capacity, count + 1
        bins[at], offsets[at] = own, capacity - room
        if room > length:
            with_room[room - length].append(own)
            levels |= 1 << (room - length)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that any packing needs.

    A dual-feasible function maps lengths so that whatever fits a bin still does.
    One kind rounds long lengths up to a whole bin and drops as short ones; the other
    rounds to multiples of 1/k of a bin."""
    sizes, counts = np.unique(lengths, return_counts=True)
    best = -(-int(sizes @ counts) // capacity)
    for short in range(1, capacity // 2 + 1):
        changed = np.where(sizes > capacity - short, capacity, np.where(sizes < short, 0, sizes))
        best = max(best, -(-int(changed @ counts) // capacity))
    for k in range(1, 21):
        scaled = sizes * (k + 1)
        changed = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int(changed @ counts) // (k * capacity)))
    return best


def packed_once(rows: DataFrame, partitions: int, turn: int, length: str, capacity: int) -> DataFrame:
    """Rows with their sequence, their place in it and whether to pack them again."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group[length].to_numpy(np.int64)
        bins, offsets = best_fit(lengths, capacity)
        again = np.zeros(int(bins.max()) + 1, bool)
        if len(again) > fewest_bins(lengths, capacity):
            # As many full sequences go along, those of most pieces, to fill the others' room.
            again = np.bincount(bins, lengths) < capacity
            members = np.where(again, 0, np.bincount(bins))
            again[np.argsort(-members, kind="stable")[:min(again.sum(), (~again).sum())]] = True
        number = turn * (1 << 56) + int(key[0]) * (1 << 24)
        return group.drop(columns="_part").assign(sequence_id=bins + number, offset=offsets, _again=again[bins])

    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(partitions)))
    return dealt.groupBy("_part").applyInPandas(fill, f"{fields}, sequence_id long, offset long, _again boolean")


def pack(rows: DataFrame, length: str = "length", capacity: int = 1024) -> DataFrame:
    """All rows with ``sequence_id`` and ``offset``, their place in a sequence of at
    most ``capacity``.  Sequences have no gaps and their numbers no order.

    Rows are packed by the column ``length``, where null counts as 0; one longer
    than the capacity stands alone.  Repeated rows are packed like any others.
    Columns named ``sequence_id`` or ``offset`` are replaced."""
    columns = [c for c in rows.columns if c not in ("sequence_id", "offset")]
    rows = kept(rows.select(*columns, F.coalesce(F.col(length), F.lit(0)).alias("_length"), F.monotonically_increasing_id().alias("_row")))
    alone = rows.where(F.col("_length") >= capacity).withColumns({"sequence_id": -1 - F.col("_row"), "offset": F.lit(0).cast("long")})
    open_rows = rows.where(F.col("_length") < capacity)
    # A sequence counts by the row at its start.
    sizes = lambda df: df.agg(F.count("*"), F.count_if((F.col("offset") == 0) & (F.col("_length") > 0))).first()
    parts = lambda count: max(1, -(-count // PARTITION_PIECES))

    partitions, turn, done = parts(open_rows.count()), 0, [alone]
    packed = kept(packed_once(open_rows, partitions, turn, "_length", capacity))
    while partitions > 1:
        again = packed.where("_again")
        count, before = sizes(again)
        partitions, turn = parts(count), turn + 1
        better = kept(packed_once(again.drop("sequence_id", "offset", "_again"), partitions, turn, "_length", capacity))
        if sizes(better)[1] >= before:
            break
        done.append(packed.where("not _again"))
        packed = better
    result = packed
    for part in done:
        result = result.unionByName(part, allowMissingColumns=True)
    return result.select(*columns, "sequence_id", "offset")
