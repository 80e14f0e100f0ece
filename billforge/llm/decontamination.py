"""Benchmark items found in documents, also with other numbers and names.

Words become templates: numbers, names (capitalised words) and units give way
to a placeholder of their kind, and the replaced words are kept as slots.  A
document holds an item if it has most of the item's windows of template words,
and if the slots agree: wherever the item repeats a value, the document must
repeat its own value for it.  One replaced word never hides an item: it costs a
long item few enough windows, and a short one is also looked for as a whole, with
any one word left open (below the width of a window, with none).

Documents and items meet in a hash join on windows.  Before it, a bitmap of the
items' window hashes, of fixed size, removes nearly all other windows where the
documents are read; it never removes a window that an item has.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from billforge.llm.byte_bpe import Remembered
from billforge.llm.components import kept

WINDOW = 5
LEAST_SHARE = 0.8
SHORT = 3               # windows side by side; items of fewer words are also looked for as a whole
LEAST_AGREEMENT = 0.8
BITMAP_BITS = 1 << 22
UNITS = frozenset("mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hours days kb mb gb % $ € £ usd eur".split())
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bare(word: bytes) -> str:
    return word.decode(errors="replace").strip(".,;:!?()[]{}\"'«»“”")


def template_word(word: bytes) -> tuple[int, str | None]:
    """The hash of a word's template, and the word itself if it fills a slot."""
    text = bare(word)
    if any(c.isdigit() for c in text):
        template, slot = "<number>", text
    elif text.lower() in UNITS:
        template, slot = "<unit>", text
    elif text[:1].isupper() and text[1:] == text[1:].lower():
        template, slot = "<name>", text
    else:
        template, slot = text.lower(), None
    return hash_text(template), slot


def hash_text(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little")


def window_hashes(words: list[int], width: int) -> np.ndarray:
    """A hash for each ``width`` neighbours; a shorter text is one window."""
    hashes = np.array(words, np.uint64)
    width = min(width, len(words)) or 1
    total = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        total = (total ^ (total >> np.uint64(29))) * MULTIPLIER + hashes[i:i + len(total)]
    return (total ^ (total >> np.uint64(32))) * MULTIPLIER


def whole_hashes(words: list[int], length: int, width: int) -> np.ndarray:
    """Hashes of all ``length`` neighbours, with each word left out in turn, or
    with none left out if they are fewer than ``width``."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    hashes = np.array(words, np.uint64)
    terms = [hashes[i:i + count] * np.uint64(pow(int(MULTIPLIER), i + 1, 2 ** 64)) for i in range(length)]
    total = np.sum(terms, axis=0, dtype=np.uint64)
    found = np.concatenate([total - term for term in terms]) if length >= width else total
    return (found ^ (found >> np.uint64(32))) * MULTIPLIER + np.uint64(length)


def windows(df: DataFrame, key: str, text: str, width: int, lengths: list[int], bitmap: np.ndarray | None = None) -> DataFrame:
    """(key, window, slots): a text's distinct template windows, each with the
    slots of its first occurrence, parted by tabs.  A text without words has none.

    Without slots (null) follow the plain words of an item that is one of the
    short ``lengths``, or with a ``bitmap``, of all places that may hold one."""
    sent = df.sparkSession.sparkContext.broadcast(bitmap)
    schema = StructType([StructField(key, LongType()), StructField("window", LongType()), StructField("slots", StringType())])

    def of(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        template, plain = Remembered(template_word), Remembered(lambda word: hash_text(bare(word).lower()))
        known = sent.value

        def possible(hashes: np.ndarray) -> np.ndarray:
            return np.arange(len(hashes)) if known is None else np.flatnonzero(
                known[(hashes % np.uint64(BITMAP_BITS)).astype(np.int64)])

        for rows in parts:
            keys, found, slots = [], [], []
            for own, content in zip(rows[key], rows[text]):
                split = (content or "").encode().split()
                words = [template[word] for word in split]
                hashes = window_hashes([word for word, _ in words], width)
                at = possible(hashes)
                unique, first = np.unique(hashes[at], return_index=True)
                keys += [own] * len(unique)
                found += unique.view(np.int64).tolist()
                slots += ["\t".join(slot for _, slot in words[i:i + width] if slot is not None) for i in at[first]]
                for length in lengths:
                    if known is not None or length == len(split):
                        hashes = whole_hashes([plain[word] for word in split], length, width)
                        unique = np.unique(hashes[possible(hashes)])
                        keys += [own] * len(unique)
                        found += unique.view(np.int64).tolist()
                        slots += [None] * len(unique)
            if keys:
                yield pd.DataFrame({key: keys, "window": found, "slots": slots})

    return df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias(key), text).mapInPandas(of, schema)


def contaminated(documents: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id",
                 text: str = "text", width: int = WINDOW) -> DataFrame:
    """Pairs of documents and the items they hold: (doc_id, item_id, share,
    agreement, same_values).

    ``share`` is the part of the item's template windows found in the document, and
    ``agreement`` the part of slots that keep to one value for each of the
    item's values.  Rows without a key take no part; rows of one key are judged
    together."""
    n_words = F.regexp_count(text, F.lit(r"\S+"))
    lengths = [row.n for row in items.select(n_words.alias("n")).where(F.col("n").between(1, SHORT * width - 1)).distinct().collect()]
    wanted = windows(items, item_key, text, width, lengths).groupBy(item_key, "window").agg(F.min("slots").alias("item_slots"))
    bits = wanted.select(F.pmod(F.col("window"), F.lit(BITMAP_BITS)).alias("bit")).distinct().toPandas().bit
    bitmap = np.zeros(BITMAP_BITS, bool)
    bitmap[bits.to_numpy(dtype=np.int64)] = True
    sizes = wanted.groupBy(item_key).agg(F.count("item_slots").alias("_size"))
    # One replaced word costs up to ``width`` windows.
    one_replaced = (F.col("_size") >= 2 * width) & (F.col("_found") >= F.col("_size") - width)
    # Used twice below, and small: the texts are read once.
    found = kept(windows(documents, doc_key, text, width, lengths, bitmap).groupBy(doc_key, "window").agg(F.min("slots").alias("slots"))
                 .join(wanted, "window"))
    shares = (found.groupBy(doc_key, item_key)
              .agg(F.count("item_slots").alias("_found"), F.max(F.col("item_slots").isNull()).alias("_whole"),
                   F.coalesce(F.min(F.col("slots") == F.col("item_slots")), F.lit(True)).alias("same_values"))
              .join(sizes, item_key).withColumn("share", F.col("_found") / F.col("_size"))
              .where(F.col("_whole") | one_replaced | (F.col("share") >= LEAST_SHARE)))
    pairs = F.explode_outer(F.arrays_zip(F.split("item_slots", "\t").alias("item"), F.split("slots", "\t").alias("document")))
    agreement = (found.join(shares.select(doc_key, item_key), [doc_key, item_key])
                 .select(doc_key, item_key, pairs.alias("slot")).groupBy(doc_key, item_key, "slot").agg(F.count("*").alias("n"))
                 .groupBy(doc_key, item_key, "slot.item").agg(F.max("n").alias("kept"), F.sum("n").alias("n"))
                 .groupBy(doc_key, item_key).agg((F.sum("kept") / F.sum("n")).alias("agreement")))
    return (shares.join(agreement, [doc_key, item_key]).where(F.col("_whole") | (F.col("agreement") >= LEAST_AGREEMENT))
            .select(doc_key, item_key, "share", "agreement", "same_values"))
