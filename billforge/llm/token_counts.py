"""Exact token counts at every prefix of a text.

``steps`` holds one signed byte for each byte of the text: how much the token
count changes when the text is cut one byte later.  Its running sum up to a
position is the exact count of that prefix, so the length of a text, the cost
of any cut and the longest prefix within a budget follow without encoding
again.  (A count can fall: one more letter may complete a longer token.)

The counts follow from each other: the last token of a prefix is the one that
ends there and fits the last token of the prefix before it, and the count is
one more than at that shorter prefix.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from billforge.llm.byte_bpe import BytePairs, Remembered, Transducer, finder, read_tokenizer, split_pieces

# Counts inside a stretch don't depend on what stands before it.  White space
# belongs to the stretch behind it, because a cut within it changes its tokens.
STRETCHES = (r"(?:\s*[^\S ])?'(?:s|t|re|ve|m|ll|d)|\s*(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+")
split_stretches = finder(STRETCHES)
leading_space = re.compile(r"[^\S\x1c-\x1f]*").match
MOST_STRETCHES = 700_000


class PrefixCounter:
    def __init__(self, pairs: BytePairs, special: list[str]):
        self.last_tokens = Transducer(pairs).last_tokens
        self.stretches = Remembered(self.stretch_steps, MOST_STRETCHES)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def piece_counts(self, piece: str) -> list[int]:
        """Counts after each byte of a text within which nothing is split."""
        counts = [0]
        for token in self.last_tokens(piece.encode())[1:]:
            counts.append(counts[-len(token)] + 1)
        return counts[1:]

    def stretch_steps(self, stretch: str) -> bytes:
        space = stretch[:leading_space(stretch).end()]
        counts = self.piece_counts(space) if len(space) > 1 or space == stretch else []
        if len(space) < len(stretch):
            whole, before = [], 0
            for piece in split_pieces(stretch):
                own = self.piece_counts(piece)
                if piece in ("'re", "'ve", "'ll"):
                    own[1] = 2  # cut after two characters, it is no such ending
                whole += [before + n for n in own]
                before = whole[-1]
            counts += whole[len(counts):]
        return array("b", [after - n for n, after in zip([0, *counts], counts)]).tobytes()

    def plain_steps(self, text: str) -> bytes:
        return b"".join(map(self.stretches.__getitem__, split_stretches(text)))

    def steps(self, text: str) -> bytes:
        """A special string is one token once it is complete, and ordinary text
        while it is cut; the text behind it is encoded on its own."""
        out, start = [], 0
        for found in self.special.finditer(text) if self.special else ():
            before = self.plain_steps(text[start:found.start()])
            cut = self.plain_steps(text[start:found.end() - 1])
            out += [cut, array("b", [total(before) + 1 - total(cut)]).tobytes()]
            start = found.end()
        return b"".join([*out, self.plain_steps(text[start:])])


def total(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


@lru_cache(maxsize=2)
def counter(content: bytes) -> PrefixCounter:
    """One counter for each tokenizer file and Python worker."""
    return PrefixCounter(*read_tokenizer(content))


def prefix_steps(df: DataFrame, tokenizer_path: str, text: Column) -> Column:
    """Count changes per byte of a text (null: empty) by a tokenizer JSON file,
    which the driver reads and sends to the executors."""
    with open(tokenizer_path, "rb") as file:
        content = df.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def steps(texts: pd.Series) -> pd.Series:
        steps_of = counter(content.value).steps
        return pd.Series([steps_of(text or "") for text in texts], dtype=object)

    return steps(text)


@F.pandas_udf(LongType())
def token_count(steps: pd.Series) -> pd.Series:
    """Tokens of the whole text."""
    return pd.Series([total(x) for x in steps], dtype="int64")


@F.pandas_udf(LongType())
def tokens_before(steps: pd.Series, position: pd.Series) -> pd.Series:
    """Tokens of the text's first ``position`` bytes."""
    return pd.Series([total(x[:n]) for x, n in zip(steps, position)], dtype="int64")


@F.pandas_udf(StringType())
def within_budget(text: pd.Series, steps: pd.Series, budget: pd.Series) -> pd.Series:
    """The longest beginning of a text that has at most ``budget`` tokens."""
    cut = []
    for whole, changes, most in zip(text, steps, budget):
        data = (whole or "").encode()
        starts = np.append((np.frombuffer(data, np.uint8) & 0xC0) != 0x80, True)
        counts = np.append(0, np.frombuffer(changes, np.int8).cumsum(dtype=np.int64))
        cut.append(data[:np.flatnonzero(starts & (counts <= most))[-1]].decode())
    return pd.Series(cut, dtype=object)
