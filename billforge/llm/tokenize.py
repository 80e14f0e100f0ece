"""Byte-level BPE encoding and decoding of text columns.

The merge table becomes a lazily determinised finite-state transducer over bytes
(see ``byte_bpe``), which names the last token of every prefix.  A token is
emitted once all that may follow agrees on it, so long texts that nothing splits
take no more working memory than short ones.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.llm.byte_bpe import BytePairs, Remembered, Transducer, read_ranks, split_pieces

MOST_PIECES = 700_000
PART = 4096             # bytes read before tokens are emitted


class Encoder:
    def __init__(self, pairs: BytePairs):
        self.transducer = Transducer(pairs)
        self.code = {token: i.to_bytes(4, "little") for token, i in pairs.ids.items()}
        self.pieces = Remembered(self.encode_piece, MOST_PIECES)

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a text that nothing splits."""
        data, code = piece.encode(), self.code
        if len(data) <= PART:
            lasts = self.transducer.last_tokens(data)
            return b"".join([code[token] for token in self.transducer.back_from(len(data), lasts)])
        parts = (data[at:at + PART] for at in range(0, len(data), PART))
        return b"".join([code[token] for found in self.transducer.tokens(parts) for token in found])

    def encode(self, text: str) -> bytes:
        """Packed ids of a text."""
        return b"".join(map(self.pieces.__getitem__, split_pieces(text)))


def decode_stream(parts: Iterable[bytes]) -> Iterator[str]:
    """Text of a stream of token bytes, each part as soon as it is whole.

    The incremental UTF-8 decoder keeps the first bytes of an unfinished
    character until the next part brings the rest; bytes that can't be part
    of a character become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for part in parts:
        if text := decoder.decode(part):
            yield text
    if text := decoder.decode(b"", final=True):
        yield text


@lru_cache(maxsize=2)
def encoder(content: bytes) -> Encoder:
    """One encoder for each rank file and Python worker."""
    return Encoder(read_ranks(content))


@lru_cache(maxsize=2)
def token_bytes(content: bytes) -> dict[int, bytes]:
    return {int.from_bytes(code, "little"): token for token, code in encoder(content).code.items()}


class ByteBpe:
    """Encoding and decoding of columns by one rank file.

    The file is read once by the driver and sent to the executors, which need
    no copy of their own.
    """

    def __init__(self, df: DataFrame, ranks_path: str):
        with open(ranks_path, "rb") as file:
            self.content = df.sparkSession.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text as binary, 4 little-endian bytes each; a null
        text counts as empty and has no ids."""
        content = self.content

        @F.pandas_udf("binary")
        def encoded(texts: pd.Series) -> pd.Series:
            encode = encoder(content.value).encode
            return pd.Series([encode(text or "") for text in texts], dtype=object)

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """Text of packed token ids; null gives null."""
        content = self.content

        @F.pandas_udf("string")
        def decoded(packed: pd.Series) -> pd.Series:
            look_up = token_bytes(content.value).__getitem__
            return pd.Series([None if ids is None else "".join(decode_stream(chunks(ids, look_up)))
                              for ids in packed], dtype=object)

        return decoded(ids)


def chunks(packed: bytes, look_up, tokens: int = 4096) -> Iterator[bytes]:
    """The bytes of some thousand tokens at a time."""
    for at in range(0, len(packed), 4 * tokens):
        yield b"".join(map(look_up, memoryview(packed[at:at + 4 * tokens]).cast("I")))


def encode_documents(documents: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and the ``decoded`` text to each document.

    Documents without text get no ids and an empty decoded text.  Columns of
    these two names are replaced; others stay as they are.
    """
    bpe = ByteBpe(documents, ranks_path)
    return documents.withColumn("token_ids", bpe.encode(F.col(text))).withColumn("decoded", bpe.decode(F.col("token_ids")))
