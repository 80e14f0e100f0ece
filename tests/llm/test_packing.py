"""Packing: exact pieces, no gaps, and few sequences."""

import os

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from billforge.llm import packing


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(packed: pd.DataFrame, capacity: int) -> int:
    """Sequences have no gaps and hold at most ``capacity``; returns their number."""
    for _, rows in packed[packed.length > 0].sort_values("offset").groupby("sequence_id"):
        assert list(rows.offset) == [0, *np.cumsum(rows.length)[:-1]]
        assert rows.length.sum() <= capacity
    return packed.sequence_id.nunique()


def test_pieces_hold_the_ids_of_the_library(spark):
    texts = ["some words, don't  mind the   gaps\n\n é 漢字 12345", "<|endoftext|> as text <|endoftext|>", "", None, "word " * 500,
             "a" * 700, " " * 300 + "x", " \x1c½Ⅷ", "two words", "two words"]
    found = packing.pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), tokenizer(), capacity=64).toPandas()
    library = Tokenizer.from_file(tokenizer())
    for key, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        rows = found[found.doc_id == key].sort_values("piece")
        assert np.frombuffer(b"".join(rows.ids), "<u4").tolist() == ids
        assert list(rows.start) == [0, *np.cumsum(rows.length)[:-1]]
        assert (rows.length[1:] == 64).all() and rows.length.iloc[0] == (len(ids) - 1) % 64 + 1


def test_white_space_beyond_the_fast_library_is_encoded(spark):
    text = " " * 1_000_000
    encode = packing.Encoder(open(tokenizer(), "rb").read())
    assert encode.fast is not None
    assert encode.encode(text).tolist() == encode.whole.encode(text).ids


def test_bounds_hold_for_best_fit():
    rng = np.random.default_rng(5)
    for capacity in (7, 100):
        for _ in range(200):
            lengths = rng.integers(1, capacity, rng.integers(1, 40))
            bins, _ = packing.best_fit(lengths, capacity)
            assert np.bincount(bins, lengths).max() <= capacity
            assert packing.fewest_bins(lengths, capacity) <= bins.max() + 1 <= 1.5 * packing.fewest_bins(lengths, capacity) + 1
    assert packing.fewest_bins(np.full(10, 51), 100) == 10 and packing.fewest_bins(np.full(9, 34), 100) == 5


@pytest.mark.parametrize("partition", [500, 8_192])
def test_partitions_exchange_to_save_sequences(spark, monkeypatch, partition):
    monkeypatch.setattr(packing, "PARTITION_PIECES", partition)
    lengths = np.random.default_rng(6).integers(1, 1025, 3000).tolist() + [None, 0, 5000]
    rows = spark.createDataFrame([(x, "same") for x in lengths], "length int, offset string")
    packed = packing.pack(rows).toPandas()
    assert sorted(packed.length.fillna(-1)) == sorted(-1 if x is None else x for x in lengths)
    count = check(packed[packed.length <= 1024], 1024)
    assert count <= 1.02 * packing.fewest_bins(np.array(lengths[:3000]), 1024) + 1


def test_nothing_to_pack(spark):
    assert packing.pack(packing.pieces(spark.createDataFrame([], "doc_id long, text string"), tokenizer())).count() == 0
