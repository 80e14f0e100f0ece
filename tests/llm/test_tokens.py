"""Encoding, decoding and counting against the public tokenizer libraries."""

import os
import random
from array import array

import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from billforge.llm import token_counts, tokenize
from billforge.llm.byte_bpe import SPLIT, Transducer, read_ranks

# Made-up texts with odd white space, endings, numerals and special strings.
TEXTS = [None, "", " ", "  \n\n x", "don't we'RE '' 'll", "a  b\t\tc ½ ² 12³", "aaaaaaaaaaaaaaaaaaaaa", "naïve 中文 и ß 🙂🙂",
         "one<|endoftext|> two", "x \x1c_y__z", "word " * 3000, "word " * 3000]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    path = file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as content:
        ranks = read_ranks(content.read()).ids
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    rows = tokenize.encode_documents(df, path).orderBy("id").collect()
    assert [array("I", row.token_ids).tolist() for row in rows] == [library.encode_ordinary(t or "") for t in TEXTS]
    assert [row.decoded for row in rows] == [t or "" for t in TEXTS]


def test_tokens_are_emitted_while_a_long_run_is_read():
    with open(file("byte_bpe_multi_50k.tiktoken"), "rb") as content:
        pairs = read_ranks(content.read())
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=pairs.ids, special_tokens={})
    rng = random.Random(5)
    for letters in ("a", "etaoinshr", "ab"):
        text, read, emitted = "".join(rng.choices(letters, k=6000)), 0, []

        def parts():
            nonlocal read
            for read in range(50, 6001, 50):
                yield text[read - 50:read].encode()

        for tokens in Transducer(pairs).tokens(parts()):
            emitted += tokens
            assert read - len(b"".join(emitted)) <= 500
        assert [pairs.ids[token] for token in emitted] == library.encode_ordinary(text)


def test_stream_decoder_waits_for_whole_characters():
    assert list(tokenize.decode_stream([b"a\xe4", b"\xb8", b"\xadb", b"\xff", b"\xe4"])) == ["a", "中b", "�", "�"]


def test_every_prefix_has_its_exact_count(spark):
    library = tokenizers.Tokenizer.from_file(file("byte_bpe_50k.json"))
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    with open(file("byte_bpe_50k.json"), "rb") as content:
        counter = token_counts.counter(content.read())
    for text in TEXTS[1:-2]:
        steps = counter.steps(text)
        for end in range(len(text) + 1):
            assert token_counts.total(steps[:len(text[:end].encode())]) == count(text[:end]), (text, end)


def test_budget_cut_is_the_longest_that_fits(spark):
    df = spark.createDataFrame([("one two three",), ("中中中",), ("",), (None,)], "text string")
    steps = token_counts.prefix_steps(df, file("byte_bpe_50k.json"), F.col("text"))
    cut = df.select(token_counts.within_budget("text", steps, F.lit(2)).alias("cut")).collect()
    assert [row.cut for row in cut][0] == "one two" and [row.cut for row in cut][2:] == ["", ""]


@pytest.mark.parametrize("text", ["", "ab"])
def test_empty_table(spark, text):
    df = spark.createDataFrame([], "id int, text string, token_ids string")
    assert tokenize.encode_documents(df, file("byte_bpe_multi_50k.tiktoken")).count() == 0
