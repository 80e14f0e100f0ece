"""Each stage of the corpus pipeline on small, odd tables."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, keep string, spans int, site_quality int, _row int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents with copies, nulls and columns that also operators use."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    copied, own, leaked = text(60), text(60), text(40)
    rows = [(1, copied), (2, copied + " more"), (2, own), (3, text(50) + " mail a.b@example.org now"), (4, None), (5, ""),
            (6, f"{text(20)} {leaked} {text(20)}"), (7, "same row " + own[:200]), (7, "same row " + own[:200]), (None, text(30))]
    rows += [(i, text(40)) for i in range(10, 40)]
    base = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), "k", 1, 2, 3) for i, t in rows], SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10, 40)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def texts(df):
    return sorted((row.doc_id or 0, row.text or "") for row in df.collect())


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_take_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = stage(spark, docs, folder)
    assert result.dtypes == docs.dtypes
    assert {tuple(row) for row in result.select("keep", "spans", "site_quality", "_row").collect()} == {("k", 1, 2, 3)}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_a_copy_costs_no_other_text_of_its_id(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, after = texts(docs), texts(corpus_pipeline.one_of_each(spark, docs, folder))
    copies = [row for row in before if row[0] in (1, 2) and row[1].startswith(before[1][1][:100])]
    assert len(copies) == 2 and len(set(copies) & set(after)) == 1
    assert set(before) - set(after) < set(copies)
    assert len(after) == len(before) - 2    # one copy and one repeated row


def test_whole_pipeline_ends_in_token_ids(spark, folder):
    result = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert 6 not in result and 3 in result
    assert all(len(row.token_ids) == 4 * row.n_tokens for row in result.values())
