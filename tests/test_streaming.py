"""The drop-folder intake handles each file once across restarts, and a
file whose lines arrive in two batches gets the same outcome as one that
arrives whole."""

import os
import tempfile

from pyspark.sql import functions as F

from billforge.plans import streams
from billforge.streaming.drop_folder import ingest_drop_folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_changes_nothing(spark, sf001):
    bills = spark.read.parquet(os.path.join(sf001, "bills.parquet"))
    state = tempfile.mkdtemp(prefix="intake-state-")
    first = _rows(ingest_drop_folder(spark, sf001, bills, state, pattern="landed_lines.parquet"))
    again = _rows(ingest_drop_folder(spark, sf001, bills, state, pattern="landed_lines.parquet"))
    assert first == again
    assert len(first) == spark.read.parquet(os.path.join(sf001, "landed_lines.parquet")) \
        .select("file_path").distinct().count()


def test_two_batches_equal_one(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "landed_lines.parquet"))
    bills = spark.read.parquet(os.path.join(sf001, "bills.parquet"))
    src = tempfile.mkdtemp(prefix="intake-drop-")
    # Split every file's lines across two arrivals: odd then even line numbers.
    lines.filter(F.col("line_no") % 2 == 1).write.parquet(os.path.join(src, "a"))
    state = tempfile.mkdtemp(prefix="intake-state-")
    ingest_drop_folder(spark, os.path.join(src, "*"), bills, state)
    lines.filter(F.col("line_no") % 2 == 0).write.parquet(os.path.join(src, "b"))
    split = _rows(ingest_drop_folder(spark, os.path.join(src, "*"), bills, state))
    whole_state = tempfile.mkdtemp(prefix="intake-state-")
    whole = _rows(ingest_drop_folder(spark, sf001, bills, whole_state, pattern="landed_lines.parquet"))
    assert split == whole


def test_a_table_of_several_files_equals_one_file(spark, sf001):
    base = tempfile.mkdtemp(prefix="intake-tables-")
    for name in ("bills", "landed_lines"):
        table = f"{name}.parquet"
        spark.read.parquet(os.path.join(sf001, table)).repartition(3).write.parquet(os.path.join(base, table))
    assert _rows(streams.ingest_drop_folder(spark, base)) == _rows(streams.ingest_drop_folder(spark, sf001))
