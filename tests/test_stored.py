"""Stored tables, the ledger's slices, registers and monthly feed runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from billforge.operators import publication, transfer
from billforge.plans import ledger
from billforge.sources.stored import StoredTables

ROW = "slice string, id long, amount long"


@pytest.fixture
def store(spark, tmp_path):
    return StoredTables(spark, str(tmp_path / "store"))


def slices(spark, *names):
    return spark.createDataFrame([(name,) for name in names], "slice string")


def held(store, table="t"):
    return sorted(map(tuple, store.read(table, "id long, amount long").collect()))


def test_loading_a_slice_again_replaces_it_alone(spark, store):
    rows = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("b", 3, 30)], ROW)
    assert held(store) == [] and not store.holds("t")
    store.load({"t": (rows, slices(spark, "a", "b"))}, "test")
    store.load({"t": (rows, slices(spark, "a", "b"))}, "test")
    assert held(store) == [(1, 10), (2, 20), (3, 30)]
    store.load({"t": (rows.limit(0), slices(spark, "a"))}, "test")
    assert held(store) == [(3, 30)]
    assert {(row.slice, row.load_no, row.loaded_by) for row in store.loads().where("load_no = 3").collect()} == {("a", 3, "test")}


def test_rows_without_their_entry_are_not_seen(spark, store):
    rows = spark.createDataFrame([("a", 1, 10)], ROW)
    store.load({"t": (rows, slices(spark, "a"))}, "test")
    rows.withColumn("id", F.lit(9).cast("long")).write.parquet(f"{store.folder}/t/batch=load-2-broken")
    assert held(store) == [(1, 10)]
    with pytest.raises(RuntimeError):
        store.load({"t": (rows, slices(spark, "a"))}, "test", after=0)


def test_merge_writes_only_touched_slices(spark, store):
    rows = spark.range(500).select("id", F.col("id").alias("amount"))
    store.merge("t", rows, ["id"], "test")
    store.merge("t", spark.createDataFrame([(7, -7), (900, 1)], "id long, amount long"), ["id"], "test")
    found = dict(held(store))
    assert len(found) == 501 and found[7] == -7 and found[900] == 1 and found[8] == 8
    assert store.loads().where("load_no = 2").count() <= 2


def invoices(spark):
    day = lambda month: dt.datetime(2024, month, 5)
    rows = [("G2", "B", "1", "VOICE", day(1)), ("G1", "A", " 1", "VOICE", day(1)), ("G1", "C", "2", "CIRCUIT", day(2)),
            ("G1", "D", "1", "VOICE", day(3)), ("G1", "E", "9", "VOICE", day(1))]
    return spark.createDataFrame(rows, "source_group_id string, invoice_no string, account_no string, product string, extracted_at timestamp")


def test_monthly_runs_continue_numbers_and_can_be_backed_out(spark, store, tmp_path):
    accounts = spark.createDataFrame([("1 ",), ("2",)], "account_no string")
    sent = lambda state: sorted((r.invoice_no, r.run_month.month, r.file_no) for r in publication.sent_invoices(state).collect())
    expected = [("A", 1, 1), ("B", 1, 2), ("C", 2, 1), ("D", 3, 3)]
    for month in (1, 2, 3, 3):
        publication.publish(store, invoices(spark), accounts, dt.date(2024, month, 1))
    assert sent(store) == expected
    at_once = StoredTables(spark, str(tmp_path / "other"))
    publication.publish(at_once, invoices(spark), accounts)
    assert sent(at_once) == expected
    publication.back_out(store, "VOICE", 2)
    assert sent(store) == expected[:3]
    publication.publish(store, invoices(spark), accounts)
    assert sent(store) == expected
    # An account that becomes known later sends its invoice in the next run.
    publication.publish(store, invoices(spark), accounts.unionByName(spark.createDataFrame([("9",)], "account_no string")))
    assert sent(store) == [*expected, ("E", 4, 4)]


def test_registers_keep_what_manifests_changed(spark, store):
    line = lambda n, text: (n, "inbound/transfer/m1.txt", n, text, dt.datetime(2024, 1, 1))
    landed = spark.createDataFrame(
        [line(1, "Control|C1|I1|A1|New name|MMS|gbp|01-Feb-2024|||5"), line(2, "Report|new.zip|CDRs"), line(3, "Report|old.pdf|Invoice")],
        "line_id long, file_path string, line_no long, line string, arrived_at timestamp")
    accounts = spark.createDataFrame([("A1 ", "Old", "EUR", 1), ("A2", "x", "EUR", 2), ("A2", "y", "EUR", 3)],
                                     "account_no string, account_name string, currency string, account_id long")
    documents = spark.createDataFrame([("I1", "old.pdf", None, "live/old.pdf", 1)],
                                      "invoice_no string, file_name string, tax_point date, location string, attachment_id long")
    for outcomes in (["updated", "conflict"], ["updated", "conflict"]):
        found = transfer.stored_register(store, "accounts", accounts, ["account_no"], lambda rows: transfer.update_account_register(rows, landed))
        assert [tuple(r) for r in found.orderBy("account_no").collect()] == [("A1", "New name", "GBP", outcomes[0]), ("A2", "x", "EUR", outcomes[1])]
    for outcome in ("created", "updated"):
        found = transfer.stored_register(store, "attachments", documents, ["invoice_no", "file_name"],
                                         lambda rows: transfer.update_attachment_register(rows, landed))
        rows = {r.file_name: (r.item_type, r.location, r.outcome) for r in found.collect()}
        assert rows == {"new.zip": ("cdr", "C1/A1/I1/new.zip", outcome), "old.pdf": ("report", "live/old.pdf", "updated")}


def test_ledger_holds_each_invoice_once_and_clears_empty_runs(spark, odd, tmp_path):
    folder = str(tmp_path / "ledger")
    rows = ledger.ledger_store(spark, odd, folder)
    assert rows.count() == rows.select("source_key").distinct().count() > 0
    tables = ledger.Tables(spark, odd)
    tables._scans["bills"] = tables.bills.limit(0)
    ledger.load_ledger(tables, StoredTables(spark, folder))
    left = StoredTables(spark, folder).read("invoices", ledger.stored.INVOICES)
    assert {row.load_method for row in left.select("load_method").distinct().collect()} == {"T"}
