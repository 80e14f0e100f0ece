"""Publishing invoices in monthly feed runs over stored state.

The state is two stored tables: the file number of every invoice sent, and the
last number and month of each product.  A run takes only invoices not sent yet and
continues the numbers, so repeating it sends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.functions.sequence import gap_free_index
from billforge.operators.invoices import INVOICE_KEY
from billforge.sources.stored import StoredTables

SENT = "source_group_id string, invoice_no string, product string, run_month date, file_no bigint"
COUNTERS = "product string, last_file_no bigint, last_month date"


def sent_invoices(state: StoredTables) -> DataFrame:
    return state.read("sent", SENT)


def _store(state: StoredTables, sent: DataFrame, months: DataFrame, counters: DataFrame, after: int) -> None:
    """Sent invoices of some months and the counters, in one load."""
    month = lambda df: df.withColumn("slice", F.concat_ws("/", "product", "run_month"))
    of_product = counters.withColumn("slice", F.col("product"))
    state.load({"sent": (month(sent), month(months)), "counters": (of_product, of_product.select("slice"))}, "feed publication", after)


def publish(state: StoredTables, invoices: DataFrame, accounts: DataFrame, until=None) -> None:
    """Run the monthly feeds that are due, up to the month ``until`` (default: all).

    ``invoices`` has source_group_id, invoice_no, account_no, product and
    extracted_at.  An invoice goes out in the month it was extracted, or in the
    first later run that knows its account; those without an account take no
    number.  Numbers of a product follow month, group and invoice."""
    after = state.last_load()
    known = accounts.select(F.trim("account_no").alias("_account")).distinct()
    counters = state.read("counters", COUNTERS)
    next_month = F.add_months(F.col("last_month"), 1)
    due = (invoices.join(sent_invoices(state), INVOICE_KEY, "left_anti")
           .join(known, F.trim("account_no") == known._account, "left_semi").join(counters, "product", "left")
           .select(*INVOICE_KEY, "product", F.coalesce("last_file_no", F.lit(0)).alias("_last"),
                   F.greatest(F.trunc("extracted_at", "month"), next_month).alias("run_month")))
    if until is not None:
        due = due.where(F.col("run_month") <= F.trunc(F.lit(until).cast("date"), "month"))
    ordered = gap_free_index(due, ["product", "run_month", *INVOICE_KEY], "_place")
    first = ordered.groupBy("product").agg(F.min("_place").alias("_first"))
    new = ordered.join(first, "product").select(
        *INVOICE_KEY, "product", "run_month", (F.col("_last") + F.col("_place") - F.col("_first") + 1).cast("long").alias("file_no"))
    moved = new.groupBy("product").agg(F.max("file_no").alias("last_file_no"), F.max("run_month").alias("last_month"))
    _store(state, new, new.select("product", "run_month").distinct(), moved, after)


def back_out(state: StoredTables, product: str, above: int) -> None:
    """Forget that the product's invoices with a file number ``above`` this one were
    sent; the next run takes them again."""
    after = state.last_load()
    own = sent_invoices(state).where(F.col("product") == product)
    months = own.where(F.col("file_no") > above).select("product", "run_month").distinct()
    left = own.where(F.col("file_no") <= above)
    counter = left.agg(F.max("file_no").alias("_file"), F.max("run_month").alias("last_month")).select(
        F.lit(product).alias("product"), F.coalesce("_file", F.lit(0)).cast("long").alias("last_file_no"), "last_month")
    _store(state, left.join(months, ["product", "run_month"], "left_semi").select(*own.columns), months, counter, after)
