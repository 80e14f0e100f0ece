"""Report requests: routing, completion and archiving of report work items.

A request moves Requested → In Progress → Completed or Failed; completed
trial reports are archived after a number of days.  Each transition is a
DataFrame function returning the new status of every request it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.operators.documents import classify_report_type

REQUESTED = "Requested"
IN_PROGRESS = "In Progress"
COMPLETED = "Completed"
FAILED = "Failed"
ARCHIVED = "Archived"

TRIAL_AREA = "trial"
CLOSED_AREA = "closed"


def route_report_requests(requests: DataFrame) -> DataFrame:
    """Route Requested rows: the report is picked by name prefix, with its
    parameters, output format and output area (trial or closed), and the
    request moves to In Progress; a name no rule knows fails.

    The invoice document takes only the invoice; consolidated summaries take
    invoice and product, and the local-data flag when the request has one;
    every other report takes customer and invoice.
    """
    req = classify_report_type(requests.filter(F.col("status") == REQUESTED), "report_name", "report")
    known = F.col("report") != F.col("report_name")
    is_invoice = F.col("report").startswith("Invoice")
    consolidated = F.col("report").contains("Consolidated")
    params = (F.when(is_invoice, F.array(F.col("invoice_no")))
              .when(consolidated & F.col("local_data_flag").isNotNull(),
                    F.array(F.col("invoice_no"), F.col("product"), F.col("local_data_flag")))
              .when(consolidated, F.array(F.col("invoice_no"), F.col("product")))
              .otherwise(F.array(F.col("customer"), F.col("invoice_no"))))
    area = F.when(F.col("trial"), F.lit(TRIAL_AREA)).otherwise(F.lit(CLOSED_AREA))
    return req.select(
        "request_id", "report_name", F.when(known, F.col("report")).alias("report"),
        F.when(known, params).alias("parameters"),
        F.upper(F.trim("report_type")).alias("output_format"), area.alias("output_area"),
        F.concat_ws("/", area, F.col("file_name")).alias("output_path"),
        F.when(known, F.lit(IN_PROGRESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(~known, F.lit("unknown report")).alias("reason"))


def _produced(files: DataFrame) -> DataFrame:
    return files.select(F.lower(F.trim("area")).alias("_area"), F.col("file_name").alias("_produced")).distinct()


def _with_file(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Requests with the file (``_produced``) that lies in their own area."""
    area = F.when(F.col("trial"), F.lit(TRIAL_AREA)).otherwise(F.lit(CLOSED_AREA))
    return requests.join(_produced(files), (F.col("file_name") == F.col("_produced")) & (area == F.col("_area")), "left")


def complete_report_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """In Progress requests become Completed when their file was produced,
    else Failed (``PDF not produced`` / ``ZIP not produced``); completed
    non-trial requests are flagged for transfer."""
    req = requests.filter(F.col("status") == IN_PROGRESS)
    j = _with_file(req, files)
    found = F.col("_produced").isNotNull()
    zipped = F.lower(F.col("file_name")).endswith(".zip")
    return j.select(
        "request_id", "file_name", "trial",
        F.when(found, F.lit(COMPLETED)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(found, F.lit(None)).when(zipped, F.lit("ZIP not produced"))
         .otherwise(F.lit("PDF not produced")).alias("reason"),
        (found & ~F.col("trial")).alias("transfer"))


def expire_trial_reports(requests: DataFrame, files: DataFrame, days: int, as_of) -> DataFrame:
    """Completed trial reports last updated more than ``days`` calendar days
    before ``as_of`` become Archived and their file joins the purge list; one
    whose file is missing fails and keeps its status."""
    t = F.lit(as_of).cast("timestamp")
    old = requests.filter((F.col("status") == COMPLETED) & F.col("trial")
                          & (F.datediff(F.to_date(t), F.to_date("updated_at")) > days))
    j = _with_file(old, files)
    found = F.col("_produced").isNotNull()
    return j.select(
        "request_id", "file_name",
        F.when(found, F.lit(ARCHIVED)).otherwise(F.col("status")).alias("status"),
        F.when(found, F.lit("archived")).otherwise(F.lit("failed")).alias("outcome"),
        found.alias("purge"))


def audit_report_files(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Rendered files (``area``, ``file_name``, ``size_bytes``) against the
    requests that expect them, each in its own area."""
    none = F.lit(0).cast("bigint")
    expected = requests.select(
        F.when(F.col("trial"), F.lit(TRIAL_AREA)).otherwise(F.lit(CLOSED_AREA)).alias("area"), "file_name",
        F.lit(1).alias("requests"), (F.lower(F.trim("status")) == COMPLETED.lower()).cast("int").alias("completed"),
        F.lit(0).alias("files"), none.alias("size_bytes"))
    listed = listing.select(F.lower(F.trim("area")).alias("area"), "file_name", F.lit(0).alias("requests"),
                            F.lit(0).alias("completed"), F.lit(1).alias("files"), F.coalesce("size_bytes", none).alias("size_bytes"))
    counts = ("requests", "completed", "files", "size_bytes")
    return (expected.unionByName(listed).groupBy("area", "file_name").agg(*[F.sum(c).alias(c) for c in counts])
            .withColumn("outcome", F.expr("""CASE WHEN requests = 0 THEN 'unrequested' WHEN files = 0 AND completed > 0 THEN 'missing'
                WHEN files = 0 THEN 'pending' WHEN files > 1 THEN 'repeated' ELSE 'ok' END""")))
