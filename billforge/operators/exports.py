"""Report extracts, XML data documents and document delivery.

Building a ZIP archive and copying a file are per-document byte work, so they
run as Arrow-batched Python on the executors (``mapInPandas``); everything
that selects and shapes the rows stays in built-in expressions.
"""

from __future__ import annotations

import io
import os
import shutil
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_rows_csv(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One headerless comma-separated text per ``key``: its rows as CSV lines
    in ``order``.  Rows of one key are gathered in one group, so a key's
    report must fit one task; keys are spread over tasks."""
    line = F.to_csv(F.struct(*[c for c in rows.columns if c != key]))
    return (rows.withColumn("_line", line)
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], F.col("_line")))).alias("_l"))
            .select(key, F.array_join(F.transform("_l", lambda s: s["_line"]), "\r\n").alias("csv")))


def report_extract(requests: DataFrame, csv_per_request: DataFrame) -> DataFrame:
    """One zipped, headerless CSV extract per request (``archive`` bytes),
    the entry named after the request's file with ``.csv``.

    The batch function is defined here so that it travels to the executors
    with the plan instead of being imported there.
    """
    def _zip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            blobs = []
            for name, text in zip(pdf["entry_name"], pdf["csv"]):
                buf = io.BytesIO()
                with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
                    zf.writestr(name, (text or "").encode("utf-8"))
                blobs.append(buf.getvalue())
            yield pd.DataFrame({"request_id": pdf["request_id"], "entry_name": pdf["entry_name"],
                                "archive": blobs})

    j = requests.select("request_id", F.regexp_replace("file_name", r"\.[^.]*$", ".csv").alias("entry_name")) \
        .join(csv_per_request, "request_id", "left")
    return j.select("request_id", "entry_name", "csv").mapInPandas(
        _zip_batches, "request_id long, entry_name string, archive binary")


def report_xml(requests: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """One XML data document per request: its header fields and, when given,
    its report rows (``rows`` keyed by ``request_id``)."""
    header = F.struct(*[F.col(c) for c in requests.columns])
    docs = requests.select("request_id", header.alias("header"))
    if rows is not None:
        body = rows.groupBy("request_id").agg(
            F.collect_list(F.struct(*[c for c in rows.columns if c != "request_id"])).alias("row"))
        docs = docs.join(body, "request_id", "left")
        doc = F.struct(F.col("header"), F.col("row"))
    else:
        doc = F.struct(F.col("header"))
    return docs.select("request_id", F.to_xml(doc, {"rowTag": "report"}).alias("xml"))


def deliver_documents(plan: DataFrame) -> DataFrame:
    """Copy each planned document (``attachment_id, source_path,
    target_path`` on shared storage) to its target, with an outcome per
    document.  A copy lands under a temporary name and is renamed into
    place, so a retried task never leaves a partial file; a target that is
    already complete is left as it is, and sources are never removed."""
    def _copy_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            outcomes = []
            for src, dst in zip(pdf["source_path"], pdf["target_path"]):
                try:
                    if dst and os.path.exists(dst) and src and os.path.exists(src) \
                            and os.path.getsize(dst) == os.path.getsize(src):
                        outcomes.append("already delivered")
                    elif not src or not os.path.exists(src):
                        outcomes.append("missing")
                    else:
                        os.makedirs(os.path.dirname(dst) or ".", exist_ok=True)
                        tmp = dst + ".part"
                        shutil.copyfile(src, tmp)
                        os.replace(tmp, dst)
                        outcomes.append("delivered")
                except OSError as exc:
                    outcomes.append(f"failed: {exc.__class__.__name__}")
            yield pd.DataFrame({"attachment_id": pdf["attachment_id"], "source_path": pdf["source_path"],
                                "target_path": pdf["target_path"], "outcome": outcomes})

    return plan.select("attachment_id", "source_path", "target_path").mapInPandas(
        _copy_batches, "attachment_id long, source_path string, target_path string, outcome string")
