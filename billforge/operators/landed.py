"""Landed files: text lines of files dropped for loading, one row per line.

Files are told apart by their folder under ``inbound/``.  A line repeated at
the same ``(file_path, line_no)`` is a copy and counts once (the lowest
``line_id`` is kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDERS = ("invoice", "supplier", "rental", "transfer")


def folder_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Distinct lines of the files under ``inbound/<folder>/``."""
    picked = lines.filter(F.col("file_path").startswith(f"inbound/{folder}/"))
    cols = [c for c in picked.columns if c not in ("file_path", "line_no")]
    one = picked.groupBy("file_path", "line_no").agg(
        F.expr(f"min_by(struct({', '.join(cols)}), line_id)").alias("_l"))
    return one.selectExpr("file_path", "line_no", *[f"_l.{c} AS {c}" for c in cols])


def file_kind(path: F.Column) -> F.Column:
    """Kind of a landed file from its folder: invoice, supplier, rental,
    transfer, else other."""
    folder = F.split(path, "/").getItem(1)
    return F.when((F.split(path, "/").getItem(0) == "inbound") & folder.isin(*FOLDERS), folder) \
        .otherwise(F.lit("other"))


def base_name(path: F.Column) -> F.Column:
    """Last path component."""
    return F.substring_index(path, "/", -1)


def fixed(line: str, start: int, end: int) -> str:
    """SQL text of the fixed-width field ``[start, end)`` (0-based, end-exclusive), trimmed."""
    return f"trim(substring({line}, {start + 1}, {end - start}))"
