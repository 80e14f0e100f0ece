"""Read the billing tables from a folder of Parquet files.

Each table lives at ``<base>/<name>.parquet``.  Readers only declare the scan;
the column pruning and filter push-down are left to Catalyst, so a job that
needs two columns of ``source_charges`` reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "billing_runs", "vat_rates", "discount_rules", "bills", "source_charges",
    "billing_numbers", "local_data_items", "code_mappings", "landed_lines",
    "call_sheets", "report_requests", "attachments", "customer_accounts",
    "supplier_lookups", "report_files", "error_lists",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one billing table stored as Parquet under ``base``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).bills`` scans ``bills.parquet``.

    Each table's scan is declared once per accessor, so every use of a table
    inside one job shares the same scan node and Spark can reuse its
    exchanges instead of reading the files again.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._scans: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._scans:
            self._scans[name] = read_table(self.spark, self.base, name)
        return self._scans[name]
