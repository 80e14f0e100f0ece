"""Streaming jobs over the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billforge.session import checkpoint_dir
from billforge.sources.tables import Tables, table_path
from billforge.streaming import drop_folder


def ingest_drop_folder(spark: SparkSession, base: str) -> DataFrame:
    """Each landed file recorded once as processed or rejected, read as a
    stream; state lives under the session's checkpoint folder.

    The table may be one file or a folder of files.  A stream takes either only
    through a pattern, so the dot in the name is written as one."""
    t = Tables(spark, base)
    state = drop_folder.state_dir_for(checkpoint_dir(spark), base)
    landed = table_path(base, "landed_lines").removesuffix(".parquet") + "[.]parquet"
    return drop_folder.ingest_drop_folder(spark, landed, t.bills, state)
