"""Drop-folder intake as a Structured Streaming job.

Landed lines arrive as new Parquet files in a folder.  Each micro-batch is
appended to a line store keyed by batch id (a replayed batch overwrites its
own slot, so a restart stores nothing twice), and the outcome table — one
row per landed file, processed or rejected — is rebuilt from the store and
published as a new version.  Files are never moved: the outcome table is the
record of what was handled.

A file's outcome depends on all its lines and, for supplier files, on the
other files of its service ref, so outcomes are recomputed from the store
rather than from the batch alone; that keeps them exact when a file's lines
span several micro-batches.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from billforge.operators import invoice_file, rental_file, supplier
from billforge.operators.landed import base_name, file_kind


def file_outcomes(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """One row per landed file: kind, first arrival and outcome.

    Invoice files are processed when their structure is accepted, supplier
    files when accepted whole and in sequence, rental files when clean, and
    transfer manifests when no earlier-arrived manifest has the same name.
    """
    files = lines.groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))
    files = files.withColumn("kind", file_kind(F.col("file_path")))
    inv_ok = invoice_file.check_invoice_file(lines).filter(F.col("status") == "ACCEPTED").select("file_path")
    sup_ok = supplier.check_file_sequence(lines).filter("in_sequence").select("file_path")
    rent_ok = (rental_file.validate_rental_update(lines, bills)
               .filter(F.col("status") == "CLEAN").select("file_path"))
    transfers = files.filter(F.col("kind") == "transfer").withColumn("_name", base_name(F.col("file_path")))
    first = F.min("arrived_at").over(Window.partitionBy("_name"))
    tr_ok = transfers.withColumn("_first", first).filter(F.col("arrived_at") == F.col("_first")).select("file_path")
    ok = (inv_ok.unionByName(sup_ok).unionByName(rent_ok).unionByName(tr_ok)
          .distinct().withColumn("_ok", F.lit(True)))
    out = files.join(ok, "file_path", "left")
    return out.select("file_path", "kind", "arrived_at",
                      F.when(F.col("_ok") & (F.col("kind") != "other"), F.lit("processed"))
                      .otherwise(F.lit("rejected")).alias("outcome"))


def ingest_drop_folder(spark: SparkSession, source: str, bills: DataFrame, state_dir: str,
                       pattern: str | None = None, max_files_per_trigger: int = 100) -> DataFrame:
    """Run the intake over everything that has arrived under ``source`` and
    stop (``availableNow``); return the current outcome table.

    ``state_dir`` must be shared storage: it holds the stream checkpoint, the
    line store and the published outcome versions.  Rerunning with the same
    ``state_dir`` handles only files that arrived since, and a rerun with
    nothing new returns the same rows.
    """
    reader = spark.read
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    schema = reader.parquet(source).schema
    store = os.path.join(state_dir, "lines")
    outcomes = os.path.join(state_dir, "outcomes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(store, f"batch={batch_id}"))
        stored = spark.read.parquet(store).drop("batch")
        version = os.path.join(outcomes, f"version={batch_id}")
        file_outcomes(stored, bills).write.mode("overwrite").parquet(version)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        stream = stream.option("pathGlobFilter", pattern)
    query = (stream.parquet(source)
             .writeStream.foreachBatch(handle)
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return latest_outcomes(spark, outcomes)


def latest_outcomes(spark: SparkSession, outcomes: str) -> DataFrame:
    """The newest published outcome version."""
    published = spark.read.parquet(outcomes)
    newest = published.agg(F.max("version")).scalar()
    return published.filter(F.col("version") == newest).drop("version")


def state_dir_for(root: str, source: str) -> str:
    """A stable state folder under ``root`` for one source folder."""
    return os.path.join(root, "drop-folder-" + format(zlib.crc32(source.encode()), "08x"))
