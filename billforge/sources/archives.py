"""Text lines out of ZIP archives.

Spark lists and reads the archives; each is opened by the task that holds it and its
lines are passed on in batches, so an archive must fit in a task's memory packed but
not unpacked.  An archive that can't be read gives one row with the reason, and the
others are read all the same.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES = "path string, entry_name string, line_no bigint, line string, reason string"
BATCH = 10_000

UNREADABLE = "cannot be read"
NO_ENTRY = "no entry"
MANY_ENTRIES = "more than one entry"
WRONG_ENTRY = "entry not named like the archive"

BROKEN = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError, NotImplementedError)


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Files below the folder whose name fits the pattern: ``path`` from the folder on,
    and ``content``.  Spark passes over files of no bytes; these don't appear."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder)
    inside = folder.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    return files.select(F.substr("path", F.instr("path", inside) + len(inside)).alias("path"), "content")


def entry_lines(archive: zipfile.ZipFile, name: str) -> Iterator[str]:
    """Lines of an entry, without their ends (LF, CR or both)."""
    with archive.open(name) as entry:
        for line in io.TextIOWrapper(entry, "utf-8", newline=None):
            yield line.removesuffix("\n")


def rejection(path: str, names: list[str]) -> str | None:
    """Why the archive isn't accepted: it must hold one entry, named as it is but .csv."""
    if len(names) != 1:
        return MANY_ENTRIES if names else NO_ENTRY
    stem, _, kind = path.rsplit("/", 1)[-1].lower().rpartition(".")
    return None if kind == "zip" and names[0].lower() == stem + ".csv" else WRONG_ENTRY


def archive_rows(path: str, content: bytes) -> Iterator[tuple]:
    """The archive's lines, or its rejection.  It is read through once before the
    first line is passed on, so a damaged archive gives no lines."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = archive.namelist()
        reason = rejection(path, names)
        if reason is None:
            for _ in entry_lines(archive, names[0]):
                pass
    except BROKEN:
        reason = UNREADABLE
    if reason is not None:
        yield path, None, None, None, reason
        return
    for number, line in enumerate(entry_lines(archive, names[0]), 1):
        yield path, names[0], number, line, None


def in_batches(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) == BATCH:
            yield pd.DataFrame(batch, columns=columns, dtype=object)
            batch = []
    if batch:
        yield pd.DataFrame(batch, columns=columns, dtype=object)


def archive_lines(files: DataFrame) -> DataFrame:
    """Every line of the accepted archives among ``files`` (path, content), and one row
    with a ``reason`` for each rejected one."""
    columns = [part.split()[0] for part in LINES.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from in_batches(archive_rows(path, content), columns)

    return files.select("path", "content").mapInPandas(read, LINES)
