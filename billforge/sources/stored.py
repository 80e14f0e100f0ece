"""Tables kept between runs, changed in numbered loads.

Rows belong to slices, such as a billing run or a landed file.  A load writes its
rows beside the older ones, and then one entry that names the slices it replaces.
Readers take each slice from the last load that replaced it.  So a load is seen
as a whole or not at all, loading a slice again leaves one copy, and a slice that
comes back empty is cleared.  What a load does not touch is not written again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY = "table string, slice string, batch string, loaded_by string, loaded_at timestamp, load_no int"
KEY_SLICES = 64     # slices of a table that is merged by key


class StoredTables:
    """The tables under one folder of storage that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _parquet(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.folder}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.spark.createDataFrame([], schema)

    def loads(self) -> DataFrame:
        """Who replaced which slice of which table, in which load and when."""
        return self._parquet("loads", ENTRY)

    def last_load(self) -> int:
        return self.loads().agg(F.max("load_no")).first()[0] or 0

    def holds(self, table: str) -> bool:
        """Whether anything was ever loaded into a table."""
        return not self.loads().where(F.col("table") == table).isEmpty()

    def read(self, table: str, schema: str, slices: bool = False) -> DataFrame:
        """The current rows; ``schema`` is that of a table never loaded.
        ``slices`` adds the column ``slice``."""
        current = (self.loads().where(F.col("table") == table).groupBy("slice")
                   .agg(F.max_by("batch", "load_no").alias("batch")))
        rows = self._parquet(table, f"{schema}, slice string, batch string").join(current, ["slice", "batch"])
        return rows.drop("batch", *([] if slices else ["slice"]))

    def load(self, changes: dict[str, tuple[DataFrame, DataFrame]], by: str, after: int | None = None) -> int:
        """Replace slices of some tables at once and return the load's number.

        ``changes`` gives for each table its new rows, with a column ``slice``, and
        the slices they replace (``slice``), also those that are now empty.  Without
        any slice nothing is loaded, and the last load's number returned.  With
        ``after``, the load fails if another one came behind that number; two loads
        that begin together take the same number, and the later one fails."""
        number = self.last_load() + 1
        if after is not None and number != after + 1:
            raise RuntimeError(f"load {after} is no longer the last one of {self.folder}")
        batch = f"load-{number}-{uuid.uuid4().hex}"
        named = [slices.select(F.lit(table).alias("table"), F.col("slice").cast("string").alias("slice"))
                 for table, (_, slices) in changes.items()]
        entries = reduce(DataFrame.unionByName, named).distinct()
        if entries.isEmpty():
            return number - 1
        for table, (rows, _) in changes.items():
            rows.write.parquet(f"{self.folder}/{table}/batch={batch}")
        entry = entries.select("*", F.lit(batch).alias("batch"), F.lit(by).alias("loaded_by"), F.current_timestamp().alias("loaded_at"))
        entry.coalesce(1).write.parquet(f"{self.folder}/loads/load_no={number}")     # one file appears at once
        return number

    def merge(self, table: str, rows: DataFrame, key: list[str], by: str) -> int:
        """Put ``rows`` in the place of those with the same key, or beside the others.
        Only slices that hold one of their keys are written again."""
        after = self.last_load()
        rows = rows.withColumn("slice", F.pmod(F.xxhash64(*key), F.lit(KEY_SLICES)).cast("string"))
        touched = rows.select("slice").distinct()
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("slice").schema)
        others = self.read(table, schema, slices=True).join(touched, "slice", "left_semi").join(rows.select(*key), key, "left_anti")
        return self.load({table: (others.unionByName(rows), touched)}, by, after)
