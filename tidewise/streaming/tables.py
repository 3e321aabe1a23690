"""Tables that a stream keeps current, in a number of folders that doesn't grow with its batches.

Folders take turns: a batch replaces what one wrote several batches earlier, so a batch that runs again after
a failure finds what it read before, and a reader has until then to finish. A small file beside each folder
says which batch it holds. It is written last, so an unfinished folder is never taken for a finished one.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .runner import path_exists


class RollingTable:
    """A whole table that each batch writes anew."""

    def __init__(self, spark: SparkSession, path: str, folders: int = 3):
        self.spark, self.path, self.folders = spark, path, folders

    def _mark(self, folder: int):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}.batch")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def write(self, rows: DataFrame, batch: int, note: str = "") -> DataFrame:
        """Write the table of a batch, with a short text that ``note`` returns, and read it back."""
        path = f"{self.path}/{batch % self.folders}"
        rows.write.mode("overwrite").parquet(path)
        system, mark = self._mark(batch % self.folders)
        out = system.create(mark, True)
        out.write(f"{batch} {note}\n".encode())
        out.close()
        return self.spark.read.schema(rows.schema).parquet(path)

    def _marks(self) -> dict[int, str]:
        found = {}
        for folder in range(self.folders):
            if path_exists(self.spark, f"{self.path}/{folder}.batch"):
                system, mark = self._mark(folder)
                source = system.open(mark)
                batch, _, note = (source.readLine() or "-1 ").partition(" ")
                source.close()
                found[int(batch)] = note
        return {b: note for b, note in found.items() if b >= 0}

    def latest(self, before: int | None = None) -> int | None:
        """The last batch, or the last one before ``before``, whose table is there."""
        return max((b for b in self._marks() if before is None or b < before), default=None)

    def note(self, batch: int) -> str:
        return self._marks()[batch]

    def read(self, batch: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{batch % self.folders}")


class MergedTable:
    """A table that batches change by key. Their changes are merged into a whole table every ``every`` batches."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], every: int = 8):
        self.keys, self.every = list(keys), every
        self.whole = RollingTable(spark, f"{path}/whole")
        self.changes = RollingTable(spark, f"{path}/changes", 2 * every)

    def update(self, changed: DataFrame, batch: int) -> None:
        """Replace or add the rows with the keys of ``changed``. Doing it again for the same batch changes nothing."""
        self.changes.write(changed.withColumn("_batch", F.lit(batch).cast("long")), batch)
        if (batch + 1) % self.every == 0:
            self.whole.write(self.read(batch + 1), batch)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table after all batches, or after those before ``before``; None if there are none."""
        start, last = self.whole.latest(before), self.changes.latest(before)
        if last is None:
            return None
        parts = [self.changes.read(batch) for batch in range(0 if start is None else start + 1, last + 1)]
        if start is not None:
            parts.append(self.whole.read(start).withColumn("_batch", F.lit(start).cast("long")))
        rows = functools.reduce(DataFrame.unionByName, parts)
        values = [c for c in rows.columns if c not in (*self.keys, "_batch")]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
        return latest.select(*self.keys, "_v.*")
