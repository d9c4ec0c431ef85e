"""Rows that a stream carries from one micro-batch to the next, kept as files.

``foreachBatch`` jobs need the last value of each sensor, running totals or open windows of all
earlier batches. Each batch writes the rows it changed into a folder with its own number and reads
those of smaller numbers only. A batch that Spark runs again after a failure therefore finds what it
found before and overwrites its own folder, so results hold every row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

# A folder with all rows follows after this many folders with changed rows.
COMPACT_EVERY = 16
_WHOLE = "-all"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in order, asked of the file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(target):
        return []
    return sorted(x.getPath().getName() for x in files.listStatus(target) if x.isDirectory())


class CarriedRows:
    """One row per key, under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, keys: list[str]) -> None:
        self.spark, self.path, self.schema, self.keys = spark, path, schema, keys

    def _folders(self, batch_id: int | None) -> list[str]:
        """The last folder with all rows before a batch, and those after it."""
        names = [x for x in folder_names(self.spark, self.path) if batch_id is None or int(x[:12]) < batch_id]
        whole = [k for k, x in enumerate(names) if x.endswith(_WHOLE)]
        return names[whole[-1]:] if whole else names

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The rows as the batches before ``batch_id`` left them; without it, as all batches did."""
        names = self._folders(batch_id)
        if not names:
            return self.spark.createDataFrame([], self.schema)
        parts = [
            self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}").withColumn("__from", F.lit(k))
            for k, name in enumerate(names)
        ]
        rows = parts[0]
        if len(parts) == 1:
            return rows.drop("__from")
        for part in parts[1:]:
            rows = rows.union(part)
        values = F.struct(*[x for x in rows.columns if x not in (*self.keys, "__from")])
        latest = rows.groupBy(*self.keys).agg(F.max_by(values, "__from").alias("__row"))
        return latest.select(*self.keys, "__row.*").select(*parts[0].columns[:-1])

    def next_id(self) -> int:
        """The number for the next run of a job without batches of its own."""
        return max((int(x[:12]) + 1 for x in folder_names(self.spark, self.path)), default=0)

    def update(self, batch_id: int, changed: DataFrame) -> None:
        """Keep the rows that a batch changed or added, one per key. The other keys stay as they are."""
        if len(self._folders(batch_id)) % COMPACT_EVERY:
            changed.write.mode("overwrite").parquet(f"{self.path}/{batch_id:012d}")
        else:
            same = [F.col(f"old.{x}").eqNullSafe(F.col(f"new.{x}")) for x in self.keys]
            rest = self.before(batch_id).alias("old").join(changed.select(self.keys).alias("new"), same, "left_anti")
            self.replace(batch_id, rest.unionByName(changed))

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Keep these rows only."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{batch_id:012d}{_WHOLE}")
