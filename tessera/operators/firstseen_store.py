"""A stored first-seen-device table that later loads of log lines are merged into.

The table holds one row per device: its first accepted line (seq,
province, city). Merging a new load inserts only devices the table does not
hold yet, with their first accepted line in that load; stored rows never
change, so merging the same load again inserts nothing. Inserts are plain
appends (Spark's job commit makes each append all-or-nothing), and the
anti join against stored devices is a shuffle join on device_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tessera.operators import applog as ops

COLUMNS = ["device_id", "seq", "province", "city"]


class FirstSeenStore:
    def __init__(self, path: str):
        self.path = path

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).select(*COLUMNS)

    def _exists(self, spark: SparkSession) -> bool:
        try:
            spark.read.parquet(self.path).limit(0).collect()
            return True
        except AnalysisException:
            return False

    def create(self, parsed: DataFrame) -> None:
        """Store the first-seen rows of an initial load (the table must not exist yet)."""
        ops.first_seen(parsed).select(*COLUMNS).write.mode("errorifexists").parquet(self.path)

    def merge(self, parsed: DataFrame) -> int:
        """Insert devices not stored yet; returns how many rows were inserted."""
        spark = parsed.sparkSession
        if not self._exists(spark):
            self.create(parsed)
            return self.read(spark).count()
        inserts = ops.merge_first_seen(self.read(spark), parsed).select(*COLUMNS)
        staged = inserts.checkpoint(eager=True)
        n = staged.count()
        if n:
            staged.write.mode("append").parquet(self.path)
        return n
