"""A stored table of the greatest row per key, to which batches are added.

Each batch is reduced to its best row per key and written as a Parquet partition named for the batch;
reading takes the best row per key over all of them. A batch that is written again, after a stop or by a
repeated delivery, replaces its own partition. So neither the order of batches nor how rows are cut into
them changes the result, and adding a batch costs in proportion to the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.operators.dedup import latest_per_key
from corvid.session import path_exists

BATCH = "_batch"


class LatestRowTable:
    """Rows of ``schema``, one per ``keys``: the greatest in ``order`` among all added rows.

    ``low_bits`` is passed to ``latest_per_key`` to aggregate with a packed order key.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str],
                 schema: T.StructType, low_bits: dict[str, int] | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.keys, self.order, self.schema, self.low_bits = list(keys), list(order), schema, low_bits

    def _best(self, rows: DataFrame) -> DataFrame:
        columns = self.schema.fieldNames()
        return latest_per_key(rows.select(*columns), self.keys, self.order, self.low_bits).select(*columns)

    def read(self) -> DataFrame:
        """The current rows; none before the first batch. Partitions that cannot be read fail the job."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField(BATCH, T.StringType())])
        return self._best(self.spark.read.schema(stored).parquet(self.path))

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Add ``batch``, which has the table's columns, in place of an earlier one with the same id."""
        (self._best(batch).withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self.path))
