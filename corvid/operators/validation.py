"""Row validation with a status per row, and the split into clean and quarantined output.

Checks are ordered; a row's status is the name of the first check it fails, or ``ok``.
Exact repeats are found by aggregating identical rows into one row with a count (a hash
aggregate whose map-side step already merges the copies held by each task) and generating the
copies back: the first copy keeps its status, later copies become ``duplicate`` unless they
fail a check. Rows are dealt out before that, so that the task that reads a large file does not hold
all its rows; copies of one row go to up to ``SPREAD`` tasks. Groups with more than ``COPY_CHUNK`` copies are cut into chunks that are spread
over tasks, so a row repeated millions of times does not load a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OK = "ok"
DUPLICATE = "duplicate"


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first ``(name, failed)`` check whose condition is true, else null."""
    out = None
    for name, failed in checks:
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out


COPY_CHUNK = 1_000_000
SPREAD = 16


def tag_rows(df: DataFrame, checks: Sequence[tuple[str, Column]], status: str = "status",
             flag_duplicates: bool = True, copy_chunk: int = COPY_CHUNK) -> DataFrame:
    """Append ``status``: the first failed check, ``duplicate`` for later copies, else ``ok``."""
    failure = first_failure(checks)
    if not flag_duplicates:
        return df.withColumn(status, F.coalesce(failure, F.lit(OK)))
    cols = df.columns
    dealt = (df.withColumn("_deal", F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)))
             .repartition(*cols, "_deal").drop("_deal"))
    groups = (dealt.withColumn("_fail", failure).groupBy(*cols, "_fail")
              .agg(F.count(F.lit(1)).alias("_n")))
    small = (groups.filter(F.col("_n") <= copy_chunk)
             .withColumn("_lo", F.lit(1).cast("long")).withColumn("_hi", F.col("_n")))
    chunk_no = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / copy_chunk).cast("long")))
    big = (groups.filter(F.col("_n") > copy_chunk).select("*", chunk_no.alias("_c"))
           .repartition("_c", *cols)
           .withColumn("_lo", F.col("_c") * copy_chunk + 1)
           .withColumn("_hi", F.least(F.col("_n"), (F.col("_c") + 1) * copy_chunk))
           .drop("_c"))
    copies = small.unionByName(big).select(
        *cols, "_fail", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("_copy"))
    return copies.select(*cols, F.coalesce(
        F.col("_fail"), F.when(F.col("_copy") == 1, F.lit(OK)), F.lit(DUPLICATE)).alias(status))


def write_split(spark: SparkSession, tagged: DataFrame, clean_path: str, quarantine_path: str,
                counts_path: str | None = None, status: str = "status") -> dict[str, int]:
    """Write ``ok`` rows (without status) to ``clean_path`` and the rest to ``quarantine_path``.

    The tagged rows are written once, to the quarantine folder partitioned by status, with the
    clean rows in their own folder; returns the row count per status and, given ``counts_path``,
    writes it there as JSON lines.
    """
    staged = tagged.persist()
    try:
        staged.filter(F.col(status) == F.lit(OK)).drop(status).write.mode("overwrite").parquet(clean_path)
        (staged.filter(F.col(status) != F.lit(OK)).write.mode("overwrite")
         .partitionBy(status).parquet(quarantine_path))
        counts = {r[status]: r["n"] for r in
                  staged.groupBy(status).agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        staged.unpersist()
    if counts_path:
        (spark.createDataFrame(sorted(counts.items()), "status string, n long").coalesce(1)
         .write.mode("overwrite").json(counts_path))
    return counts


def read_split(spark: SparkSession, schema: T.StructType, clean_path: str, quarantine_path: str,
               status: str = "status") -> DataFrame:
    """The rows of ``write_split`` with their status; either folder may hold no rows.

    ``schema`` is that of the tagged rows.
    """
    rows = T.StructType([f for f in schema.fields if f.name != status])
    clean = spark.read.schema(rows).parquet(clean_path).withColumn(status, F.lit(OK))
    rejected = spark.read.schema(schema).parquet(quarantine_path)
    return clean.select(*schema.fieldNames()).unionByName(rejected.select(*schema.fieldNames()))
