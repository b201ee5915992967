"""Publishing copies of keyless tables by row-content change sets.

The feeds have no key and no "changed at" column, so a copy is kept in step
by comparing whole rows: a row of the new content missing from the
published copy is an insert, a published row missing from the new content
is a delete, a changed row is one of each. Comparison is on every column
with null equal to null, so nothing is gathered on the driver and no hash
collision can hide a change.

A new version of a published table is written to its own folder and only
then made current (a new pointer row), so readers never see an empty or
half-written table, and a failed run leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MIN_SOURCE_RATIO = 0.5
CURRENT = "_current"


class ShrinkGuardError(RuntimeError):
    """The new source is less than half the size of the published table."""


def null_safe_anti(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` (with multiplicity) equal to no row of ``right`` on
    every column, null equal to null."""
    r = right.distinct()
    r = r.toDF(*[f"_r_{c}" for c in r.columns])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in left.columns]
    return left.join(r, cond, "left_anti")


def change_set(source: DataFrame, target: DataFrame) -> DataFrame:
    """op = 'insert' for each distinct source row absent from the target,
    'delete' for each distinct target row absent from the source.

    Both tables are grouped together by the whole row, which combines repeats
    before the only shuffle and treats nulls as equal."""
    tagged = (source.withColumn("_new", F.lit(True))
              .unionByName(target.select(*source.columns).withColumn("_new", F.lit(False))))
    return (tagged.groupBy(*source.columns).agg(F.min("_new").alias("_all_new"), F.max("_new").alias("_any_new"))
            .where(F.col("_all_new") == F.col("_any_new"))
            .select(F.when(F.col("_any_new"), "insert").otherwise("delete").alias("op"), *source.columns))


def shrink_guard(source: DataFrame, target: DataFrame, min_ratio: float = MIN_SOURCE_RATIO) -> DataFrame:
    """One row: source and target sizes and whether the sync must abort (a
    non-empty target and a source below ``min_ratio`` of it). Both counts
    come from one aggregation over the tagged union of the two tables."""
    tagged = (source.select(F.lit(1).alias("_s"), F.lit(0).alias("_t"))
              .unionByName(target.select(F.lit(0).alias("_s"), F.lit(1).alias("_t"))))
    c = tagged.agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("n_source"),
                   F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("n_target"))
    return c.withColumn("abort", (F.col("n_target") > 0) & (F.col("n_source") < F.col("n_target") * min_ratio))


def check_guard(source: DataFrame, target: DataFrame, table: str = "",
                min_ratio: float = MIN_SOURCE_RATIO) -> tuple[int, int]:
    """Evaluate the guard (a one-row result) and raise when it trips."""
    g = shrink_guard(source, target, min_ratio).first()
    if g["abort"]:
        raise ShrinkGuardError(f"{table}: source has {g['n_source']} rows, published copy {g['n_target']}")
    return g["n_source"], g["n_target"]


def audit_row(changes: DataFrame, source: DataFrame, table: str, run_time: dt.datetime) -> DataFrame:
    """One audit row: source size, inserted and removed rows, run instant.
    One pass over the tagged union of the source and the change set."""
    tagged = (source.select(F.lit("source").alias("_k"))
              .unionByName(changes.select(F.col("op").alias("_k"))))
    return tagged.agg(
        F.count(F.when(F.col("_k") == "source", 1)).alias("total_origem"),
        F.count(F.when(F.col("_k") == "insert", 1)).alias("inseridos"),
        F.count(F.when(F.col("_k") == "delete", 1)).alias("removidos"),
    ).select(F.lit(table).alias("tabela"), "total_origem", "inseridos", "removidos",
             F.lit(run_time).cast("timestamp").alias("executado_em"))


def audit_of_copies(written: DataFrame, target: DataFrame, sizes: tuple[int, int], table: str, run_time: dt.datetime) -> DataFrame:
    """The audit row of a table that may hold repeated rows, each of which counts; one shuffle by the whole row.

    ``sizes`` are the rows of both tables as ``check_guard`` counted them. Without a row in the target all written rows are
    new, and nothing is compared."""
    n_written, n_target = sizes
    if n_target:
        tagged = (written.withColumn("_n", F.lit(1)).withColumn("_o", F.lit(0))
                  .unionByName(target.select(*written.columns).withColumn("_n", F.lit(0)).withColumn("_o", F.lit(1))))
        rows = tagged.groupBy(*written.columns).agg(F.sum("_n").alias("_n"), F.sum("_o").alias("_o"))
        counts = rows.agg(*[F.coalesce(F.sum(count), F.lit(0)).alias(name) for name, count in (
            ("total_origem", F.col("_n")), ("inseridos", F.when(F.col("_o") == 0, F.col("_n"))),
            ("removidos", F.when(F.col("_n") == 0, F.col("_o"))))])
    else:
        counts = written.sparkSession.createDataFrame(
            [(n_written, n_written, 0)], "total_origem bigint, inseridos bigint, removidos bigint")
    return counts.select(F.lit(table).alias("tabela"), "*", F.lit(run_time).cast("timestamp").alias("executado_em"))


def stamp_copy(df: DataFrame, stamp: dt.datetime) -> DataFrame:
    """Column names lower-cased plus the refresh instant on every row."""
    return df.toDF(*[c.lower() for c in df.columns]).withColumn(
        "atualizado_em", F.lit(stamp).cast("timestamp"))


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text (integers in plain decimal, nulls kept)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def text_snapshot(new: DataFrame, previous: DataFrame | None) -> DataFrame:
    """The fresh read as text, or the previous copy when the read is empty
    (a one-row probe, never a full count)."""
    fresh = as_text(new)
    if previous is not None and fresh.isEmpty():
        return previous
    return fresh


# -- versioned publishing -------------------------------------------------------

POINTER = "number bigint, version string"


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A Parquet folder, or an empty table when the folder does not exist; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def newest_pointer(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    """Number and name of the version that was made current last; (0, None) before the first."""
    row = read_if_written(spark, f"{table_dir}/{CURRENT}", POINTER).orderBy(F.desc("number")).first()
    return (row["number"], row["version"]) if row else (0, None)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    return newest_pointer(spark, table_dir)[1]


def read_version(spark: SparkSession, table_dir: str, version: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{table_dir}/version={version}")


def read_published(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The current version of a published table (empty when none yet)."""
    version = current_version(spark, table_dir)
    return read_version(spark, table_dir, version, schema) if version else spark.createDataFrame([], schema)


def write_version(df: DataFrame, table_dir: str, version: str, description: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a version that readers do not see yet, and read it back."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{table_dir}/version={version}")
    if description:
        df.sparkSession.createDataFrame([(description,)], "value string").coalesce(1).write.text(
            f"{table_dir}/version={version}/_description")
    return read_version(df.sparkSession, table_dir, version, df.schema)


def make_current(spark: SparkSession, table_dir: str, version: str) -> None:
    """Switch readers to a written version. Pointers are only ever added, so there is no moment without one."""
    number, _ = newest_pointer(spark, table_dir)
    spark.createDataFrame([(number + 1, version)], POINTER).coalesce(1).write.mode("append").parquet(
        f"{table_dir}/{CURRENT}")


def publish(df: DataFrame, table_dir: str, version: str, description: str | None = None,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version, make it current and return it as written."""
    written = write_version(df, table_dir, version, description, partition_by)
    make_current(df.sparkSession, table_dir, version)
    return written


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
