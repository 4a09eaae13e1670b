"""Input tables stored as Parquet under one folder, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetier import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    The read is lazy: Catalyst prunes columns and pushes filters (for example on
    run_date) into the Parquet scan of whatever the later query needs.
    """
    schema = schemas.INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "providers")


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_responses")


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "locations")


def place_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "place_contacts")


def details_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "details_responses")


def newest_run(df: DataFrame, column: str = "run_date") -> str:
    """Largest run_date of a table: one scalar aggregate, the default run of a job."""
    value = df.agg(F.max(column).alias("d")).first()["d"]
    if value is None:
        raise ValueError("table has no run_date")
    return value


def newest_runs(df: DataFrame, n: int, column: str = "run_date") -> list[str]:
    """The ``n`` largest distinct run dates, newest first (a top-k over distinct dates)."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(F.desc(column)).limit(n)
    return [r[column] for r in rows.collect()]


def middle_run(df: DataFrame, column: str = "run_date") -> str:
    """The median distinct run date (the lower one of an even count)."""
    runs = df.select(column).where(F.col(column).isNotNull()).distinct()
    n = runs.count()
    if n == 0:
        raise ValueError("table has no run_date")
    from pyspark.sql import Window

    ranked = runs.withColumn("_rn", F.row_number().over(Window.orderBy(column)))
    return ranked.where(F.col("_rn") == (n + 1) // 2).first()[column]
