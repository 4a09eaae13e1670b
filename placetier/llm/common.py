"""What the training-data jobs share: settings, input tables and stored steps."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetier.session import configure, new_work_dir

#: Rows per Arrow batch for whole texts: a batch is held in memory by a Python worker.
TEXT_ROWS_PER_BATCH = 1000


def text_job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a job whose first argument is the session: it applies the settings for whole texts."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        configure(spark)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS_PER_BATCH))
        return fn(spark, *args, **kwargs)

    return run


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files instead of computing the rows again, also after
    executors were lost. The files stay until the shared folder is cleaned.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
