"""Intermediate tables and batch sizes shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsense.session import run_dir, ship_package

#: Rows handed to Python at once.  Documents can be very long, so a batch stays small.
BATCH_ROWS = 256


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    This cuts the lineage, so a lost executor never restarts the work from
    the raw input, and a table that is used twice is computed once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, stem: str) -> str:
    """``stem``, lengthened until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def prepare_python(spark: SparkSession) -> None:
    """Ship this package to the executors and keep the batches sent to Python small."""
    ship_package(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))
