"""Reading the Parquet tables the jobs consume.

Tables live as ``<folder>/<name>.parquet``. Only the columns a job selects are
read (Parquet column pruning), and filters placed on the result reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """A pattern that a file stream reads the table by, whether it is one file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"
