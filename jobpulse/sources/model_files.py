"""Published cluster models and feature matrices as files.

* Centres: one ``[v,...]`` line per cluster, in cluster order, in a single
  small text file (k lines). The reader takes the file whole and numbers its
  lines, so line order, not partitioning, decides the cluster number.
* Assignments: one ``<job_id>\\t<cluster>:[v,...]`` line per job, written in
  parallel. The job id travels with its vector; vectors are JSON arrays whose
  doubles print in shortest round-trip form, so no digit is lost.
* Feature matrix: UTF-8 CSV (no byte-order mark) with ``job_id, job_name`` and
  one column per vocabulary position.
* Cost curve: CSV ``k,cost`` with a header and nothing else.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.sources.graph_files import csv_field, read_under_header, write_lines_under_header

VECTOR_TYPE = "array<double>"


def write_centres(centres: DataFrame, path: str) -> None:
    """``cluster, center`` rows to ``[v,...]`` lines in cluster order (k rows, one file)."""
    lines = centres.orderBy("cluster").select(F.to_json("center").alias("value"))
    lines.coalesce(1).write.mode("errorifexists").text(path)


def read_centres(spark: SparkSession, path: str) -> DataFrame:
    """``cluster int, center array<double>`` numbered by line order."""
    whole = spark.read.text(path, wholetext=True)
    lines = F.filter(F.split(F.col("value"), "\r?\n"), lambda s: F.trim(s) != "")
    numbered = whole.select(F.posexplode(lines).alias("cluster", "line"))
    return numbered.select(F.col("cluster").cast("int"), F.from_json(F.trim("line"), VECTOR_TYPE).alias("center"))


def read_model(spark: SparkSession, model_dir: str) -> tuple[np.ndarray, DataFrame]:
    """The centres (one row for each cluster) and the assigned jobs of a published model."""
    centres = read_centres(spark, f"{model_dir}/centres").orderBy("cluster").collect()  # one line for each cluster
    return np.array([row["center"] for row in centres], dtype=np.float64), read_assignments(spark, f"{model_dir}/assignments")


def write_assignments(assigned: DataFrame, path: str) -> None:
    """``job_id, cluster, features`` rows to ``job_id<TAB>cluster:[v,...]`` lines."""
    line = F.concat(F.col("job_id").cast("string"), F.lit("\t"), F.col("cluster").cast("string"), F.lit(":"), F.to_json("features"))
    assigned.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_assignments(spark: SparkSession, path: str) -> DataFrame:
    """``job_id bigint, cluster int, features array<double>`` from assignment lines."""
    pattern = r"^(-?\d+)\t(-?\d+):(\[.*\])\s*$"
    lines = spark.read.text(path)
    return lines.select(
        F.regexp_extract("value", pattern, 1).cast("bigint").alias("job_id"),
        F.regexp_extract("value", pattern, 2).cast("int").alias("cluster"),
        F.from_json(F.regexp_extract("value", pattern, 3), VECTOR_TYPE).alias("features"),
    )


def write_feature_matrix(features: DataFrame, path: str, dimensions: int) -> None:
    """UTF-8 CSV (no byte-order mark) ``job_id,job_name,f0..f<d-1>`` under one header, in job_id order.

    Each row is rendered as one line: the vector is joined with
    ``array_join`` (doubles print in their shortest exact form, so the file
    round-trips), which keeps the projection narrow however many dimensions.
    """
    header = ",".join(["job_id", "job_name", *[f"f{i}" for i in range(dimensions)]])
    values = F.array_join(F.transform("features", lambda x: x.cast("string")), ",")
    line = F.concat_ws(",", F.col("job_id").cast("string"), csv_field(F.col("job_name")), values)
    write_lines_under_header(features, line, header, path, ["job_id"], "\n")


def read_feature_matrix(spark: SparkSession, path: str, dimensions: int) -> DataFrame:
    """``job_id, job_name, features`` from a CSV written by :func:`write_feature_matrix`."""
    schema = ", ".join(["job_id bigint", "job_name string", *[f"f{i} double" for i in range(dimensions)]])
    df = read_under_header(spark, path, schema, encoding="UTF-8")
    return df.select("job_id", "job_name", F.array(*[F.col(f"f{i}") for i in range(dimensions)]).alias("features"))


def read_feature_vectors(spark: SparkSession, path: str) -> DataFrame:
    """A headerless CSV of doubles, one vector per line: ``features array<double>``."""
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.select(F.transform(F.split("value", ","), lambda s: F.trim(s).try_cast("double")).alias("features"))


def write_cost_curve(curve: DataFrame, path: str) -> None:
    """CSV ``k,cost`` with a header (one file; one row per k)."""
    curve.orderBy("k").coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
