"""The job × skill count matrix as CSV files whose headers name the skills.

Each file has its own header: ``job_id, job_name`` and then one column for each skill
of the vocabulary, in any order. Cells are raw text and come back exactly: a field
without quotes and characters is null, ``""`` is an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.session import bounded_broadcast
from jobpulse.sources.graph_files import csv_field

FILES_AT_ONCE = 10_000  # whose column orders are broadcast
FURTHER_COLUMNS = 20  # beyond the expected ones that a message about a wrong header can name
BYTE_ORDER_MARK = "\ufeff"


class WrongHeader(ValueError):
    """A file's header lacks, repeats or adds a skill."""


def skill_terms(vocabulary: DataFrame) -> list[str]:
    """The skills in the order of their positions; the matrix is as wide as this list."""
    return [row["skill"] for row in vocabulary.select("pos", "skill").distinct().orderBy("pos").collect()]


def _quoted(term: str) -> str:
    return '"' + term.replace('"', '""') + '"'


def write_count_matrix(matrix: DataFrame, terms: list[str], path: str) -> None:
    """``job_id, job_name, counts`` as a folder of CSV files, one for each partition."""
    header = ",".join(["job_id", "job_name", *map(_quoted, terms)])
    cells = F.array_join(F.transform("counts", csv_field), ",")
    lines = matrix.select(F.concat_ws(",", csv_field(F.col("job_id")), csv_field(F.col("job_name")), cells).alias("value"))

    def under_header(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"value": [header]})
        yield from batches

    lines.mapInPandas(under_header, "value string").write.mode("errorifexists").text(path)


def read_count_matrix(spark: SparkSession, path: str, terms: list[str]) -> DataFrame:
    """``job_id, job_name, counts``: the cell at a position is that of the column headed by the term there.

    Terms compare exactly. Raises ``WrongHeader`` with the terms at fault if a header lacks or repeats
    one or has an unknown one. A byte-order mark before a header is ignored.
    """
    width = len(terms) + FURTHER_COLUMNS
    names = [f"c{i}" for i in range(width)]
    schema = ", ".join(f"{name} string" for name in ["job_id", "job_name", *names])
    options = {"header": False, "multiLine": True, "escape": '"', "nullValue": "\0", "maxColumns": 2 * width + 1000}
    rows = spark.read.schema(schema).options(**options).csv(path).select(F.col("_metadata.file_path").alias("file"), "job_id", "job_name", F.array(*names).alias("cells"))
    heads = F.coalesce(F.col("job_id").isin("job_id", f"{BYTE_ORDER_MARK}job_id"), F.lit(False))

    wanted = F.array(*map(F.lit, terms)).cast("array<string>")
    found = F.filter("cells", lambda term: term.isNotNull())
    headers = rows.where(heads).select("file", found.alias("found"), wanted.alias("wanted"))
    repeated = F.filter(F.array_distinct("found"), lambda term: F.size(F.filter("found", lambda other: other == term)) > 1)
    faults = headers.select("file", F.array_except("wanted", "found").alias("missing"), F.array_except("found", "wanted").alias("unknown"), repeated.alias("repeated"))
    wrong = faults.where("size(missing) + size(unknown) + size(repeated) > 0").first()
    if wrong:
        raise WrongHeader(f"{wrong['file']}: " + "; ".join(f"{kind} {wrong[kind]}" for kind in ("missing", "unknown", "repeated") if wrong[kind]))

    orders = headers.select("file", F.transform("wanted", lambda term: F.array_position("found", term).cast("int")).alias("order"))
    placed = rows.where(~heads).join(bounded_broadcast(orders, FILES_AT_ONCE), "file", "left")
    order = F.coalesce("order", F.raise_error(F.concat(F.lit("no header in "), F.col("file"))).cast("array<int>"))
    return placed.select(F.col("job_id").cast("bigint").alias("job_id"), "job_name", F.transform(order, lambda at: F.get("cells", at - 1)).alias("counts"))
