"""Graph files: CSV vertex/edge exports for graph viewers, CSV and GEXF readers.

Exports are plain CSV with a header, CRLF line ends and standard quoting (a
field holding a comma, quote, CR or LF is quoted and its quotes doubled).
Spark's CSV writer allows only one-character line separators, so lines are
rendered as text. The header row sorts before every data row and the rows are
range-partitioned, so the part files, read in order, form one CSV with a
single header; no step funnels the graph through one task.

GEXF files are read with Spark's XML source (``rowTag`` ``node`` and ``edge``);
the writer emits one self-contained GEXF document per part file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CRLF = "\r\n"


def csv_field(col: Column) -> Column:
    """Render a value as one CSV field with standard quoting; '' is quoted, which tells it from null."""
    text = col.cast("string")
    needs = text.rlike('[",\r\n]') | (text == "")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs, quoted).otherwise(text)


def write_lines_under_header(df: DataFrame, line: Column, header: str, path: str, order: list[str], line_sep: str = CRLF) -> None:
    """Write one text line per row of ``df`` below a single ``header`` line.

    Rows are range-partitioned on ``order`` after the header, so the part
    files read in name order form one file with one header.
    """
    body = df.select(F.lit(1).alias("_k"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], line.alias("value"))
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in body.schema])
    head = df.sparkSession.createDataFrame([(0, *[None] * len(order), header)], nullable)
    lines = head.unionByName(body).orderBy("_k", *[f"_o{i}" for i in range(len(order))])
    lines.select("value").write.mode("errorifexists").option("lineSep", line_sep).text(path)


def write_csv_lines(df: DataFrame, columns: list[str], header: list[str], path: str, order: list[str]) -> None:
    """Write ``df[columns]`` as CSV text under ``header``, CRLF line ends."""
    line = F.concat_ws(",", *[csv_field(F.col(c)) for c in columns])
    write_lines_under_header(df, line, ",".join(header), path, order)


def export_vertices(vertices: DataFrame, path: str) -> None:
    """Vertex CSV ``id,label,name,degree`` (label repeats name)."""
    write_csv_lines(vertices, ["id", "label", "name", "degree"], ["id", "label", "name", "degree"], path, ["id", "name"])


def export_edges(edges: DataFrame, path: str) -> None:
    """Edge CSV ``Source,Target,weight,label`` (label repeats weight)."""
    out = edges.select(
        F.col("src").alias("Source"), F.col("dst").alias("Target"), "weight", F.col("weight").alias("label")
    )
    write_csv_lines(out, ["Source", "Target", "weight", "label"], ["Source", "Target", "weight", "label"], path, ["Source", "Target"])


def read_under_header(spark: SparkSession, path: str, schema: T.StructType | str, **options) -> DataFrame:
    """Rows of a CSV folder whose first part file alone begins with a header.

    Spark would take the first line of every part for a header, so all lines are
    read as rows; the header is the one whose leading id is no number.
    Only a field without quotes is null, '' in quotes is an empty text.
    """
    rows = spark.read.schema(schema).options(header=False, escape='"', nullValue="\0", **options).csv(path)
    return rows.where(F.col(rows.columns[0]).isNotNull())


def read_vertex_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("label", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("degree", T.LongType()),
        ]
    )
    return read_under_header(spark, path, schema, multiLine=True, lineSep=CRLF)


def read_edge_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("Source", T.LongType()),
            T.StructField("Target", T.LongType()),
            T.StructField("weight", T.LongType()),
            T.StructField("label", T.StringType()),
        ]
    )
    df = read_under_header(spark, path, schema)
    return df.select(F.col("Source").alias("src"), F.col("Target").alias("dst"), "weight")


def write_rows_csv(rows: DataFrame, path: str) -> None:
    """All columns of ``rows`` as CSV lines without a header; moments carry their offset from UTC."""
    moment = lambda name: F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    fields = [csv_field(moment(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)) for f in rows.schema]
    rows.select(F.concat_ws(",", *fields).alias("value")).write.mode("errorifexists").text(path)


def read_graph_csv(
    spark: SparkSession,
    vertex_path: str,
    edge_path: str,
    vertex_schema: str = "id bigint, name string",
    edge_schema: str = "src bigint, dst bigint, attr string",
) -> tuple[DataFrame, DataFrame]:
    """Headerless vertex and edge files with declared schemas; ``id,name`` and ``src,dst,attr`` if none are given.

    A field without characters is null, '' in quotes is an empty text; quoted line breaks are kept.
    """
    reader = spark.read.options(header=False, multiLine=True, escape='"', nullValue="\0")
    return reader.schema(vertex_schema).csv(vertex_path), reader.schema(edge_schema).csv(edge_path)


# ---------------------------------------------------------------- GEXF

_GEXF_HEAD = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    '<gexf xmlns="http://gexf.net/1.3" version="1.3">\n'
    '<graph defaultedgetype="undirected">\n'
    '<attributes class="node"><attribute id="degree" title="degree" type="integer"/></attributes>\n'
)
_GEXF_TAIL = "</graph>\n</gexf>\n"


def _xml_escape(col: Column) -> Column:
    c = col.cast("string")
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def gexf_elements(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One XML element per vertex (with its degree) and per weighted edge: ``kind, value``."""
    node = F.concat(
        F.lit('<node id="'),
        F.col("id").cast("string"),
        F.lit('" label="'),
        _xml_escape(F.col("name")),
        F.lit('"><attvalues><attvalue for="degree" value="'),
        F.col("degree").cast("string"),
        F.lit('"/></attvalues></node>'),
    )
    edge = F.concat(
        F.lit('<edge source="'),
        F.col("src").cast("string"),
        F.lit('" target="'),
        F.col("dst").cast("string"),
        F.lit('" weight="'),
        F.col("weight").cast("string"),
        F.lit('"/>'),
    )
    return vertices.select(F.lit(0).alias("kind"), node.alias("value")).unionByName(
        edges.select(F.lit(1).alias("kind"), edge.alias("value"))
    )


def write_gexf(vertices: DataFrame, edges: DataFrame, path: str, parts: int | None = None) -> None:
    """Write a folder of GEXF documents; each part file is a complete document.

    The document head and tail are added per partition with ``mapInPandas``,
    which streams Arrow batches and holds no more than one batch in memory.
    """
    import pandas as pd

    elements = gexf_elements(vertices, edges)
    if parts:
        elements = elements.repartition(parts)

    def wrap(batches):
        yield pd.DataFrame({"value": [_GEXF_HEAD.rstrip("\n")]})
        for pdf in batches:
            yield pdf[["value"]]
        yield pd.DataFrame({"value": [_GEXF_TAIL.rstrip("\n")]})

    elements.sortWithinPartitions("kind").mapInPandas(wrap, "value string").write.mode("errorifexists").text(path)


NODE_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("_label", T.StringType()),
        T.StructField(
            "attvalues",
            T.StructType(
                [T.StructField("attvalue", T.ArrayType(T.StructType([T.StructField("_for", T.StringType()), T.StructField("_value", T.StringType())])))]
            ),
        ),
    ]
)
EDGE_SCHEMA = T.StructType(
    [T.StructField("_source", T.StringType()), T.StructField("_target", T.StringType()), T.StructField("_weight", T.StringType())]
)


def read_gexf(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Vertices ``id, name, degree`` and edges ``src, dst, weight`` from a folder of GEXF files.

    Attribute values are kept exactly as written: leading and trailing spaces
    in a label are part of the name.
    """
    reader = spark.read.format("xml").option("ignoreSurroundingSpaces", False)
    nodes = reader.option("rowTag", "node").schema(NODE_SCHEMA).load(path)
    edges = reader.option("rowTag", "edge").schema(EDGE_SCHEMA).load(path)
    degree = F.get(F.filter("attvalues.attvalue", lambda a: a["_for"] == "degree"), 0)
    vertices = nodes.select(
        F.col("_id").cast("bigint").alias("id"),
        F.col("_label").alias("name"),
        degree.getField("_value").cast("bigint").alias("degree"),
    )
    out_edges = edges.select(
        F.col("_source").cast("bigint").alias("src"),
        F.col("_target").cast("bigint").alias("dst"),
        F.col("_weight").cast("double").cast("bigint").alias("weight"),
    )
    return vertices, out_edges


def read_gexf_graph(spark: SparkSession, path: str) -> DataFrame:
    """Edges of a GEXF folder with both endpoints' names and degrees.

    Columns ``src, dst, src_name, dst_name, weight, src_degree, dst_degree``;
    an edge whose endpoint has no node element keeps null name and degree.
    """
    vertices, edges = read_gexf(spark, path)
    src = vertices.select(F.col("id").alias("src"), F.col("name").alias("src_name"), F.col("degree").alias("src_degree"))
    dst = vertices.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"), F.col("degree").alias("dst_degree"))
    out = edges.join(src, "src", "left").join(dst, "dst", "left")
    return out.select("src", "dst", "src_name", "dst_name", "weight", "src_degree", "dst_degree")
