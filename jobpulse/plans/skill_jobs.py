"""Skill graph jobs: posting lines in, weighted skill graphs and their exports out.

The full graph is built once per job from the skill sets of all distinct lines.
Parameters default to the values the dashboards used (threshold 500, top 10).
Exporting jobs write their files below ``out_dir``, by default a new scratch folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators import skills as S
from jobpulse.operators.communities import communities
from jobpulse.operators.postings import skill_sets
from jobpulse.sources import graph_files
from jobpulse.session import cut_lineage, scratch_path
from jobpulse.sources.tables import read_table

EXPORTED_THRESHOLDS = [0, 500, 1000, 2000]
SWEEP_THRESHOLDS = [10, 20, 30, 40, 50]
DEFAULT_SEED_COUNT = 10


def posting_skill_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "posting_lines").select("file_name", "line_no", "value")
    return skill_sets(lines)


def _graph(spark: SparkSession, tables_dir: str):
    """Skill sets, vertices and weighted edges of the whole table.

    Subgraph jobs read the edges several times (cut, degrees, names), so the
    vertices and edges are checkpointed once: the pair explosion and its
    aggregation, the costliest step, runs a single time per job. Both tables
    are small next to the posting lines (distinct skills and skill pairs).
    """
    sets = posting_skill_sets_job(spark, tables_dir)
    return sets, cut_lineage(S.skill_vertices(sets)), cut_lineage(S.cooccurrence_edges(sets))


def skill_vertices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.skill_vertices(posting_skill_sets_job(spark, tables_dir))


def skill_pair_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.pair_total(posting_skill_sets_job(spark, tables_dir))


def skill_cooccurrence_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.cooccurrence_edges(posting_skill_sets_job(spark, tables_dir))


def skill_degrees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, vertices, edges = _graph(spark, tables_dir)
    return S.degrees(edges).join(vertices, "id", "left").select("id", "name", "degree")


def skill_weight_subgraph_job(spark: SparkSession, tables_dir: str, threshold: int = 500) -> DataFrame:
    _, vertices, edges = _graph(spark, tables_dir)
    return S.weight_subgraph(edges, vertices, threshold)


def skill_top_edges_subgraph_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    _, vertices, edges = _graph(spark, tables_dir)
    return S.top_edges_subgraph(edges, vertices, n)


def skill_hub_subgraph_job(spark: SparkSession, tables_dir: str, n: int = 10, threshold: int = 500) -> DataFrame:
    _, vertices, edges = _graph(spark, tables_dir)
    return S.hub_subgraph(edges, vertices, n, threshold)


def _ego_names(spark: SparkSession, sets: DataFrame, name: str | None) -> DataFrame:
    if name is None:
        return S.most_listed_skill(sets)
    return spark.createDataFrame([(name,)], "name string")


def skill_ego_subgraph_job(spark: SparkSession, tables_dir: str, name: str | None = None, threshold: int = 500) -> DataFrame:
    sets, vertices, edges = _graph(spark, tables_dir)
    return S.ego_subgraph(edges, vertices, _ego_names(spark, sets, name), threshold)


def skill_ego_top_neighbors_job(spark: SparkSession, tables_dir: str, name: str | None = None, n: int = 10) -> DataFrame:
    sets, vertices, edges = _graph(spark, tables_dir)
    return S.ego_top_neighbors(edges, vertices, _ego_names(spark, sets, name), n)


def default_seeds(spark: SparkSession, tables_dir: str, count: int = DEFAULT_SEED_COUNT) -> DataFrame:
    """The vocabulary terms at positions 0..count-1: one column ``name``."""
    vocab = read_table(spark, tables_dir, "skill_vocabulary")
    return vocab.where(F.col("pos") < count).select(F.col("skill").alias("name"))


def skill_incident_subgraph_job(spark: SparkSession, tables_dir: str, seeds: list[str] | None = None) -> DataFrame:
    _, vertices, edges = _graph(spark, tables_dir)
    names = default_seeds(spark, tables_dir) if seeds is None else spark.createDataFrame([(s,) for s in seeds], "name string")
    return S.incident_subgraph(edges, vertices, names)


def skill_vertex_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every skill with its degree among the seeds' edges, written as a vertex CSV."""
    _, vertices, edges = _graph(spark, tables_dir)
    incident = S.incident_subgraph(edges, vertices, default_seeds(spark, tables_dir))
    exported = cut_lineage(S.vertices_with_degree(vertices, incident))
    graph_files.export_vertices(exported, f"{out_dir or scratch_path(spark, 'skill-vertices')}/vertices")
    return exported


def skill_threshold_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, edges = _graph(spark, tables_dir)
    return S.threshold_sizes(edges, EXPORTED_THRESHOLDS)


def skill_graph_build_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full graph without isolated skills, as described edges.

    Writes its vertex and edge CSV files and, as JSON in ``pairs``, how many pairs the lines gave.
    """
    out_dir = out_dir or scratch_path(spark, "skill-graph")
    sets, vertices, edges = _graph(spark, tables_dir)
    described = cut_lineage(S.describe_edges(edges, vertices))
    export_graph(described, out_dir)
    S.pair_total(sets).write.json(f"{out_dir}/pairs")
    return described


def skill_graph_csv_read_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exported skill graph, loaded from its vertex and edge files alone.

    Writes to ``differences`` beside the files every vertex and edge row that is only in the graph or only in the files.
    """
    out_dir = out_dir or scratch_path(spark, "skill-graph")
    described = skill_graph_build_export_job(spark, tables_dir, out_dir)
    vertices = graph_files.read_vertex_csv(spark, f"{out_dir}/vertices")
    named = lambda end: vertices.select(F.col("id").alias(end), F.col("name").alias(f"{end}_name"), F.col("degree").alias(f"{end}_degree"))
    edges = graph_files.read_edge_csv(spark, f"{out_dir}/edges")
    loaded = cut_lineage(edges.join(named("src"), "src", "left").join(named("dst"), "dst", "left").select(S.DESCRIBED_COLUMNS))
    ends = [described.select(F.col(end).alias("id"), F.col(f"{end}_name").alias("name"), F.col(f"{end}_degree").alias("degree")) for end in ("src", "dst")]
    own = {"edge": (described, loaded), "vertex": (ends[0].union(ends[1]).distinct(), vertices.select("id", "name", "degree"))}
    found = [
        one.exceptAll(other).select(F.lit(kind).alias("kind"), F.lit(where).alias("only_in"), F.to_json(F.struct("*")).alias("row"))
        for kind, (graph, files) in own.items()
        for where, one, other in (("graph", graph, files), ("files", files, graph))
    ]
    reduce(DataFrame.union, found).write.json(f"{out_dir}/differences")
    return loaded


def skill_communities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each skill's technology stack: ``stack`` (its skill with most links within), ``skills`` (their number), ``id, skill, inner_weight, weight``.

    ``weight`` sums the skill's links, ``inner_weight`` those within its stack. Skills without a link have no stack.
    """
    _, vertices, edges = _graph(spark, tables_dir)
    stacks = cut_lineage(communities(edges))
    placed = edges.join(stacks.select(F.col("id").alias("src"), F.col("community").alias("one")), "src").join(stacks.select(F.col("id").alias("dst"), F.col("community").alias("other")), "dst")
    inner = F.when(F.col("one") == F.col("other"), F.col("weight")).otherwise(0)
    ends = placed.select(F.explode(F.array("src", "dst")).alias("id"), "weight", inner.alias("inner"))
    linked = ends.groupBy("id").agg(F.sum("inner").alias("inner_weight"), F.sum("weight").alias("weight")).join(stacks, "id").join(vertices, "id")
    named = linked.groupBy("community").agg(F.min_by("name", F.struct(-F.col("inner_weight"), F.col("name"))).alias("stack"), F.count(F.lit(1)).alias("skills"))
    return linked.join(named, "community").select("stack", "skills", "id", F.col("name").alias("skill"), "inner_weight", "weight")


def _weight_sweep(spark: SparkSession, tables_dir: str, thresholds: list[int]) -> DataFrame:
    _, vertices, edges = _graph(spark, tables_dir)
    return S.weight_sweep(edges, vertices, thresholds)


def skill_graph_weight_sweep_job(
    spark: SparkSession, tables_dir: str, thresholds: list[int] | None = None, out_dir: str | None = None
) -> DataFrame:
    """The described edges of each threshold's cut, written as a vertex and an edge file per threshold."""
    sweep = cut_lineage(_weight_sweep(spark, tables_dir, thresholds or SWEEP_THRESHOLDS))
    export_sweep(sweep, out_dir or scratch_path(spark, "skill-sweep"))
    return sweep


# ---------------------------------------------------------------- exports


def export_graph(described: DataFrame, out_dir: str) -> None:
    """Write ``vertices`` (id,label,name,degree) and ``edges`` (Source,Target,weight,label) CSVs."""
    graph_files.export_vertices(endpoint_vertices(described), f"{out_dir}/vertices")
    graph_files.export_edges(described, f"{out_dir}/edges")


def endpoint_vertices(described: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct endpoints of described edges: ``[by..], id, name, degree, label``."""
    by = by or []
    src = described.select(*by, F.col("src").alias("id"), F.col("src_name").alias("name"), F.col("src_degree").alias("degree"))
    dst = described.select(*by, F.col("dst").alias("id"), F.col("dst_name").alias("name"), F.col("dst_degree").alias("degree"))
    return src.unionByName(dst).distinct().withColumn("label", F.col("name"))


def export_sweep(sweep: DataFrame, out_dir: str) -> None:
    """One vertex file and one edge file per threshold, in a folder for each threshold."""
    vertices = endpoint_vertices(sweep, ["threshold"]).select("threshold", "id", "label", "name", "degree")
    edges = sweep.select("threshold", F.col("src").alias("Source"), F.col("dst").alias("Target"), "weight", F.col("weight").alias("label"))
    for name, rows in (("vertices", vertices), ("edges", edges)):
        rows.repartition("threshold").write.partitionBy("threshold").options(header=True, escape='"').csv(f"{out_dir}/{name}")


def export_gexf_cuts(sweep: DataFrame, out_dir: str, thresholds: list[int]) -> dict[int, str]:
    """Write each threshold cut of ``sweep`` as its own GEXF folder ``<out_dir>/weight<t>``.

    The sweep is first written once as a Parquet table partitioned by
    threshold, so the graph is built a single time and each export reads only
    its own partition.
    """
    table = f"{out_dir}/cuts"
    sweep.write.mode("errorifexists").partitionBy("threshold").parquet(table)
    cuts = sweep.sparkSession.read.parquet(table)
    folders = {}
    for t in thresholds:
        cut = cuts.where(F.col("threshold") == t)
        folders[t] = f"{out_dir}/weight{t}"
        graph_files.write_gexf(endpoint_vertices(cut), cut.select("src", "dst", "weight"), folders[t])
    return folders


def read_gexf_cuts(spark: SparkSession, folders: dict[int, str]) -> DataFrame:
    """Described edges of every GEXF folder, tagged with its threshold."""
    frames = [graph_files.read_gexf_graph(spark, path).select(F.lit(t).cast("bigint").alias("threshold"), "*") for t, path in folders.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def skill_graph_gexf_read_job(spark: SparkSession, tables_dir: str, thresholds: list[int] | None = None) -> DataFrame:
    """Export the skill graph's threshold cuts as GEXF folders and load them back.

    Returns ``threshold, src, dst, src_name, dst_name, weight, src_degree,
    dst_degree`` as read from the files; it equals the weight sweep at the
    same thresholds.
    """
    thresholds = thresholds or EXPORTED_THRESHOLDS
    out_dir = scratch_path(spark, "skill-gexf")
    folders = export_gexf_cuts(_weight_sweep(spark, tables_dir, thresholds), out_dir, thresholds)
    return read_gexf_cuts(spark, folders)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Skill sets of every distinct line, with JVM split semantics on ',' and ';'.
POSTING_SKILL_SETS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT file_name, line_no, value FROM posting_lines
), f AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM lines
), raw AS (
  SELECT file_name, line_no, CASE WHEN len(f) >= 11 THEN f[11] END AS s FROM f
)
SELECT file_name, line_no,
       list_sort(list_distinct(CASE WHEN s IS NULL OR s = '' OR rtrim(s, ';') = '' THEN []::VARCHAR[]
                                    ELSE string_split(rtrim(s, ';'), ';') END)) AS skills
FROM raw
"""

# md5 -> 16 hex digits with digit 12 forced to '3' -> signed 64-bit.
_ID_SQL = "CAST(CASE WHEN h >= 9223372036854775808 THEN h - 18446744073709551616 ELSE h END AS BIGINT)"

SKILL_VERTICES_SQL = (
    "WITH s AS ("
    + POSTING_SKILL_SETS_SQL
    + "), n AS (SELECT DISTINCT unnest(skills) AS name FROM s), "
    "hx AS (SELECT name, md5(name) AS m FROM n), "
    "h AS (SELECT name, CAST(CAST(('0x' || substr(m, 1, 12) || '3' || substr(m, 14, 3)) AS UBIGINT) AS HUGEINT) AS h FROM hx) "
    "SELECT " + _ID_SQL + " AS id, name FROM h"
)

SKILL_PAIR_TOTAL_SQL = (
    "WITH s AS ("
    + POSTING_SKILL_SETS_SQL
    + ") SELECT CAST(coalesce(sum(len(skills) * (len(skills) - 1) // 2), 0) AS BIGINT) AS pairs, "
    "CAST(count(*) FILTER (WHERE len(skills) >= 2) AS BIGINT) AS lines_with_pairs, "
    "CAST(coalesce(max(len(skills)), 0) AS INTEGER) AS max_set FROM s"
)

SKILL_COOCCURRENCE_EDGES_SQL = (
    "WITH s AS ("
    + POSTING_SKILL_SETS_SQL
    + "), v AS ("
    + SKILL_VERTICES_SQL
    + "), occ AS (SELECT file_name, line_no, unnest(skills) AS name FROM s), "
    "ids AS (SELECT file_name, line_no, v.id FROM occ JOIN v USING (name)) "
    "SELECT a.id AS src, b.id AS dst, CAST(count(*) AS BIGINT) AS weight FROM ids a JOIN ids b "
    "ON a.file_name = b.file_name AND a.line_no = b.line_no AND a.id < b.id GROUP BY 1, 2"
)

_GRAPH_CTE = (
    "WITH v AS (" + SKILL_VERTICES_SQL + "), e AS (" + SKILL_COOCCURRENCE_EDGES_SQL + ")"
)


def _described_sql(kept_cte: str) -> str:
    """Named edges of CTE ``k`` with degrees counted within ``k``."""
    return (
        _GRAPH_CTE
        + ", k AS ("
        + kept_cte
        + "), d AS (SELECT id, CAST(count(*) AS BIGINT) AS degree FROM (SELECT src AS id FROM k UNION ALL SELECT dst FROM k) GROUP BY id) "
        "SELECT k.src, k.dst, vs.name AS src_name, vd.name AS dst_name, k.weight, ds.degree AS src_degree, dd.degree AS dst_degree "
        "FROM k LEFT JOIN v vs ON vs.id = k.src LEFT JOIN v vd ON vd.id = k.dst "
        "JOIN d ds ON ds.id = k.src JOIN d dd ON dd.id = k.dst"
    )


SKILL_DEGREES_SQL = (
    _GRAPH_CTE
    + ", d AS (SELECT id, CAST(count(*) AS BIGINT) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id) "
    "SELECT d.id, v.name, d.degree FROM d LEFT JOIN v USING (id)"
)

SKILL_WEIGHT_SUBGRAPH_SQL = _described_sql("SELECT * FROM e WHERE weight > 500")

SKILL_GRAPH_BUILD_EXPORT_SQL = _described_sql("SELECT * FROM e")

SKILL_TOP_EDGES_SUBGRAPH_SQL = _described_sql(
    "SELECT * FROM e WHERE src IN (SELECT id FROM t) AND dst IN (SELECT id FROM t)"
).replace(
    ", k AS (",
    ", top AS (SELECT * FROM e ORDER BY weight DESC, src, dst LIMIT 10), "
    "t AS (SELECT src AS id FROM top UNION SELECT dst FROM top), k AS (",
    1,
)

SKILL_HUB_SUBGRAPH_SQL = _described_sql(
    "SELECT * FROM e WHERE weight > 500 AND (src IN (SELECT id FROM hubs) OR dst IN (SELECT id FROM hubs))"
).replace(
    ", k AS (",
    ", full_deg AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id), "
    "hubs AS (SELECT id FROM full_deg ORDER BY degree DESC, id LIMIT 10), k AS (",
    1,
)

_EGO_NAME_CTE = (
    ", sets AS (" + POSTING_SKILL_SETS_SQL + "), "
    "ego_name AS (SELECT name FROM (SELECT unnest(skills) AS name FROM sets) GROUP BY name ORDER BY count(*) DESC, name LIMIT 1), "
    "ego AS (SELECT id FROM v WHERE name IN (SELECT name FROM ego_name)), k AS ("
)

SKILL_EGO_SUBGRAPH_SQL = _described_sql(
    "SELECT * FROM e WHERE weight > 500 AND (src IN (SELECT id FROM ego) OR dst IN (SELECT id FROM ego))"
).replace(", k AS (", _EGO_NAME_CTE, 1)

SKILL_EGO_TOP_NEIGHBORS_SQL = _described_sql(
    "SELECT src, dst, weight FROM e WHERE src IN (SELECT id FROM ego) OR dst IN (SELECT id FROM ego) "
    "ORDER BY weight DESC, CASE WHEN src IN (SELECT id FROM ego) THEN dst ELSE src END LIMIT 10"
).replace(", k AS (", _EGO_NAME_CTE, 1)

SKILL_INCIDENT_SUBGRAPH_SQL = (
    _GRAPH_CTE
    + ", seeds AS (SELECT id FROM v WHERE name IN (SELECT skill FROM skill_vocabulary WHERE pos < 10)) "
    "SELECT e.src, e.dst, vs.name AS src_name, vd.name AS dst_name, e.weight FROM e "
    "LEFT JOIN v vs ON vs.id = e.src LEFT JOIN v vd ON vd.id = e.dst "
    "WHERE e.src IN (SELECT id FROM seeds) OR e.dst IN (SELECT id FROM seeds)"
)

SKILL_VERTEX_EXPORT_SQL = (
    "WITH inc AS ("
    + SKILL_INCIDENT_SUBGRAPH_SQL
    + "), v AS ("
    + SKILL_VERTICES_SQL
    + "), d AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM inc UNION ALL SELECT dst FROM inc) GROUP BY id) "
    "SELECT v.id, v.name AS label, v.name, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree FROM v LEFT JOIN d USING (id)"
)

SKILL_THRESHOLD_SIZES_SQL = (
    _GRAPH_CTE
    + ", t AS (SELECT CAST(unnest([0, 500, 1000, 2000]) AS BIGINT) AS threshold), "
    "c AS (SELECT t.threshold, e.* FROM t JOIN e ON e.weight > t.threshold), "
    "ec AS (SELECT threshold, count(*) AS edges, sum(weight) AS weight_sum FROM c GROUP BY threshold), "
    "vc AS (SELECT threshold, count(DISTINCT id) AS vertices FROM (SELECT threshold, src AS id FROM c UNION ALL SELECT threshold, dst FROM c) GROUP BY threshold) "
    "SELECT t.threshold, CAST(coalesce(vertices, 0) AS BIGINT) AS vertices, CAST(coalesce(edges, 0) AS BIGINT) AS edges, "
    "CAST(coalesce(weight_sum, 0) AS BIGINT) AS weight_sum FROM t LEFT JOIN ec USING (threshold) LEFT JOIN vc USING (threshold)"
)

SKILL_GRAPH_WEIGHT_SWEEP_SQL = (
    _GRAPH_CTE
    + ", t AS (SELECT CAST(unnest([10, 20, 30, 40, 50]) AS BIGINT) AS threshold), "
    "c AS (SELECT t.threshold, e.* FROM t JOIN e ON e.weight > t.threshold), "
    "d AS (SELECT threshold, id, CAST(count(*) AS BIGINT) AS degree FROM (SELECT threshold, src AS id FROM c UNION ALL SELECT threshold, dst FROM c) GROUP BY threshold, id) "
    "SELECT c.threshold, c.src, c.dst, vs.name AS src_name, vd.name AS dst_name, c.weight, ds.degree AS src_degree, dd.degree AS dst_degree "
    "FROM c LEFT JOIN v vs ON vs.id = c.src LEFT JOIN v vd ON vd.id = c.dst "
    "JOIN d ds ON ds.threshold = c.threshold AND ds.id = c.src JOIN d dd ON dd.threshold = c.threshold AND dd.id = c.dst"
)

SKILL_GRAPH_CSV_READ_SQL = SKILL_GRAPH_BUILD_EXPORT_SQL
