"""Import, export, serve and audit saved vectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.functions.vectors import is_valid_vector, is_valid_nonzero_vector
from meander.operators.edges import degrees, unweighted_pairs
from meander.operators.history import list_batch_numbers
from meander.operators.skew import attach
from meander.operators.vectors import merge_latest
from meander.plans.inputs import (
    DIMENSIONS,
    GRAPH_SQL,
    NUMBER_PATTERN_SQL,
    STRIPPED_LINE_SQL,
    VECTORS_SQL,
    WALKS_SQL,
    parse_id_sql,
    read_logged_edges,
    read_latest_model,
)
from meander.sources.bucket_table import BucketTable
from meander.sources.folders import exists, archive_output
from meander.sources.scratch import new_scratch_path, store
from meander.sources.tables import read_table, write_table
from meander.sources.text_files import (
    accepted,
    parse_vector_lines,
    parse_walk_lines,
    quarantine_lines,
    read_vector_lines,
    write_vector_lines,
)


def export_vector_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each batch's finite vectors to a folder of text files for tools outside Spark.

    Returns (batch_no, node_id, vector_line, embedding) read back from the files, so callers can
    verify that the round trip is lossless.
    """
    output = output or new_scratch_path(spark, "export")
    vectors = read_table(spark, data_dir, "node_vectors")
    is_valid = is_valid_vector(F.col("embedding"), DIMENSIONS)
    valid_vectors = vectors.where(is_valid)
    is_input_batch = _archive_empty_batches(vectors, is_valid, output, "vectors")
    write_vector_lines(
        valid_vectors.dropDuplicates(["batch_no", "node_id"]), output, by="batch_no"
    )
    lines = read_vector_lines(spark, output, DIMENSIONS, by="batch_no").where(
        is_input_batch
    )
    return lines.selectExpr(
        "batch_no", "node_id", "raw_line AS vector_line", "embedding"
    )


def _archive_empty_batches(
    df: DataFrame, should_write: Column, output: str, table_name: str
) -> Column:
    """Archive the existing partitions of batches with no rows to write; a write won't replace them.

    Returns a predicate that filters the output to the batches in ``df``.
    """
    if not exists(df.sparkSession, f"{output}/{table_name}"):
        return F.lit(True)
    row_counts = dict(df.groupBy("batch_no").agg(F.count_if(should_write)).collect())
    for batch_no in (batch_no for batch_no, count in row_counts.items() if not count):
        archive_output(df.sparkSession, output, f"{table_name}/batch_no={batch_no}")
    return F.col("batch_no").isin(*row_counts)


# Omits vector_line because its number formatting is unspecified.
EXPORTED_VECTORS_SQL = (
    f"WITH {VECTORS_SQL} SELECT batch_no, node_id, embedding FROM sound"
)


def import_vectors(
    lines: DataFrame, output: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Load (line_no, batch_no, raw_line) into ``<output>/node_vectors``, replacing those batches.

    Keeps the last valid line per batch and node. Invalid lines are quarantined.
    """
    parsed = parse_vector_lines(lines, dimensions)
    quarantine_lines(parsed, output)
    last_line_aggs = [
        F.max("line_no").alias("line_no"),
        F.max_by("embedding", "line_no").alias("embedding"),
    ]
    deduplicated = accepted(parsed).groupBy("batch_no", "node_id").agg(*last_line_aggs)
    is_input_batch = _archive_empty_batches(
        parsed, F.col("status") == "ok", output, "node_vectors"
    )
    return write_table(deduplicated, output, "node_vectors", by="batch_no").where(
        is_input_batch
    )


def import_vector_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load ``vector_lines`` into a typed table with one vector per batch and node.

    Returns (batch_no, node_id, line_no, embedding) from each node's last valid line.
    """
    lines = read_table(spark, data_dir, "vector_lines")
    return import_vectors(lines, output or new_scratch_path(spark, "import"))


IMPORTED_VECTORS_SQL = f"""
WITH parsed AS (
    SELECT batch_no, {parse_id_sql("f[1]")} AS node_id, line_no,
           [if(regexp_full_match(t, {NUMBER_PATTERN_SQL}), try_cast(t AS FLOAT), NULL)
            FOR t IN split(f[2], ',')] AS embedding
    FROM (SELECT *, split({STRIPPED_LINE_SQL}, chr(9)) AS f FROM vector_lines) WHERE len(f) = 2
)
SELECT * FROM parsed
WHERE node_id IS NOT NULL AND len(embedding) = {DIMENSIONS}
  AND len([x FOR x IN embedding IF isfinite(x)]) = {DIMENSIONS}
QUALIFY line_no = max(line_no) OVER (PARTITION BY batch_no, node_id)"""


def lookup_vectors(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Look up each request's ``node_id``, adding ``found`` and ``embedding`` columns.

    The model is first semi-joined to the requested nodes, so it is scanned but not shuffled.
    """
    requested_nodes = store(requests.select("node_id").distinct())
    matched_vectors = vectors.select("node_id", "embedding").join(
        requested_nodes.for_join(), "node_id", "semi"
    )
    joined = attach(
        requests, matched_vectors.dropDuplicates(["node_id"]), ["node_id"], "left"
    )
    found = F.col("embedding").isNotNull().alias("found")
    return joined.select(*requests.columns, found, "embedding")


def lookup_node_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row of ``node_requests`` in the latest model.

    Returns (request_id, node_id, found, embedding), with the vector exactly as stored.
    """
    requests = read_table(spark, data_dir, "node_requests")
    return lookup_vectors(requests, read_latest_model(spark, data_dir))


REQUESTED_VECTORS_SQL = """
SELECT request_id, node_id, embedding IS NOT NULL AS found, embedding
FROM node_requests LEFT JOIN (
    SELECT DISTINCT * FROM node_vectors WHERE batch_no = (SELECT max(batch_no) FROM node_vectors)
) USING (node_id)"""


class ServingTable:
    """On-disk table of each node's latest usable vector. Upserts rewrite only affected buckets."""

    def __init__(
        self, spark: SparkSession, folder: str, dimensions: int = DIMENSIONS
    ) -> None:
        schema = "node_id bigint, batch_no bigint, first_batch bigint, embedding array<float>"
        self._table = BucketTable(spark, folder, schema, "node_id")
        self._dimensions = dimensions

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, vectors: DataFrame) -> None:
        """Upsert (node_id, batch_no, embedding). Batches may arrive out of order or be replayed."""
        valid_vectors = vectors.where(
            is_valid_nonzero_vector(F.col("embedding"), self._dimensions)
        )
        self._table.update(self._table.latest() + 1, valid_vectors, merge_latest)


def upsert_latest_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the saved models into a serving table, retaining nodes missing from later batches.

    Returns (node_id, batch_no, first_batch, stale, embedding); ``stale`` marks the vectors that
    don't come from the latest batch.
    """
    vectors = read_table(spark, data_dir, "node_vectors")
    table = ServingTable(spark, output or new_scratch_path(spark, "serving"))
    batch_numbers = list_batch_numbers(vectors)
    for batch_no in batch_numbers:
        table.upsert(vectors.where(F.col("batch_no") == batch_no))
    is_stale = (F.col("batch_no") < max(batch_numbers, default=0)).alias("stale")
    return table.read().select(
        "node_id", "batch_no", "first_batch", is_stale, "embedding"
    )


LATEST_VECTORS_SQL = f"""
WITH {VECTORS_SQL}
SELECT node_id, batch_no, min(batch_no) OVER (PARTITION BY node_id) AS first_batch,
       batch_no < (SELECT max(batch_no) FROM node_vectors) AS stale, embedding
FROM usable QUALIFY batch_no = max(batch_no) OVER (PARTITION BY node_id)"""


def vector_coverage_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of nodes with a usable vector in the latest model, by out-degree.

    Returns (degree_floor, nodes, covered, coverage), with degrees rounded down to powers of two.
    """
    nodes = degrees(unweighted_pairs(read_logged_edges(spark, data_dir)))
    valid_vectors = read_latest_model(spark, data_dir).where(
        is_valid_nonzero_vector(F.col("embedding"), DIMENSIONS)
    )
    covered_nodes = valid_vectors.select(
        "node_id", F.lit(True).alias("has_vector")
    ).distinct()
    degree_floor = F.expr(
        "shiftleft(least(out_degree, 1L), length(bin(out_degree)) - 1)"
    )
    return (
        nodes.join(covered_nodes, "node_id", "left")
        .groupBy(degree_floor.alias("degree_floor"))
        .agg(F.count("*").alias("nodes"), F.count("has_vector").alias("covered"))
        .withColumn("coverage", F.col("covered") / F.col("nodes"))
    )


COVERAGE_SQL = f"""
WITH {GRAPH_SQL}, {VECTORS_SQL},
sizes AS (SELECT node_id, count(src) AS d FROM nodes LEFT JOIN pairs ON src = node_id GROUP BY ALL)
SELECT if(d = 0, 0, pow(2, floor(log2(greatest(d, 1)))))::BIGINT AS degree_floor,
       count(*) AS nodes, count(embedding) AS covered, count(embedding) / count(*) AS coverage
FROM sizes LEFT JOIN newest USING (node_id) GROUP BY ALL"""


def audit_batch_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each saved batch has a usable vector for exactly the nodes on its walks.

    Returns (batch_no, walks, walk_nodes, vector_nodes, missing, surplus, unusable). The last three
    are 0 for a valid batch.
    """
    # An invalid walk line explodes to a null node, which keeps its batch in the report.
    walk_nodes = parse_walk_lines(read_table(spark, data_dir, "walk_lines")).select(
        "batch_no", F.posexplode_outer("path").alias("position", "node_id")
    )
    vector_nodes = read_table(spark, data_dir, "node_vectors").select(
        "batch_no",
        "node_id",
        is_valid_nonzero_vector(F.col("embedding"), DIMENSIONS).alias("usable"),
    )
    node_stats = (
        walk_nodes.unionByName(vector_nodes, allowMissingColumns=True)
        .groupBy("batch_no", "node_id")
        .agg(
            F.count_if(F.col("position") == 0).alias("starts"),
            (F.count("position") > 0).alias("walked"),
            F.every("usable").alias("usable"),
        )
    )
    has_vector = F.col("usable").isNotNull()
    return node_stats.groupBy("batch_no").agg(
        F.sum("starts").alias("walks"),
        F.count_if("walked").alias("walk_nodes"),
        F.count_if(has_vector).alias("vector_nodes"),
        F.count_if(F.col("walked") & ~has_vector).alias("missing"),
        F.count_if(has_vector & ~F.col("walked")).alias("surplus"),
        F.count_if(~F.col("usable")).alias("unusable"),
    )


OUTPUT_AUDIT_SQL = f"""
WITH {WALKS_SQL}, {VECTORS_SQL},
walked AS (SELECT DISTINCT batch_no, unnest(path) AS node_id FROM walks),
trained AS (SELECT DISTINCT batch_no, node_id FROM node_vectors),
good AS (SELECT batch_no, node_id FROM usable)
SELECT b AS batch_no,
       (SELECT count(*) FROM walks WHERE batch_no = b) AS walks,
       (SELECT count(*) FROM walked WHERE batch_no = b) AS walk_nodes,
       (SELECT count(*) FROM trained WHERE batch_no = b) AS vector_nodes,
       (SELECT count(*) FROM (FROM walked EXCEPT FROM trained) WHERE batch_no = b) AS missing,
       (SELECT count(*) FROM (FROM trained EXCEPT FROM walked) WHERE batch_no = b) AS surplus,
       (SELECT count(*) FROM (FROM trained EXCEPT FROM good) WHERE batch_no = b) AS unusable
FROM (SELECT batch_no AS b FROM walk_lines UNION SELECT batch_no FROM node_vectors)"""
