"""Readers, parsers and writers for the edge, walk and vector text formats.

Parsers accept any DataFrame with a ``raw_line`` column. They preserve its columns and add typed
columns plus a ``status`` of ``'ok'`` or the rejection reason. Rejected lines get null typed values.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from meander.functions.numbers import is_finite
from meander.functions.text import (
    evaluate_once,
    join_values,
    parse_floats,
    parse_id,
    parse_ids,
    parse_number,
    strip_space,
)
from meander.functions.vectors import is_valid_vector
from meander.sources.folders import (
    list_names,
    replacing_partitions,
    prepare_output_folder,
)
from meander.sources.scratch import Stored, store
from meander.sources.tables import empty_table, write_table

# Marks a missing time in the edge file.
NULL_TIME_MARKER = "\\N"

# On numeric text, higher compression levels are slower and save little extra space.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (line_no, raw_line), numbered from 1 across files in filename order.

    Only the line count of each file split is shuffled, not the lines.
    """
    lines = store(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("raw_line"),
        )
    ).frame
    # This unpartitioned window only processes one row per file split.
    last_line = F.sum(F.count("*")).over(Window.orderBy("file", "split"))
    offsets = store(
        lines.groupBy("file", "split").agg((last_line - F.max("serial")).alias("shift"))
    )
    joined = lines.join(offsets.for_join(), ["file", "split"])
    return joined.selectExpr("serial + shift AS line_no", "raw_line")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "ok").drop("raw_line", "status")


def quarantine_lines(
    parsed: DataFrame, output: str, keep_blank: bool = False
) -> DataFrame:
    """Write rejected lines, with their raw text and reason, to ``<output>/rejected_lines``."""
    ignored_statuses = ["ok"] if keep_blank else ["ok", "blank"]
    rejected = parsed.where(~F.col("status").isin(ignored_statuses))
    return write_table(
        rejected.select("line_no", "status", "raw_line"), output, "rejected_lines"
    )


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse tab-separated ``src``, ``dst`` and an optional time into (src, dst, link_time)."""
    raw_time = F.nullif(F.get("fields", 2), F.lit(NULL_TIME_MARKER))
    edge = F.struct(
        _id_field(0).alias("src"),
        _id_field(1).alias("dst"),
        parse_number(raw_time).alias("link_time"),
    )
    status = (
        F.when(F.get("fields", 0) == "", "blank")
        .when(~F.size("fields").isin(2, 3), "field_count")
        .when(F.col("edge.src").isNull() | F.col("edge.dst").isNull(), "bad_node")
        .when(raw_time.isNull() | is_finite(F.col("edge.link_time")), "ok")
        .otherwise("bad_time")
    )
    parsed = _with_fields(lines).withColumn("edge", evaluate_once(edge))
    typed_cols = {name: F.col(f"edge.{name}") for name in ("src", "dst", "link_time")}
    return _with_status(parsed, lines.columns, status, typed_cols)


def validate_edge_lines(lines: DataFrame, output: str) -> Stored:
    """Parse numbered edge lines once and quarantine the invalid ones, including blank lines."""
    rejected_text = F.when(F.col("status") != "ok", F.col("raw_line"))
    parsed = store(parse_edge_lines(lines).withColumn("raw_line", rejected_text))
    quarantine_lines(parsed.frame, output, keep_blank=True)
    return parsed


def parse_edge_endpoints(lines: DataFrame) -> DataFrame:
    """Return (src, dst) for lines whose first two fields are valid IDs, ignoring other fields."""
    endpoints = F.struct(_id_field(0).alias("src"), _id_field(1).alias("dst"))
    return (
        _with_fields(lines)
        .select(evaluate_once(endpoints).alias("ends"))
        .select("ends.*")
        .dropna()
    )


def parse_walk_lines(lines: DataFrame) -> DataFrame:
    """Parse whitespace-separated node IDs into a ``path`` column."""
    text = strip_space(F.col("raw_line"))
    status = (
        F.when(F.forall("ids", lambda node_id: node_id.isNotNull()), "ok")
        .when(text == "", "blank")
        .otherwise("bad_node")
    )
    parsed = lines.withColumn("ids", evaluate_once(parse_ids(text)))
    return _with_status(parsed, lines.columns, status, {"path": F.col("ids")})


def parse_vector_lines(lines: DataFrame, dimensions: int) -> DataFrame:
    """Parse an ID followed by a tab and comma-separated floats into (node_id, embedding)."""
    vector = F.struct(
        _id_field(0).alias("id"), parse_floats(F.get("fields", 1)).alias("numbers")
    )
    status = (
        F.when(F.get("fields", 0) == "", "blank")
        .when(F.size("fields") != 2, "field_count")
        .when(F.col("vector.id").isNull(), "bad_node")
        .when(is_valid_vector(F.col("vector.numbers"), dimensions), "ok")
        .otherwise("bad_vector")
    )
    parsed = _with_fields(lines).withColumn("vector", evaluate_once(vector))
    typed_cols = {"node_id": F.col("vector.id"), "embedding": F.col("vector.numbers")}
    return _with_status(parsed, lines.columns, status, typed_cols)


def write_walk_lines(walks: DataFrame, output: str, compress: bool = False) -> None:
    """Write each non-empty ``path`` as a line of tab-separated IDs to ``<output>/walks``."""
    lines = walks.where(F.size("path") > 0).select(join_values(F.col("path"), "\t"))
    _writer(lines, compress).text(
        prepare_output_folder(walks.sparkSession, output, "walks")
    )


def write_vector_lines(
    vectors: DataFrame, output: str, by: str | None = None, compress: bool = False
) -> None:
    """Write (node_id, embedding) to ``<output>/vectors``, optionally partitioned on ``by``.

    Overwrites the whole directory or, when partitioned, only the partitions written.
    """
    line = F.concat_ws("\t", "node_id", join_values(F.col("embedding"), ","))
    if by:
        with replacing_partitions(vectors.sparkSession, output, "vectors") as path:
            _writer(vectors.select(line, by), compress).partitionBy(by).text(path)
    else:
        path = prepare_output_folder(vectors.sparkSession, output, "vectors")
        _writer(vectors.select(line), compress).text(path)


def read_vector_lines(
    spark: SparkSession, output: str, dimensions: int, by: str | None = None
) -> DataFrame:
    """Read and parse the output of ``write_vector_lines``."""
    path = f"{output}/vectors"
    schema = f"raw_line string, {by} bigint" if by else "raw_line string"
    if by and not any(name.startswith(f"{by}=") for name in list_names(spark, path)):
        return parse_vector_lines(empty_table(spark, schema), dimensions)
    return parse_vector_lines(spark.read.schema(schema).text(path), dimensions)


def _writer(lines: DataFrame, compress: bool) -> DataFrameWriter:
    return lines.write.options(**_GZIP) if compress else lines.write


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", F.split(strip_space(F.col("raw_line")), "\t"))


def _id_field(index: int) -> Column:
    return parse_id(F.get("fields", index))


def _with_status(
    parsed: DataFrame,
    input_cols: list[str],
    status: Column,
    typed_cols: dict[str, Column],
) -> DataFrame:
    is_valid = F.col("status") == "ok"
    values = [F.when(is_valid, value).alias(name) for name, value in typed_cols.items()]
    return parsed.withColumn("status", evaluate_once(status)).select(
        *input_cols, "status", *values
    )
