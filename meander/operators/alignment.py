"""Orthogonal Procrustes alignment of separately trained embeddings.

Rows belong to numbered *spaces*. Each space gets the rotation or reflection that best maps its
``source`` vectors onto their ``target``. Only aggregated d x d matrices are sent to a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meander.functions.matrices import to_list_array, to_matrix
from meander.operators.skew import attach
from meander.session import get_max_rows_per_key, pickle_modules_by_value
from meander.sources.scratch import Stored, store

pickle_modules_by_value(__name__)

_MATRIX_SCHEMA = "space bigint, matrix array<double>"


def sum_outer_products(anchors: DataFrame) -> DataFrame:
    """Sum outer products of ``source`` and ``target`` into row-major (space, cell, value) rows."""
    products = anchors.select("space", "source", "target").mapInArrow(
        _cross_products, _MATRIX_SCHEMA
    )
    return (
        products.select("space", F.posexplode("matrix").alias("cell", "value"))
        .groupBy("space", "cell")
        .agg(F.sum("value").alias("value"))
    )


def fit_rotations(anchors: DataFrame) -> Stored:
    """Fit one rotation per space from (space, source, target) rows and return (space, matrix)."""
    cells = sum_outer_products(anchors)
    return store(
        cells.groupBy("space").applyInArrow(_nearest_orthogonal, _MATRIX_SCHEMA)
    )


def apply_rotations(rows: DataFrame, rotations: Stored) -> DataFrame:
    """Rotate the ``source`` vector of each (space, node_id, source, ...) row.

    Spaces without a matrix are unchanged. Each space is partitioned into blocks, so its matrix is
    shuffled once per block rather than once per row.
    """
    block_size = get_max_rows_per_key(rows.sparkSession)
    block_counts = store(
        rows.groupBy("space").agg(F.ceil(F.count("*") / block_size).alias("blocks"))
    )
    bucketed = attach(rows, block_counts, ["space"]).select(
        *rows.columns, F.pmod(F.xxhash64("node_id"), "blocks").alias("block")
    )
    replicated = rotations.frame.join(block_counts.frame, "space").select(
        "space",
        "matrix",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    cogrouped = bucketed.groupBy("space", "block").cogroup(
        replicated.groupBy("space", "block")
    )
    return cogrouped.applyInArrow(_rotate_block, rows.schema)


def align_spaces(
    vectors: DataFrame, requested_keys: DataFrame, onto: int | None
) -> DataFrame:
    """Align the vectors matching ``requested_keys`` (space, node_id) to the space ``onto``.

    ``vectors`` holds materialised (space, node_id, source) rows.

    Returns (node_id, space, anchors, embedding). ``anchors`` counts the nodes that the row's space
    shares with the space ``onto``; fewer anchors give a less reliable alignment.
    """
    targets = vectors.where(F.col("space") == F.lit(onto)).selectExpr(
        "node_id", "source AS target"
    )
    anchors = vectors.join(targets, "node_id")
    selected = store(vectors.join(requested_keys, ["space", "node_id"], "semi")).frame
    anchor_counts = anchors.groupBy("space").agg(F.count("*").alias("anchors"))
    rotated = apply_rotations(selected, fit_rotations(anchors))
    return attach(rotated, anchor_counts, ["space"], "left").selectExpr(
        "node_id",
        "space",
        "coalesce(anchors, 0) anchors",
        "cast(source AS array<float>) embedding",
    )


def _matrix_row(space: int, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"space": [space], "matrix": to_list_array(matrix.reshape(1, -1))}
    )


def _cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spaces = batch["space"].to_numpy()
        for space in np.unique(spaces):
            rows = batch.filter(spaces == space)
            yield _matrix_row(
                space, to_matrix(rows["source"]).T @ to_matrix(rows["target"])
            )


def _nearest_orthogonal(cells: pa.Table) -> pa.Table:
    values = cells.sort_by("cell")["value"].to_numpy()
    u, _, vt = np.linalg.svd(values.reshape(int(np.sqrt(len(values))), -1))
    return pa.Table.from_batches([_matrix_row(cells["space"][0].as_py(), u @ vt)])


def _rotate_block(rows: pa.Table, rotation: pa.Table) -> pa.Table:
    rows = rows.drop_columns("block")
    if not len(rows) or not len(rotation):
        return rows
    source = to_matrix(rows["source"])
    rotated = source @ to_matrix(rotation["matrix"]).reshape(source.shape[1], -1)
    return rows.set_column(
        rows.schema.get_field_index("source"), "source", to_list_array(rotated)
    )
