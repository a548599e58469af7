"""Distributed PCA of a table of vectors. Only aggregates of up to d x d values reach the driver."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meander.functions.matrices import to_list_array, to_matrix
from meander.functions.vectors import mean_vector
from meander.operators.alignment import sum_outer_products
from meander.sources.scratch import Stored
from meander.sources.tables import empty_table

_COLUMNS = ("x", "y", "residual")
# Coordinates below this magnitude are numerical noise and are set to zero.
_NOISE_TOLERANCE = 1e-6


def project_onto_principal_plane(unit_vectors: Stored, dimensions: int) -> DataFrame:
    """Project each mean-centred ``unit`` vector onto the first two principal components.

    Returns (node_id, x, y, residual), where ``residual`` is the distance from the principal plane.
    Each component's sign is chosen so that its largest-magnitude entry is positive.
    """
    if not unit_vectors.rows:
        schema = "node_id bigint, x double, y double, residual double"
        return empty_table(unit_vectors.frame.sparkSession, schema)
    mean = unit_vectors.frame.agg(mean_vector("unit", dimensions)).first()[0]
    centered_vector = F.zip_with(
        "unit", F.lit(mean), lambda value, mean_value: value - mean_value
    )
    centered = unit_vectors.frame.select(
        "node_id", F.expr("0L AS space"), centered_vector.alias("source")
    )

    scatter = sum_outer_products(
        centered.withColumn("target", F.col("source"))
    ).toArrow()
    scatter = (
        scatter.sort_by("cell")["value"].to_numpy().reshape(dimensions, dimensions)
    )
    components = np.linalg.eigh(scatter).eigenvectors[:, [-1, -2]]
    components *= np.sign(
        components[np.abs(components).round(12).argmax(axis=0), [0, 1]]
    )

    @F.arrow_udf("array<double>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        coords = matrix @ components
        values = np.column_stack(
            [coords, np.linalg.norm(matrix - coords @ components.T, axis=1)]
        )
        return to_list_array(np.where(np.abs(values) < _NOISE_TOLERANCE, 0.0, values))

    projected = centered.select("node_id", project_vectors("source").alias("place"))
    return projected.select(
        "node_id", *(F.col("place")[i].alias(name) for i, name in enumerate(_COLUMNS))
    )
