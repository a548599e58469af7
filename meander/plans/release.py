"""Select which saved model to release for serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.operators.reconstruction import reconstruction_scores
from meander.operators.vectors import usable_vectors
from meander.plans.inputs import DIMENSIONS, read_logged_edges
from meander.sources.batch_table import BatchTable
from meander.sources.scratch import new_scratch_path, scratch_scope, store
from meander.sources.tables import SCHEMAS, read_table


def get_release_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the serving table; ``at()`` reads the latest release (node_id, batch_no, embedding)."""
    return BatchTable(spark, f"{output}/releases", SCHEMAS["node_vectors"])


def release_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None, min_auc: float = 0.75
) -> DataFrame:
    """Score each saved model on the logged graph and release the latest with AUC >= ``min_auc``.

    Returns (batch_no, nodes, links, roc_auc, released). ``roc_auc`` is the probability that linked
    nodes have a higher cosine similarity than unlinked ones. If no model meets the threshold, the
    current release is unchanged.
    """
    vectors = read_table(spark, data_dir, "node_vectors")
    valid_vectors = usable_vectors(vectors, DIMENSIONS)
    with scratch_scope(spark):
        scores = reconstruction_scores(
            valid_vectors, read_logged_edges(spark, data_dir)
        )
        models = vectors.select("batch_no").distinct().join(scores, "batch_no", "left")
        latest_passing_batch = F.max(
            F.when(F.col("roc_auc") >= min_auc, F.col("batch_no"))
        )
        report = store(
            models.fillna(0, ["nodes", "links"]), newest=latest_passing_batch
        ).outliving_scope()

    is_released = F.col("batch_no").eqNullSafe(report.metrics["newest"])
    if report.metrics["newest"] is not None:
        table = get_release_table(spark, output or new_scratch_path(spark, "serving"))
        table.write(table.latest() + 1, valid_vectors.where(is_released))
    return report.frame.withColumn("released", is_released)
