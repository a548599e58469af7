"""Pipeline that turns raw documents into mixed blocks of training text.

Every stage takes (spark, docs, sf_dir). All stages except the last preserve the input columns;
see the operators' docstrings for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.llm.decontamination import drop_contaminated
from meander.llm.jaccard import drop_near_duplicates
from meander.llm.jobs import build_cyclic_weight_mix
from meander.llm.secrets import redact_secrets
from meander.llm.tables import read_table
from meander.llm.toxicity import drop_toxic, fit_toxicity_chain, split_by_seed_words
from meander.sources.scratch import scratch_scope, store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the labelled documents."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_toxic(docs, fit_toxicity_chain(docs, labels, split_by_seed_words()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact, edited or partial copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the blocks of the weighted mix as (shard, slot, source, n_words, doc_ids, text)."""
    return build_cyclic_weight_mix(docs).blocks()


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("secrets", remove_secrets),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        with scratch_scope(spark):
            stage_output = store(stage(spark, docs, sf_dir)).outliving_scope()
        if previous_output:
            previous_output.release()
        docs = stage_output.frame
        previous_output = stage_output
    return docs
