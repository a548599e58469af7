"""Jobs that run each corpus operator with default settings on a data directory's full tables."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meander.llm.chat import to_reply_chains, format_reply_trees
from meander.llm.decontamination import find_benchmark_items
from meander.llm.jaccard import cluster_near_duplicates
from meander.llm.language_model import fit_language_model, score_documents
from meander.llm.license_templates import NOTICES, PHRASES
from meander.llm.licenses import scan_licenses
from meander.llm.mixing import Mix, SizedCorpus, mix_sources
from meander.llm.personal_data import STRICT_RULES, find_personal_data, fit_span_model
from meander.llm.quality import evaluate_quality
from meander.llm.secrets import KNOWN_FORMATS, find_secrets
from meander.llm.spans import span_report_columns
from meander.llm.tables import read_table
from meander.llm.toxicity import fit_toxicity_chain, score_toxicity, split_by_seed_words


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 6/7 of the corpus.

    ``held_out`` marks the remaining 1/7, whose scores measure performance on unseen text.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = fit_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def personal_data_report(docs: DataFrame, annotated: DataFrame) -> DataFrame:
    """Report the PII spans in each document, using a model fitted on the annotated texts."""
    detections = find_personal_data(docs, fit_span_model(annotated))
    return detections.select(
        "doc_id", *span_report_columns(F.col("personal_data"), STRICT_RULES)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each document, using per-language cutoffs validated on the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = evaluate_quality(docs, labels).documents
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "severity", "cutoff"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document mentions or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only short phrase matches.
    ``labels`` also includes notice matches, and ``score`` is the score of the closest match.
    """

    def format_labels(matches_col: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches_col["label"])), ",")

    matches = F.col("licenses.matches")
    phrase_matches = F.filter(matches, lambda match: match["template"] < len(PHRASES))
    return scan_licenses(
        read_table(spark, data_dir, "documents"), PHRASES + NOTICES
    ).select(
        "doc_id",
        "licenses.n_words",
        F.size(phrase_matches).cast("bigint").alias("n_base"),
        F.array_min(phrase_matches["first_word"]).alias("first_word"),
        F.array_max(phrase_matches["first_word"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, detected by format or entropy."""
    detections = find_secrets(read_table(spark, data_dir, "documents"))
    return detections.select(
        "doc_id", *span_report_columns(F.col("secrets"), KNOWN_FORMATS)
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains or quotes.

    ``min_edits`` is the edit distance to the closest full-item match, or null if there is none.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matches = find_benchmark_items(docs, benchmark).groupBy("doc_id")
    matches = matches.agg(
        F.collect_list("item_id").alias("items"), F.min("edits").alias("min_edits")
    )
    return docs.join(matches, "doc_id", "left").selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "bigint(coalesce(array_size(items), 0)) AS n_items",
        "sort_array(coalesce(items, array())) AS item_ids",
        "min_edits",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its link count."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag with its overall and per-category probabilities."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    chain = fit_toxicity_chain(docs, labels, split_by_seed_words())
    *category_scores, overall_score = (
        F.col("toxicity")[name].alias(f"p_{name}") for name in chain.links
    )
    return score_toxicity(docs, chain).select(
        "doc_id",
        (overall_score >= 0.5).alias("toxic"),
        overall_score.alias("score"),
        *category_scores,
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text, with a loss mask over the assistant turns."""
    return format_reply_trees(
        to_reply_chains(read_table(spark, data_dir, "conversations"))
    )


def build_cyclic_weight_mix(docs: DataFrame) -> Mix:
    """Build a corpus-sized mix, cycling weights 1, 2, 3 over the sources in name order."""
    corpus = SizedCorpus.of(docs)
    return mix_sources(corpus, dict(zip(corpus.sources, cycle([1, 2, 3]))))


def mixed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document by ``build_cyclic_weight_mix``, with the source target."""
    usage = build_cyclic_weight_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")
