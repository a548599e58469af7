"""Quality filtering rules with cutoffs calibrated to bound the false rejection rate.

Each rule computes a per-mille ratio for a text. A document's *severity* is its maximum z-score
across all rules, relative to the good documents in its stratum. Severity cutoffs are then certified
on labelled holdout sets, following Learn then Test (Angelopoulos et al., 2021).
"""

import string
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meander.functions.randomness import uniform
from meander.llm.binomial import binomial_critical_value
from meander.llm.words import map_texts
from meander.operators.skew import attach
from meander.session import pickle_modules_by_value
from meander.sources.scratch import Stored, store

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_punctuation",
)

# Each rule is a (numerator, denominator) pair of counts. A higher ratio means lower quality.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}

_SYMBOLS = b"#*$%&|<>"
# Exclude UTF-8 continuation bytes so that each code point is counted once.
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))

# Floor for low-variance rules: a ratio must differ by at least 2% to count as one deviation.
_MIN_STDDEV = 20.0
# Maximum severity score, in quarters of a standard deviation. Every score is a candidate cutoff.
_MAX_SEVERITY = 400


@dataclass(frozen=True)
class RiskControl:
    """Bounds each stratum's false rejection rate at ``max_false_rejection``, with ``confidence``.

    The rate is measured over good documents that pass the fixed rules, ``min_words`` and
    ``max_repeat_percent``. ``scale_share`` is the fraction of labelled texts used to estimate each
    rule's mean and standard deviation; the rest form the holdout set.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    scale_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


@dataclass(frozen=True)
class QualityVerdicts:
    """Per-document filter results and per-stratum cutoffs.

    ``documents``: doc_id, stratum, the ``COUNT_COLUMNS``, base_failed, severity, cutoff and kept.
    ``cutoffs``: stratum, cutoff, holdout_good, allowed_rejections and false_rejections.
    """

    documents: DataFrame
    cutoffs: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: RiskControl = RiskControl(),
) -> QualityVerdicts:
    """Flag each row as kept or rejected, calibrating on all ``labels`` (doc_id, quality 0 or 1).

    Null text has no words, so it fails the fixed rules. A null stratum forms its own group. Null
    labels are ignored, and conflicting labels for an id resolve to good. Duplicate rows each get a
    result, but texts are deduplicated for calibration. If a stratum has too few labels to certify
    any cutoff, only the fixed rules apply. Other columns are ignored.
    """
    counts = map_texts(
        _compute_batch_stats, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )
    counts_df = docs.select(
        "doc_id",
        F.col(stratum_col).cast("string").alias("stratum"),
        F.xxhash64("text").alias("text_hash"),
        counts.alias("counts"),
    ).select("doc_id", "stratum", "text_hash", "counts.*")
    is_repetitive = 100 * F.col("n_repeat_words") > risk.max_repeat_percent * F.col(
        "n_words"
    )
    derived_cols = {
        "base_failed": (F.col("n_words") < risk.min_words) | is_repetitive,
        "key": F.to_json(F.array("stratum")),
    }
    metrics_df = store(counts_df.withColumns(derived_cols)).frame

    labelled_df = _get_labelled_texts(metrics_df, labels)
    is_train = uniform("text_hash") < risk.scale_share
    rule_stats = store(
        _compute_rule_stats(labelled_df.where(is_train & F.col("is_good")))
    )
    holdout_df = attach(labelled_df.where(~is_train), rule_stats, ["key"]).withColumn(
        "grade", _severity_score()
    )
    cutoffs = store(_select_certified_cutoffs(holdout_df, rule_stats, risk))

    within_cutoff = F.coalesce(_severity_score() <= F.col("cutoff"), F.lit(True))
    documents = attach(
        metrics_df, rule_stats.frame.join(cutoffs.frame, "key", "left"), ["key"], "left"
    )
    return QualityVerdicts(
        documents.select(
            "doc_id",
            "stratum",
            *COUNT_COLUMNS,
            "base_failed",
            (_severity_score() / 4).alias("severity"),
            (F.col("cutoff") / 4).alias("cutoff"),
            (~F.col("base_failed") & within_cutoff).alias("kept"),
        ),
        cutoffs.frame.select(
            F.from_json("key", "array<string>")[0].alias("stratum"),
            (F.col("cutoff") / 4).alias("cutoff"),
            "holdout_good",
            "allowed_rejections",
            "false_rejections",
        ),
    )


def _compute_batch_stats(texts: pa.Array) -> pa.Array:
    rows = [
        _compute_text_stats(text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.array(rows, pa.struct([(name, pa.int64()) for name in COUNT_COLUMNS]))


def _compute_text_stats(text: bytes) -> dict[str, int]:
    def count_bytes(chars: bytes) -> int:
        return len(text) - len(text.translate(None, chars))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": len(text) - count_bytes(_NON_WORD_BYTES),
        "n_symbols": count_bytes(_SYMBOLS),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_punctuation": count_bytes(string.punctuation.encode()),
    }


def _rule_ratio(name: str) -> Column:
    numerator, denominator = RULES[name]
    return F.expr(f"1000 * {numerator} div greatest({denominator}, 1)")


def _get_labelled_texts(metrics_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled texts deduplicated per stratum, as the bounds assume independent examples."""
    labels_by_doc = labels.where(F.col("quality").isNotNull()).groupBy("doc_id")
    doc_labels_df = labels_by_doc.agg(
        F.max(F.col("quality").cast("boolean")).alias("is_good")
    )
    examples_df = metrics_df.where(~F.col("base_failed")).join(doc_labels_df, "doc_id")
    agg_exprs = (F.max(name).alias(name) for name in (*COUNT_COLUMNS, "is_good"))
    return store(examples_df.groupBy("key", "text_hash").agg(*agg_exprs)).frame


def _compute_rule_stats(good_df: DataFrame) -> DataFrame:
    """Compute each rule's mean and stddev per stratum, rounded to mask summation-order noise."""
    means = (
        F.round(F.avg(_rule_ratio(name)), 2).alias(f"mean_{name}") for name in RULES
    )
    min_stddev = F.lit(_MIN_STDDEV)
    stddevs = (
        F.greatest(F.round(F.stddev_pop(_rule_ratio(name)), 2), min_stddev).alias(
            f"sd_{name}"
        )
        for name in RULES
    )
    return good_df.groupBy("key").agg(*means, *stddevs)


def _severity_score() -> Column:
    """Return severity in quarter standard deviations, or null if the stratum has no rule stats."""
    max_z_score = F.greatest(
        *((_rule_ratio(n) - F.col(f"mean_{n}")) / F.col(f"sd_{n}") for n in RULES)
    )
    score = F.least(F.greatest(F.ceil(4 * max_z_score), F.lit(0)), F.lit(_MAX_SEVERITY))
    return F.when(max_z_score.isNotNull(), score)


def _select_certified_cutoffs(
    holdout_df: DataFrame, strata: Stored, risk: RiskControl
) -> DataFrame:
    """Select each stratum's certified cutoff with the fewest holdout errors, the highest on a tie.

    A cutoff is certified if an exact binomial test rejects the hypothesis that its false rejection
    rate is too high. Rejections are monotonic in the cutoff, so testing from highest to lowest is a
    fixed-sequence test that spends the error budget once. The budget is split across strata with a
    Bonferroni correction. The guarantee holds for all certified cutoffs simultaneously, so the same
    holdout set can be used to choose among them.
    """
    alpha = (1 - risk.confidence) / max(strata.rows, 1)
    max_rate = risk.max_false_rejection

    @F.arrow_udf("bigint")
    def get_allowed_rejections(sizes: pa.Array) -> pa.Array:
        return pa.array(
            [binomial_critical_value(n, max_rate, alpha) for n in sizes.to_pylist()]
        )

    def count_texts(label: str, condition: str) -> Column:
        return F.expr(
            f"aggregate(grades, 0L, (n, g) -> n + if(g.grade {condition}, g.{label}, 0))"
        )

    n_good = F.count_if("is_good").alias("good")
    n_bad = F.count_if(~F.col("is_good")).alias("bad")
    histograms_df = (
        holdout_df.groupBy("key", "grade")
        .agg(n_good, n_bad)
        .groupBy("key")
        .agg(
            F.collect_list(F.struct("grade", "good", "bad")).alias("grades"),
            F.sum("good").alias("holdout_good"),
        )
        .withColumn("allowed_rejections", get_allowed_rejections("holdout_good"))
    )
    candidates_df = histograms_df.withColumn(
        "cutoff", F.explode(F.sequence(F.lit(0), F.lit(_MAX_SEVERITY)))
    )
    certified_df = candidates_df.withColumn(
        "false_rejections", count_texts("good", "> cutoff")
    ).where("false_rejections <= allowed_rejections")
    errors = F.col("false_rejections") + count_texts("bad", "<= cutoff")
    candidate = F.struct(
        "cutoff", "holdout_good", "allowed_rejections", "false_rejections"
    )
    best = F.min_by(candidate, F.struct(errors, -F.col("cutoff"))).alias("best")
    return certified_df.groupBy("key").agg(best).select("key", "best.*")


pickle_modules_by_value(__name__)
