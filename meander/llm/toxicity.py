"""Toxicity scoring with a linear classifier chain (Read et al., 2009).

Each classifier predicts one category from a text's terms and the probabilities of the preceding
categories. Training uses out-of-fold probabilities, so later classifiers learn how reliable earlier
ones are on unseen text. A text's terms are its distinct words, their stems, and the stems that
occur in several forms, which helps to learn inflected languages from few examples. Term features
are binary, so a long text can't dilute an insult.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meander.functions.randomness import seeded_hash, uniform
from meander.llm.logistic import (
    SparseBinaryFeatures,
    dense_feature,
    fit_logistic,
    sigmoid,
)
from meander.llm.samples import bottom_k_sample
from meander.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    make_list_array,
    map_texts,
    lookup_word_indices,
    make_struct_array,
    text_or_empty,
)
from meander.session import pickle_modules_by_value
from meander.sources.scratch import scratch_scope, store

# Seed words used to split a binary toxicity label into categories.
CATEGORY_WORDS = {
    "insult": (
        "idiot",
        "moron",
        "stupid",
        "loser",
        "clown",
        "fool",
        "dumb",
        "imbecile",
        "jerk",
    ),
    "contempt": (
        "trash",
        "scum",
        "worthless",
        "disgusting",
        "pathetic",
        "vermin",
        "filth",
    ),
    "threat": ("kill", "murder", "stab", "shoot", "strangle", "hurt"),
}

_STEM_LENGTHS = (4, 5, 6, 7)
_STEM_FORMS = (1, 2, 3)
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class ChainParams:
    """Training parameters for the classifier chain.

    Training uses a hash-based sample of at most ``max_examples`` labelled documents. The sample is
    split evenly across languages, and a small language's unused quota goes to the others.

    A term's evidence is the log-likelihood ratio, on a model's own training rows, that it
    multiplies the category's odds by more than ``min_odds_ratio`` within a language. Words that
    only identify a language have no evidence. Every term with positive evidence is fitted, however
    rare. Its ridge penalty falls to ``l2`` as its evidence approaches ``full_evidence``, or the
    language's maximum evidence if there are too few examples to reach that.

    Each example is repeated once per value in ``term_shares``, keeping only that fraction of its
    terms (feature dropout), so that terms which usually co-occur are also predictive alone.
    """

    max_examples: int = 40_000
    min_odds_ratio: float = 2.0
    full_evidence: float = 8.0
    term_shares: tuple[float, ...] = (1.0, 0.5, 0.25)
    folds: int = 3
    l2: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class CategoryClassifier:
    """A linear model whose weights cover all terms, followed by the preceding categories."""

    bias: float
    weights: np.ndarray

    def probabilities(
        self, occurrences: "_Occurrences", previous_probs: Sequence[np.ndarray]
    ) -> np.ndarray:
        margins = self.bias + np.bincount(
            occurrences.texts, self.weights[occurrences.terms], occurrences.n_texts
        )
        chain_weights = self.weights[len(self.weights) - len(previous_probs) :]
        return sigmoid(sum(map(np.multiply, chain_weights, previous_probs), margins))


@dataclass(frozen=True)
class ToxicityChain:
    terms: pa.Array
    links: dict[str, CategoryClassifier]

    def probabilities(self) -> Column:
        """Return a struct of per-category probabilities for the ``text`` column."""
        terms, classifiers = self.terms, self.links

        def predict(texts: pa.Array) -> pa.Array:
            occurrences = _Occurrences.of(texts, terms)
            probs: dict[str, np.ndarray] = {}
            for category, classifier in classifiers.items():
                probs[category] = classifier.probabilities(
                    occurrences, list(probs.values())
                )
            return make_struct_array(**probs)

        return map_texts(
            predict, ", ".join(f"`{category}` double" for category in classifiers)
        )


@dataclass(frozen=True)
class _Occurrences:
    """Distinct (text index, term index) pairs for in-vocabulary terms, sorted by text."""

    texts: np.ndarray
    terms: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> "_Occurrences":
        terms, text_ids = _extract_terms(texts)
        return cls.distinct(
            text_ids, lookup_word_indices(vocabulary, terms), len(texts)
        )

    @classmethod
    def distinct(
        cls, text_ids: np.ndarray, term_ids: np.ndarray, n_texts: int
    ) -> "_Occurrences":
        pairs = np.sort(text_ids[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
        return cls(*np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32), n_texts)

    def per_text(self, values: pa.Array | np.ndarray) -> pa.Array:
        return make_list_array(
            values, np.searchsorted(self.texts, np.arange(self.n_texts + 1))
        )

    def thinned(self, keep_probs: Sequence[float], seed: int) -> list[np.ndarray]:
        """Return one random mask over the pairs for each keep probability."""
        rng = np.random.default_rng(seed)
        return [
            rng.random(len(self.terms), np.float32) < keep_prob
            for keep_prob in keep_probs
        ]

    def flags(
        self, keep_masks: Sequence[np.ndarray], scales: np.ndarray
    ) -> SparseBinaryFeatures:
        """Build binary features for terms with a positive scale, repeating all texts per mask."""
        columns = np.cumsum(scales > 0, dtype=np.int32) - 1
        blocks = []
        for start in range(0, len(self.terms), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            text_ids = self.texts[batch].astype(np.int32)
            term_ids = self.terms[batch]
            for mask_index, keep_mask in enumerate(keep_masks):
                is_active = keep_mask[batch] & (scales[term_ids] > 0)
                blocks.append(
                    (
                        mask_index * self.n_texts + text_ids[is_active],
                        columns[term_ids[is_active]],
                    )
                )
        return SparseBinaryFeatures(blocks, scales[scales > 0])


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Add ``toxicity``, a struct of per-category probabilities.

    Every row, including duplicates, is scored on its full text; null text is treated as empty. An
    existing ``toxicity`` column is replaced and all other columns are preserved.
    """
    return docs.withColumn("toxicity", chain.probabilities())


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold`` in the last category, preserving all columns."""
    return docs.where(chain.probabilities()[list(chain.links)[-1]] < threshold)


def split_by_seed_words(label: str = "toxic") -> dict[str, Column]:
    """Derive categories from a binary label by matching seed words in toxic texts.

    The label itself is the last category, to cover toxic texts that match no seed word.
    """
    is_toxic = F.col(label).cast("boolean")
    categories = {
        name: is_toxic & F.col("text").rlike(rf"(?i)\b(?:{'|'.join(words)})s?\b")
        for name, words in CATEGORY_WORDS.items()
    }
    return {**categories, label: is_toxic}


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    params: ChainParams = ChainParams(),
) -> ToxicityChain:
    """Fit one classifier per category, in order.

    Each category is a condition on the label columns and ``text``. Examples with a null category
    are ignored. Rows are deduplicated by id, preferring a positive example. A classifier with no
    positive examples predicts below 0.5. Documents without a ``lang`` count as one language.
    """
    with scratch_scope(docs.sparkSession):
        examples = store(
            _build_examples(docs, labels, list(categories.values()), params)
        ).frame
        term_trust = _compute_term_trust(examples, len(categories), params)
        terms = term_trust["term"].combine_chunks()

        def encode_terms(texts: pa.Array) -> pa.Array:
            occurrences = _Occurrences.of(texts, terms)
            return occurrences.per_text(occurrences.terms.astype(np.int32))

        term_ids = map_texts(encode_terms, "array<int>").alias("terms")
        sample = (
            examples.select("doc_id", "fold", "answers", term_ids)
            .toArrow()
            .sort_by("doc_id")
        )

    term_lists = sample["terms"].combine_chunks()
    text_ids = np.repeat(
        np.arange(len(term_lists), dtype=np.int32),
        term_lists.value_lengths().to_numpy(),
    )
    occurrences = _Occurrences(
        text_ids, term_lists.flatten().to_numpy(), len(term_lists)
    )
    targets = pc.list_flatten(sample["answers"]).to_numpy().reshape(-1, len(categories))
    trust = pc.list_flatten(term_trust["trust"]).to_numpy()
    trust = trust.reshape(-1, len(categories), params.folds + 1)
    folds = sample["fold"].to_numpy()
    # Release the memory used to collect and sort, as training needs it.
    del sample, term_trust
    pa.default_memory_pool().release_unused()
    classifiers = _fit_classifiers(occurrences, targets, folds, trust, params)
    return ToxicityChain(terms, dict(zip(categories, classifiers, strict=True)))


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms and the index of each term's source text.

    A stem with n trailing dashes occurs in at least n distinct word forms in that text.
    """
    words = Words.of(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)
    encoded = words.strings().dictionary_encode()
    word_text_ids = np.repeat(np.arange(len(texts)), words.counts)
    occurrences = _Occurrences.distinct(
        word_text_ids, encoded.indices.to_numpy(), len(texts)
    )
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[occurrences.terms]
    terms = [encoded.dictionary.take(occurrences.terms)]
    text_ids = [occurrences.texts]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            encoded.dictionary, 0, stem_length
        ).dictionary_encode()
        pairs = occurrences.texts << 32 | stems.indices.to_numpy()[occurrences.terms]
        pairs, counts = np.unique(pairs[lengths > stem_length], return_counts=True)
        for min_forms in _STEM_FORMS:
            stem_text_ids, stem_ids = np.divmod(pairs[counts >= min_forms], 1 << 32)
            stem_terms = pc.binary_join_element_wise(
                stems.dictionary, "-" * min_forms, ""
            )
            terms.append(stem_terms.take(stem_ids))
            text_ids.append(stem_text_ids)
    return pa.concat_arrays(terms), np.concatenate(text_ids)


def _build_examples(
    docs: DataFrame, labels: DataFrame, categories: list[Column], params: ChainParams
) -> DataFrame:
    """Return (doc_id, lang, answers, text, fold). Duplicate texts share a fold to avoid leakage."""
    sampled_ids = store(_sample_doc_ids(docs, labels, params))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_ids.for_join(), "doc_id"
    )
    labels = labels.drop("text", "lang").join(
        sampled_ids.select("doc_id").for_join(), "doc_id"
    )
    targets = F.array(
        *(category.cast("boolean").cast("int") for category in categories)
    )
    labelled = texts.join(labels, "doc_id").select(
        "doc_id", "lang", targets.alias("answers"), "text"
    )
    fully_labelled = labelled.where(
        F.forall("answers", lambda target: target.isNotNull())
    )
    example = F.max(F.struct("answers", "text")).alias("example")
    deduplicated = fully_labelled.groupBy("doc_id", "lang").agg(example)
    fold = F.pmod(seeded_hash(params.seed, "example.text"), F.lit(params.folds))
    return deduplicated.select("doc_id", "lang", "example.*", fold.alias("fold"))


def _sample_doc_ids(
    docs: DataFrame, labels: DataFrame, params: ChainParams
) -> DataFrame:
    """Return (doc_id, lang) for a language-balanced sample of labelled documents.

    Sampling keys are scaled by the language's share, so each language has about as many low keys.
    """
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    labelled = docs.select("doc_id", lang.alias("lang")).join(labels, "doc_id", "semi")
    ids = store(labelled.groupBy("doc_id").agg(F.max("lang").alias("lang")))
    lang_shares = store(
        ids.frame.groupBy("lang").agg((F.count("*") / ids.rows).alias("share"))
    )
    sample_key = uniform(F.lit(params.seed), "doc_id") * F.col("share")
    sampled = bottom_k_sample(
        ids.frame.join(lang_shares.for_join(), "lang"), sample_key, params.max_examples
    )
    return sampled.select("doc_id", "lang")


def _compute_term_trust(
    examples: DataFrame, n_categories: int, params: ChainParams
) -> pa.Table:
    """Return terms with positive evidence and their ``trust``, by category and then held-out fold.

    Trust is a term's evidence as a fraction of full evidence, maximised over languages. Weights are
    shared across languages, so evidence only counts if the term's total number of positive examples
    also exceeds the number expected at its languages' threshold rates.
    """

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        terms, text_ids = _extract_terms(texts)
        encoded = terms.dictionary_encode()
        occurrences = _Occurrences.distinct(
            text_ids, encoded.indices.to_numpy(), len(texts)
        )
        return occurrences.per_text(encoded.dictionary.take(occurrences.terms))

    def evidence(category: int, held_out_fold: int) -> Column:
        total = F.col(f"texts_{held_out_fold}")
        positives = F.col(f"hits_{category}_{held_out_fold}")
        rate = F.col(f"rate_{category}_{held_out_fold}")
        outcomes = [(positives, rate), (total - positives, 1 - rate)]
        log_ratio = sum(
            F.when(n > 0, n * F.log(n / total / p)).otherwise(0.0) for n, p in outcomes
        )
        return F.when(positives > total * rate, log_ratio).otherwise(0.0)

    def threshold_rate(category: int, held_out_fold: int) -> Column:
        total = F.col(f"texts_{held_out_fold}")
        positives = F.col(f"hits_{category}_{held_out_fold}")
        rate = 1 / (
            1 + (total - positives + 0.5) / (positives + 0.5) / params.min_odds_ratio
        )
        return rate.alias(f"rate_{category}_{held_out_fold}")

    def excess_positives(category: int, held_out_fold: int) -> Column:
        expected = F.col(f"texts_{held_out_fold}") * F.col(
            f"rate_{category}_{held_out_fold}"
        )
        # Cast to decimal so that the sum doesn't depend on row order.
        return (F.col(f"hits_{category}_{held_out_fold}") - expected).cast(
            "decimal(18, 6)"
        )

    def elementwise_max(column: str) -> Column:
        return F.array(*(F.max(F.col(column)[i]) for i in range(len(models))))

    def trust(index: int) -> Column:
        score = F.col("evidence")[index]
        cap = F.least(F.col("best")[index], F.lit(params.full_evidence))
        return (
            F.when(score > 0, F.least(score / cap, F.lit(1.0)))
            .otherwise(0.0)
            .cast("float")
        )

    models = list(product(range(n_categories), range(params.folds + 1)))
    count_exprs = [
        f"count_if(fold != {fold}) AS texts_{fold}" for fold in range(params.folds + 1)
    ]
    count_exprs += [
        f"count_if(fold != {f} AND answers[{c}] = 1) AS hits_{c}_{f}" for c, f in models
    ]
    lang_counts = examples.groupBy("lang").agg(*map(F.expr, count_exprs))
    rates = store(lang_counts.select("lang", *starmap(threshold_rate, models)))

    term = F.explode(map_texts(extract_distinct_terms, "array<string>")).alias("term")
    term_rows = examples.select("lang", "fold", "answers", term)
    term_counts = term_rows.groupBy("lang", "term").agg(*map(F.expr, count_exprs))
    term_stats = store(term_counts).frame.join(rates.for_join(), "lang")
    raw_evidence = F.array(*starmap(evidence, models))
    candidates = store(term_stats.where(F.array_max(raw_evidence) > 0).select("term"))
    total_excess = F.array(
        *(F.sum(excess_positives(*m)).over(Window.partitionBy("term")) for m in models)
    )
    valid_evidence = F.zip_with(
        raw_evidence,
        total_excess,
        lambda score, excess: score * (excess > 0).cast("int"),
    )
    term_evidence = term_stats.join(candidates.for_join(), "term", "semi").select(
        "lang", "term", valid_evidence.alias("evidence")
    )
    selected_terms = store(term_evidence.where(F.array_max("evidence") > 0)).frame
    max_evidence = store(
        selected_terms.groupBy("lang").agg(elementwise_max("evidence").alias("best"))
    )
    trust_by_lang = selected_terms.join(max_evidence.for_join(), "lang").select(
        "term", F.array(*map(trust, range(len(models)))).alias("trust")
    )
    return (
        trust_by_lang.groupBy("term")
        .agg(elementwise_max("trust").alias("trust"))
        .toArrow()
        .sort_by("term")
    )


def _fit_classifiers(
    occurrences: _Occurrences,
    targets: np.ndarray,
    folds: np.ndarray,
    trust: np.ndarray,
    params: ChainParams,
) -> list[CategoryClassifier]:
    """Fit the chain's classifiers in order, scaling term features by their trust.

    ``trust[term, category, fold]`` is how much the model that holds out that fold relies on a term.
    Scaling a feature down increases its penalty. The scale drops steeply as trust decreases, or the
    hundreds of rare words in an example would together outweigh its few abusive ones.
    """
    keep_masks = occurrences.thinned(params.term_shares, params.seed)
    targets, folds = (
        np.concatenate([rows] * len(params.term_shares)) for rows in (targets, folds)
    )
    classifiers, out_of_fold = [], []

    def fit(category: int, held_out_fold: int) -> tuple[CategoryClassifier, np.ndarray]:
        """Return the fitted classifier and its predicted probability for each example."""
        scales = trust[:, category, held_out_fold].astype(float) ** 3
        term_features = occurrences.flags(keep_masks, scales)
        chain_features = [dense_feature(probs) for probs in out_of_fold]
        train_mask = (folds != held_out_fold).astype(float)
        bias, coefficients = fit_logistic(
            chain_features, targets[:, category], train_mask, params.l2, term_features
        )
        chain_weights, term_weights = np.split(coefficients, [len(chain_features)])
        weights = np.zeros(len(trust))
        weights[scales > 0] = term_features.scales * term_weights
        margins = bias + term_features.per_example(term_weights, len(folds))
        probs = sigmoid(sum(map(np.multiply, chain_weights, out_of_fold), margins))
        return CategoryClassifier(bias, np.concatenate([weights, chain_weights])), probs

    for category in range(targets.shape[1]):
        classifiers.append(fit(category, held_out_fold=params.folds)[0])
        if category + 1 < targets.shape[1]:
            fold_probs = [fit(category, fold)[1] for fold in range(params.folds)]
            out_of_fold.append(np.choose(folds, fold_probs))
    return classifiers


pickle_modules_by_value(__name__)
