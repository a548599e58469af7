"""Score whole documents with a recurrent language model trained on the corpus.

Texts are split on whitespace, ASCII-lowercased and terminated with an end-of-text token. The
network predicts symbols: one for end-of-text, one for each of the most frequent words, and one for
each bucket of the remaining words, which are bucketed by their last two bytes. Within a bucket, a
word's probability is proportional to its add-one smoothed count, with unseen words counted as zero.
The model is therefore a proper distribution over the full vocabulary, which stays in a table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meander.functions.randomness import seeded_hash
from meander.llm.recurrent import END, Network
from meander.llm.words import (
    Words,
    iter_text_chunks,
    make_list_array,
    sizes_to_offsets,
    map_texts,
    lookup_word_indices,
    make_struct_array,
    text_or_empty,
)
from meander.session import pickle_modules_by_value
from meander.sources.scratch import Stored, store

_SUFFIX_BUCKETS = 251
_MAX_SHORTLIST_SIZE = np.iinfo(np.int16).max - _SUFFIX_BUCKETS
_MAX_LEXICON_WORD_LENGTH = 64
_CHUNK_BYTES = 16 << 20
# Average weights as fixed-point integers so the result doesn't depend on summation order.
_FIXED_POINT_SCALE = 2.0**28


@dataclass(frozen=True)
class LanguageModelParams:
    """Language model hyperparameters.

    ``shortlist`` is the number of words with a dedicated symbol. It defaults to the fewest words
    that account for ``coverage`` of the training text, capped so that symbols fit in 16 bits.
    ``window`` is the number of steps for truncated backpropagation through time.

    Training runs for one epoch, split into ``stages``. Each stage trains one copy of the network
    per shard of about ``shard_tokens`` tokens, then averages the weights. Counts for the
    ``shipped_words`` most frequent words are sent to every task and the rest are looked up with a
    join; this setting doesn't affect scores.
    """

    hidden: int = 16
    shortlist: int | None = None
    window: int = 16
    learning_rate: float = 0.02
    stages: int = 4
    shard_tokens: int = 1_000_000
    shipped_words: int = 250_000
    seed: int = 0
    coverage: float = 0.6

    def __post_init__(self) -> None:
        if not (self.shortlist or 0) <= min(self.shipped_words, _MAX_SHORTLIST_SIZE):
            raise ValueError("shortlist may exceed neither shipped_words nor 32,516")


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent words and their counts, sorted by descending count."""

    words: pa.Array
    counts: np.ndarray
    shortlist: int

    def encode(self, words: Words, ranks: np.ndarray) -> np.ndarray:
        """Encode texts as END-terminated symbols, given each word's rank (-1 if not found)."""
        data = np.frombuffer(words.data, np.uint8)
        ends = words.offsets[1:]
        penultimate = np.where(np.diff(words.offsets) > 1, data[ends - 2], 0).astype(
            np.int32
        )
        bucket_ids = (
            self.shortlist + (256 * penultimate + data[ends - 1]) % _SUFFIX_BUCKETS
        )
        symbols = 1 + np.where(
            (ranks >= 0) & (ranks < self.shortlist), ranks, bucket_ids
        )
        return np.insert(symbols.astype(np.int16), words.bounds[1:], END)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    ``counts`` holds (word, count) for all training words, and ``masses`` holds the total smoothed
    count of each symbol.
    """

    network: Network
    lexicon: _Lexicon
    masses: np.ndarray
    counts: Stored
    texts: int

    @property
    def tokens(self) -> int:
        return (self.counts.metrics["words"] or 0) + self.texts

    @property
    def distinct_tokens(self) -> int:
        return self.counts.rows + bool(self.texts)


def fit_language_model(
    docs: DataFrame, params: LanguageModelParams = LanguageModelParams()
) -> LanguageModel:
    """Count words and train the network on the full text of every document.

    Null texts are treated as empty, and rows are not deduplicated. Shard assignment depends only on
    the data, so the model is independent of partitioning and core count. Empty input yields an
    untrained model.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        words=F.sum("count"),
    )
    n_texts = texts.count()

    max_shortlist = (
        _MAX_SHORTLIST_SIZE if params.shortlist is None else params.shortlist
    )
    top_words = _get_top_words(counts.frame, max(params.shipped_words, max_shortlist))
    shortlist = min(max_shortlist, len(top_words))
    if params.shortlist is None:
        target_count = params.coverage * (counts.metrics["words"] or 0)
        shortlist = min(
            shortlist,
            int(
                sizes_to_offsets(top_words["count"].to_numpy()).searchsorted(
                    target_count
                )
            ),
        )
    lexicon = _Lexicon(
        top_words["word"].combine_chunks(), top_words["count"].to_numpy(), shortlist
    )

    word_masses = lexicon.counts[:shortlist] + 1
    bucket_masses = 1 - np.bincount(
        top_words["ending"].to_numpy()[:shortlist], word_masses, _SUFFIX_BUCKETS
    )
    for bucket, mass in (
        counts.frame.groupBy(_suffix_bucket()).agg(F.sum(F.col("count") + 1)).collect()
    ):
        bucket_masses[bucket] += mass
    masses = np.concatenate([[n_texts + 1], word_masses, bucket_masses])

    network = Network.untrained(masses, params.hidden, params.seed)
    model = LanguageModel(network, lexicon, masses, counts, n_texts)
    return replace(model, network=_train(texts, model, params))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) for every row, including duplicates.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the same
    under an add-one smoothed unigram baseline. ``n_known`` counts the tokens seen in training. A
    null or empty text contains only the end-of-text token. Other columns are ignored.
    """
    network = model.network
    lexicon = model.lexicon
    log_masses = np.log10(model.masses)
    log_counts = np.append(np.log10(lexicon.counts + 1), 0.0)

    def score_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        strings = words.strings()
        ranks = lookup_word_indices(lexicon.words, strings)
        symbols = lexicon.encode(words, ranks)
        lengths = words.counts + 1
        starts = sizes_to_offsets(lengths)[:-1]
        is_rare = ranks < 0
        return make_struct_array(
            n_tokens=lengths,
            log_symbols=network.log_likelihoods(symbols, lengths) / math.log(10),
            log_masses=np.add.reduceat(log_masses[symbols], starts),
            log_counts=np.add.reduceat(
                log_counts[np.insert(ranks, words.bounds[1:], -1)], starts
            ),
            rare=make_list_array(
                strings.filter(is_rare), sizes_to_offsets(is_rare)[words.bounds]
            ),
        )

    fields = (
        "log_symbols double, log_masses double, log_counts double, rare array<string>"
    )
    stats_col = map_texts(score_batch, f"n_tokens bigint, {fields}", _CHUNK_BYTES)
    stats = docs.select("doc_id", stats_col.alias("reading")).select(
        "doc_id", "reading.*"
    )
    stored_stats = store(
        stats.withColumns({"n_rare": F.size("rare"), "row": _row_id()})
    ).frame

    # Frequent training words were already resolved from the lexicon; AQE handles remaining skew.
    rare_words = stored_stats.select("row", F.explode("rare").alias("word"))
    matched_words = rare_words.join(
        model.counts.frame.hint(model.counts.shuffle_hint), "word"
    )
    rare_stats = matched_words.groupBy("row").agg(
        F.count("*").alias("n_found"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_found"),
    )

    n_unknown = F.col("n_rare") - F.zeroifnull("n_found") + int(not model.texts)
    log_count_sum = (
        F.col("log_counts") + F.zeroifnull("log_found") + math.log10(model.texts + 1)
    )
    log_normalizer = math.log10(model.tokens + model.distinct_tokens + 1)
    return stored_stats.join(rare_stats.hint("merge"), "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - n_unknown).alias("n_known"),
        (log_count_sum - F.col("n_tokens") * log_normalizer).alias("base_score"),
        (log_count_sum - F.col("log_masses") + F.col("log_symbols")).alias("score"),
    )


def _row_id() -> Column:
    """Return a unique ID that distinguishes duplicate rows.

    The ID is stable because it is only ever read from a materialized table.
    """
    return F.monotonically_increasing_id()


def _get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return (word, count, ending) for the ``limit`` most frequent words within the length cap.

    The count cutoff is computed first, from a histogram of the counts. Otherwise every partition
    would send ``limit`` words to the task that merges them.
    """
    eligible_words = counts.where(F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
    histogram = eligible_words.groupBy("count").agg(F.count("*").alias("words"))
    # There are at most sqrt(2 * tokens) distinct counts.
    histogram = histogram.orderBy(F.desc("count")).limit(limit).toArrow()
    cutoffs = histogram["count"].filter(
        np.cumsum(histogram["words"].to_numpy()) >= limit
    )
    candidates = eligible_words.where(F.col("count") >= (pc.max(cutoffs).as_py() or 0))
    top_words = candidates.orderBy(F.desc("count"), "word").limit(limit)
    return top_words.select("word", "count", _suffix_bucket()).toArrow()


def _suffix_bucket() -> Column:
    last_bytes = F.substring(F.col("word").cast("binary"), -2, 2)
    return (F.conv(F.hex(last_bytes), 16, 10).cast("int") % _SUFFIX_BUCKETS).alias(
        "ending"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            word_counts = pc.value_counts(Words.of(texts).strings())
            yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _train(
    texts: DataFrame, model: LanguageModel, params: LanguageModelParams
) -> Network:
    shortlist = model.lexicon.shortlist
    lexicon = _Lexicon(
        model.lexicon.words.take(np.arange(shortlist)), np.empty(0), shortlist
    )

    def encode(chunk: pa.Array) -> pa.Array:
        words = Words.of(chunk)
        symbols = lexicon.encode(
            words, lookup_word_indices(lexicon.words, words.strings())
        )
        return make_list_array(symbols, sizes_to_offsets(words.counts + 1))

    network = model.network
    n_shards = math.ceil(model.tokens / params.stages / params.shard_tokens)
    hashed_texts = texts.withColumn("lot", seeded_hash(params.seed, "doc_id", "text"))
    for stage in range(params.stages if n_shards else 0):
        encoded = hashed_texts.where(
            F.pmod("lot", F.lit(params.stages)) == stage
        ).select(
            "lot",
            F.pmod(F.xxhash64("lot"), F.lit(n_shards)).cast("int").alias("shard"),
            map_texts(encode, "array<smallint>").alias("symbols"),
        )
        learning_rate = params.learning_rate * (1 - stage / params.stages)
        network = _train_and_average_shards(
            encoded.repartitionById(n_shards, "shard"),
            network,
            params.window,
            learning_rate,
        )
    return network


def _train_and_average_shards(
    encoded: DataFrame, network: Network, window: int, learning_rate: float
) -> Network:
    """Train a copy of ``network`` on each shard and average the resulting weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        symbols = pc.list_flatten(shard.sort_by("lot")["symbols"]).to_numpy()
        weights = network.trained_on(symbols, window, learning_rate).weights
        return pa.table(
            {
                "at": np.arange(len(weights)),
                "value": np.int64(weights * _FIXED_POINT_SCALE),
            }
        )

    shard_weights = encoded.groupBy("shard").applyInArrow(
        train_shard, "at bigint, value bigint"
    )
    mean = F.sum("value") / F.count("*") / _FIXED_POINT_SCALE
    means = (
        shard_weights.groupBy("at")
        .agg(mean.cast("float").alias("mean"))
        .toArrow()
        .sort_by("at")
    )
    return replace(network, weights=means["mean"].to_numpy()) if len(means) else network


pickle_modules_by_value(__name__)
