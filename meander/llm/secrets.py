"""Credential detection using known formats and sliding-window entropy.

Scans use only row-level built-in functions, so they require no shuffle.
"""

import math
import re
import string
from dataclasses import dataclass
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meander.llm.spans import Rule, sort_spans, let, matches, redact_spans, span
from meander.llm.words import text_or_empty

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

KNOWN_FORMATS = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet whose runs are flagged if any window reaches ``min_bits`` of entropy per char.

    A run shorter than ``window`` is scored as a whole if it has at least ``shortest`` characters.
    Its threshold is scaled to the same fraction of the maximum entropy for its length.
    """

    name: str
    alphabet: str
    window: int
    min_bits: float
    shortest: int = 16

    @property
    def kind(self) -> str:
        return f"entropy_{self.name}"


# Each threshold is about three standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 32, 3.2),
    CharacterClass("base32", string.ascii_uppercase + "234567", 24, 3.5),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 24, 3.85),
)


@dataclass(frozen=True)
class AllowList:
    """Patterns that suppress high-entropy false positives by value or by preceding context."""

    values: tuple[str, ...] = (
        # Plain numbers; words, and identifiers or paths made of words; UUIDs.
        r"^[0-9_/+-]++$",
        r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[_/+-]++[A-Za-z]?(?![A-Za-z])|[_/+-])++$",
        r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        # Placeholders, sequential characters and integrity hashes.
        r"(?i)example|placeholder|changeme|abcdefgh|01234567|^sha(?:256|384|512)-",
    )
    contexts: tuple[str, ...] = (
        r"(?i)\b(?:commit|revision|checksum|digest|etag|md5|sha-?(?:1|256|512))\W{1,4}\z",
        r";base64,\z",
    )

    def covers(self, match: Column) -> Column:
        checks = [match["value"].rlike(pattern) for pattern in self.values]
        checks += [match["before"].rlike(pattern) for pattern in self.contexts]
        return F.array_contains(F.array(F.lit(False), *checks), True)


@dataclass(frozen=True)
class SecretScan:
    """Secret detection settings. The allow-list never suppresses matches of ``formats``."""

    formats: tuple[Rule, ...] = KNOWN_FORMATS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed: AllowList = AllowList()

    def spans(self, text: Column) -> Column:
        span_arrays = [rule.spans(text) for rule in self.formats] + [
            self._random_strings(text)
        ]
        kinds = [detector.kind for detector in (*self.formats, *self.classes)]
        return sort_spans(F.concat(*span_arrays), kinds)

    def _random_strings(self, text: Column) -> Column:
        """Return spans of high-entropy strings, each tagged with its first matching class."""
        alphabet = "".join(
            sorted(
                {char for char_class in self.classes for char in char_class.alphabet}
            )
        )
        min_length = min(
            min(char_class.shortest, char_class.window) for char_class in self.classes
        )
        candidates = matches(text, _build_run_pattern(alphabet, min_length))

        def classify(candidate: Column) -> Column:
            # Check full windows first: long keys contain short runs of a narrower class by chance.
            checks = product(
                (_high_entropy_span, _short_high_entropy_span), self.classes
            )
            return F.coalesce(
                *(check(candidate, char_class) for check, char_class in checks)
            )

        not_allowlisted = F.filter(
            candidates, lambda candidate: ~self.allowed.covers(candidate)
        )
        return F.filter(F.transform(not_allowlisted, classify), lambda s: s.isNotNull())


def find_secrets(docs: DataFrame, scan: SecretScan = SecretScan()) -> DataFrame:
    """Add a ``secrets`` column of spans (kind, start, end, score), sorted by position.

    ``score`` is the maximum window entropy, or null for a known format. Rows are scanned
    independently, including duplicates; null or empty text yields no spans. Other columns pass
    through, except that an existing ``secrets`` column is replaced.
    """
    return docs.withColumn("secrets", scan.spans(text_or_empty()))


def redact_secrets(docs: DataFrame, scan: SecretScan = SecretScan()) -> DataFrame:
    """Replace each secret in ``text`` with a placeholder. Nulls and other columns are unchanged."""
    return docs.withColumn(
        "text", redact_spans(F.col("text"), scan.spans(text_or_empty()))
    )


def max_window_entropy(run: Column, kind: CharacterClass) -> Column:
    """Return the maximum window entropy, in bits per character, of a run at least one window long.

    A window's entropy is log2(w) - sum(c * log2(c)) / w over its character counts c. Sliding the
    window changes only two counts, so the sum is updated incrementally.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, kind.window + 1))]
    deltas = F.lit([curr - prev for prev, curr in pairwise(terms)])

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: F.struct(
                symbol.alias("enters"),
                F.coalesce(F.get(symbols, i - kind.window), F.lit(-1)).alias("leaves"),
                (i >= kind.window - 1).alias("is_full"),
            ),
        )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        decrement = F.when(outgoing >= 0, deltas[counts[outgoing] - 1]).otherwise(0.0)
        total = (
            acc["total"]
            - decrement
            + deltas[counts[incoming] - (incoming == outgoing).cast("int")]
        )
        new_counts = F.transform(
            counts,
            lambda n, i: n + (i == incoming).cast("int") - (i == outgoing).cast("int"),
        )
        return build_state(
            new_counts, total, F.least(acc["least"], F.when(step["is_full"], total))
        )

    symbols = F.transform(
        F.split(run, ""), lambda char: F.instr(F.lit(kind.alphabet), char) - 1
    )
    initial = build_state(
        F.array_repeat(F.lit(0), len(kind.alphabet)), F.lit(0.0), F.lit(math.inf)
    )
    min_total = F.aggregate(let(symbols, build_steps), initial, slide_window)["least"]
    return math.log2(kind.window) - min_total / kind.window


def _high_entropy_span(candidate: Column, kind: CharacterClass) -> Column:
    runs = F.regexp_extract_all(
        candidate["value"], F.lit(_build_run_pattern(kind.alphabet, kind.window)), 0
    )
    return let(
        F.array_max(F.transform(runs, lambda run: max_window_entropy(run, kind))),
        lambda bits: F.when(
            bits >= kind.min_bits, span(F.lit(kind.kind), candidate, bits)
        ),
    )


def _short_high_entropy_span(candidate: Column, kind: CharacterClass) -> Column:
    def get_entropy_if_high(run: Column) -> Column:
        def add_entropy_term(acc: Column, char: Column) -> Column:
            probability = 1 - F.length(F.replace(run, char)) / F.length(run)
            return acc - probability * F.log2(probability)

        threshold = kind.min_bits * F.log2(F.length(run)) / math.log2(kind.window)
        entropy = F.aggregate(
            F.array_distinct(F.split(run, "")), F.lit(0.0), add_entropy_term
        )
        return let(entropy, lambda bits: F.when(bits >= threshold, bits))

    pattern = F.lit(_build_run_pattern(kind.alphabet, kind.shortest))
    runs = F.regexp_extract_all(candidate["value"], pattern, 0)
    short_runs = F.filter(runs, lambda run: F.length(run) < kind.window)
    return let(
        F.array_max(F.transform(short_runs, get_entropy_if_high)),
        lambda bits: F.when(bits.isNotNull(), span(F.lit(kind.kind), candidate, bits)),
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    """Build a regex for maximal runs. The lookbehind limits short words to one match attempt."""
    char_class = f"[{re.escape(alphabet)}]"
    return f"(?<!{char_class}){char_class}{{{min_length},}}+"
