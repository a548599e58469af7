"""Detect personal data (PII) with high-recall regexes and a boosted tree classifier.

Strict rules handle unambiguous cases. Other candidates are classified by both format and context,
since ten digits could be a phone number or an order number. Candidate generation, feature
extraction, scoring and selection all use row-level built-in functions, so a scan needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meander.functions.randomness import uniform
from meander.llm.boosting import BoostedTrees, fit_boosted_trees
from meander.llm.logistic import dense_feature, fit_logistic, sigmoid
from meander.llm.samples import bottom_k_sample
from meander.llm.spans import (
    Rule,
    sort_spans,
    is_certain,
    let,
    matches,
    redact_spans,
    sort_array_by,
    span,
    with_reach,
)
from meander.llm.words import text_or_empty
from meander.sources.scratch import scratch_scope


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.try_cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def _is_card(value: Column) -> Column:
    return let(
        _digits(value),
        lambda digits: F.length(digits).between(12, 19) & _passes_luhn(digits),
    )


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the ISO 7064 checksum: move the first four characters to the end, expect 1 mod 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


# The lookbehinds and possessive quantifiers don't change what matches. They prevent quadratic
# backtracking and stack overflows on very long runs of letters or digits.
_LOCAL_PART = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"

STRICT_RULES = (
    Rule("email", _LOCAL_PART + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)

_AT = r"(?: ?[\[(]at[\])] ?| ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

# Every match is a candidate. A rule's optional check is only a model feature, not a filter.
CANDIDATE_RULES = (
    Rule("email", rf"(?i){_LOCAL_PART}{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++"),
    Rule(
        "ip",
        r"(?i)(?<![0-9a-z:])(?=[a-f:]{0,39}[0-9])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}",
    ),
    Rule("card", r"(?<![0-9])[0-9](?:[ .-]?[0-9]){11,18}(?![0-9])", _is_card),
    Rule(
        "phone", r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])", _is_phone
    ),
    Rule("national_id", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    Rule("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?", _is_iban),
    Rule("birth_date", r"(?<![0-9])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![0-9])"),
)
KINDS = [rule.kind for rule in CANDIDATE_RULES]

# Context features: keywords that precede each kind of PII or non-PII numbers, and trailing units.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach",
    "ip": "ip|ipv6|address|host|client|from",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|mobile|cell|call|fax|dial|telefon|t.l.phone|tel.fono",
    "national_id": "ssn|social security|taxpayer|tax id|national id|passport",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
}
_NON_PII_KEYWORDS = (
    "order|invoice|ticket|tracking|serial|part|sku|isbn|issue|build|version|release|reference|ref"
    "|total|price|population|timestamp|published|updated|page|pages|install"
)
_UNITS = "%|ms|km|kg|bytes|usd|eur|dollars|euros|people|views|times"

_HOLDOUT_FRACTION = 0.3


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees, Platt scaling parameters and a threshold per kind."""

    trees: BoostedTrees
    intercept: float
    slope: float
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return strict rule spans, plus accepted candidates not contained in another span."""
        all_spans = F.concat(
            *(rule.spans(text) for rule in STRICT_RULES), self._accepted(text)
        )
        sorted_spans = sort_array_by(
            all_spans, lambda s: [s["start"], -s["end"], -s["score"]]
        )
        selected = F.filter(
            let(sorted_spans, with_reach),
            lambda entry: is_certain(entry["span"])
            | (entry["span"]["end"] > entry["reach"]),
        )
        # Cheap prefilter: every pattern needs one of these, so plain prose skips the other regexes.
        may_match = text.rlike(r"[0-9@]|[\[(][aA][tT][\])]")
        return F.when(may_match, sort_spans(selected["span"], KINDS)).otherwise(
            F.array()
        )

    def _accepted(self, text: Column) -> Column:
        thresholds = F.map_from_arrays(
            F.lit(KINDS), F.lit([self.thresholds[k] for k in KINDS])
        )

        def score_candidate(candidate: Column) -> Column:
            log_odds = self.intercept + self.slope * self.trees.margin(
                candidate["features"]
            )
            return span(candidate["kind"], candidate, 1 / (1 + F.exp(-log_odds)))

        scored_spans = F.transform(candidates(text), score_candidate)
        return F.filter(scored_spans, lambda s: s["score"] > thresholds[s["kind"]])


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``personal_data`` column of (kind, start, end, score) spans, ordered by position.

    ``score`` is the calibrated probability, or null for a strict rule match. Rows are scanned
    independently, including duplicates; a null or empty text has no spans. Other columns pass
    through, but an existing ``personal_data`` column is overwritten.
    """
    return docs.withColumn("personal_data", model.spans(text_or_empty()))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder, preserving rows, columns and nulls."""
    return docs.withColumn(
        "text", redact_spans(F.col("text"), model.spans(text_or_empty()))
    )


def candidates(text: Column) -> Column:
    """Return (kind, start, end, features) for every candidate. Different kinds may overlap."""

    def match_rule(rule: Rule) -> Column:
        def tag_match(match: Column) -> Column:
            passes_check = rule.check(match["value"]) if rule.check else F.lit(False)
            return F.struct(
                F.lit(rule.kind).alias("kind"),
                passes_check.alias("ok"),
                match.alias("at"),
            )

        return F.transform(matches(text, rule.pattern), tag_match)

    return F.transform(
        F.concat(*map(match_rule, CANDIDATE_RULES)),
        lambda candidate: F.struct(
            candidate["kind"].alias("kind"),
            candidate["at"]["start"].alias("start"),
            candidate["at"]["end"].alias("end"),
            _features(candidate["kind"], candidate["ok"], candidate["at"]).alias(
                "features"
            ),
        ),
    )


def _features(kind: Column, passes_check: Column, match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?i)\b(?:{keywords})\b(?:\W+\w+){{0,2}}\W*\z")

    format_features = [
        *(kind == name for name in KINDS),
        passes_check,
        F.length(value),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        *map(
            count_matches,
            ["[0-9]", "[0-9]+", "[A-Za-z]", " ", "-", r"\.", "/", ":", "::", r"[\[(]"],
        ),
        *map(value.rlike, [r"^\+", "^0", "^[3-6]", "^97[89]", r"[A-Za-z]{2}\z"]),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in _CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"(?:[\w#$/=]|[0-9][ .,:)-]{1,2})\z"),
        after.rlike(r"^(?:\w|[ .,:/-][0-9])"),
        after.rlike(rf"(?i)^ ?(?:{_UNITS})(?!\w)"),
    ]
    return F.array(
        *(feature.cast("int") for feature in format_features + context_features)
    )


def fit_span_model(
    annotated: DataFrame, min_precision: float = 0.98, max_examples: int = 100_000
) -> SpanModel:
    """Fit a model on (text, spans) rows in which all PII is annotated as (kind, start, end).

    A candidate is labeled positive if it exactly matches an annotated span. The trees are trained
    on 70% of the texts. The holdout set is used to calibrate probabilities (Platt scaling) and to
    select each kind's threshold: the lowest value of at least 0.5 that achieves ``min_precision``.
    A kind without examples is never accepted.

    ``max_examples`` limits the number of candidates collected to the driver, which are sampled by
    hash. Duplicate texts count once.
    """
    candidate_spans = annotated.select(
        uniform("text").alias("draw"), "spans", F.inline(candidates(text_or_empty()))
    )
    is_annotated = F.exists(
        "spans",
        lambda annotation: F.struct(
            annotation["kind"], annotation["start"], annotation["end"]
        )
        == F.struct("kind", "start", "end"),
    )
    examples = candidate_spans.select(
        "kind",
        "features",
        F.coalesce(is_annotated, F.lit(False)).alias("is_right"),
        (F.col("draw") < _HOLDOUT_FRACTION).alias("held_out"),
        uniform("draw", "kind", "start").alias("lot"),
    )
    with scratch_scope(annotated.sparkSession):
        sample = bottom_k_sample(examples.distinct(), F.col("lot"), max_examples).drop(
            "lot"
        )
        rows = sorted(sample.groupBy(sample.columns).count().collect())
    if not rows:
        return SpanModel(BoostedTrees([]), 0.0, 0.0, dict.fromkeys(KINDS, 1.0))

    kinds, features, labels, held_out, weights = map(np.array, zip(*rows, strict=True))
    labels = labels.astype(float)
    trees = fit_boosted_trees(
        features[~held_out], labels[~held_out], weights[~held_out]
    )
    margins, weights = trees.margins(features), weights * held_out
    intercept, (slope,) = fit_logistic(
        [dense_feature(margins)], labels, weights, l2=1.0
    )
    probs = sigmoid(intercept + slope * margins)
    thresholds = {
        kind: _select_threshold(probs, labels, weights * (kinds == kind), min_precision)
        for kind in KINDS
    }
    return SpanModel(trees, intercept, float(slope), thresholds)


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, weights: np.ndarray, min_precision: float
) -> float:
    for percent in range(50, 100):
        accepted = weights * (probs > percent / 100)
        if accepted.any() and accepted @ labels >= min_precision * accepted.sum():
            return percent / 100
    return 1.0
