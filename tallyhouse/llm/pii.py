"""Find and redact personal data, with built-in functions only and without a shuffle.

Wide patterns propose overlapping candidates. Boosted trees score each one by its format and the
words around it, and thresholds calibrated on held-out examples decide which are redacted. A
candidate in a standard format that also passes the format's check is redacted whatever its score.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    conv,
    exists,
    exp,
    explode,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import numeric_array_literal
from tallyhouse.llm.spans import Generator, keep_best, let, propose, redact
from tallyhouse.llm.trees import Ensemble, fit_boosted, sigmoid

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

_NUMBER_PATTERN = r"\d\D{0,7}\d"

# Repeats are possessive, and an address starts only where a run of its characters does. That
# changes no match, but keeps very long words and numbers from exhausting time or the stack.
STANDARD_FORMATS = (
    Generator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Generator("ip", _NUMBER_PATTERN, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    Generator("card", _NUMBER_PATTERN, r"[0-9](?:[ -]?[0-9]){11,}+"),
    Generator("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]"),
)

_AT_PATTERN = r"(?: ?[\[({](?i:at)[\])}] ?| (?:at|AT|@) )"
_DOT_PATTERN = r"(?: ?[\[({](?i:dot|\.)[\])}] ?| (?:dot|DOT) |\.)"
_DOMAIN_PATTERN = rf"[\w-]++(?:{_DOT_PATTERN}[A-Za-z][\w-]*+)++"
_CARD_GROUPS_PATTERN = r"(?:[ .-]?\d{4}){3}|[ .-]?\d{6}[ .-]?\d{3,5}"
LOOSE_FORMATS = (
    Generator(
        "email",
        rf"[aA@][tT]?[\])}} ] ?{_DOMAIN_PATTERN}",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}{_DOMAIN_PATTERN}",
    ),
    Generator(
        "ip", ":", r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}){2,7}(?<!:)(?!\w)"
    ),
    Generator(
        "ip",
        _NUMBER_PATTERN,
        rf"\d(?<!\d\d)\d{{0,2}}(?:{_DOT_PATTERN}\d{{1,3}}){{3}}(?!\d)",
    ),
    Generator(
        "card", _NUMBER_PATTERN, rf"\d(?<!\d\d)\d{{3}}(?:{_CARD_GROUPS_PATTERN})(?!\d)"
    ),
    Generator(
        "phone", _NUMBER_PATTERN, r"[+(\d](?<!\w.)(?:[ ()./-]{0,2}\d){6,14}(?!\d)"
    ),
    Generator(
        "phone",
        _NUMBER_PATTERN,
        r"[(\d](?<!\w.)\d{2,3}(?:\) ?|[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    Generator("ssn", _NUMBER_PATTERN, r"\d(?<!\w.)\d\d[ -]?\d\d[ -]?\d{4}(?!\d)"),
    Generator(
        "iban",
        _NUMBER_PATTERN,
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    ),
)

# Words that announce each kind of personal data, and words that announce a harmless value.
PII_CUES = {
    "email": "e-?mail|mail|contact|write|reach|reply|courriel|correo",
    "ip": "ip|ipv[46]|address|host|client|server|login|connect(?:ed|ion)",
    "card": "card|visa|mastercard|amex|credit|debit|payment|kreditkarte|carte|tarjeta",
    "phone": "(?:tele)?phone|tel|call|mobile|cell|fax|dial|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
}
NON_PII_CUES = (
    "order|invoice|tracking|serial|isbn|sku|part|item|ref|ticket|version|build|release|section|"
    "timestamp|total|price|population|pages|available|online|hosted|visit|look|download"
)

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DATE_PATTERN = (
    r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b"
)
_YEARS_PATTERN = r"^\(?(?:1[5-9]|20)\d\d(?:\D++(?:1[5-9]|20)\d\d)++$"
_DECIMAL_PATTERN = r"(?<![\d.])\d++\.\d++(?!\.)"
_UNMATCHED_PAREN_PATTERN = r"\([^()]*+$|^[^()]*+\)"
_LUHN_DOUBLED_DIGIT_SUMS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class SpanModel(NamedTuple):
    """Boosted trees, the line that calibrates their log-odds, and a threshold for each kind."""

    trees: Ensemble
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_span_model(
    examples: DataFrame,
    *,
    max_candidates: int = 50_000,
    miss_cost: float = 1.0,
    trees: int = 40,
    depth: int = 5,
) -> SpanModel:
    """Learn from rows of ``text`` and ``spans``, the true spans with start, end and kind.

    At most ``max_candidates`` candidates, picked by hash, are used. Those of every fourth text are
    held out to calibrate the scores and to choose, per kind, the threshold of least cost, where a
    missed span costs ``miss_cost`` times as much as a needless redaction.
    """
    found = col("found")

    def is_found(span: Column) -> Column:
        same_place = (span["start"] == found["start"]) & (span["end"] == found["end"])
        return same_place & (span["kind"] == found["kind"])

    rows = (
        examples.select(
            xxhash64("text").alias("draw"),
            "spans",
            explode(_generate_candidates(col("text"))).alias("found"),
        )
        .select(
            "draw",
            _build_features(found).alias("features"),
            coalesce(exists("spans", is_found), lit(False)).alias("label"),
            found["kind"],
        )
        .orderBy("draw", "features", "label")
        .limit(max_candidates)
        .collect()
    )
    if len({(row.draw % 4 == 0, row.label) for row in rows}) < 4:
        raise ValueError("Too few examples: true and false candidates are both needed.")
    draws, features, labels, kinds = map(np.array, zip(*rows))
    held = draws % 4 == 0
    ensemble = fit_boosted(features[~held], labels[~held], trees, depth)
    margins, labels, kinds = ensemble.predict(features[held]), labels[held], kinds[held]
    slope, intercept = _calibrate(margins, labels)
    chances = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _find_min_cost_threshold(
            chances[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in PII_KINDS
    }
    return SpanModel(ensemble, slope, intercept, thresholds)


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text: str = "text"
) -> DataFrame:
    """Add ``pii_spans``, and ``redacted_text`` with a mark such as ``[EMAIL]`` in their place.

    Spans are sorted by start and have ``start``, ``end``, ``kind``, ``standard`` (in a standard
    format that passed its check) and a calibrated ``score``. Standard spans all stay. Any other
    gives way to an overlapping one that is standard, or scores higher, or on a tie is longer.

    Each row is judged alone and on its whole text, so repeated rows stay repeated and no rows give
    no rows. A null or empty text has no spans and stays as it is.
    """
    thresholds = numeric_array_literal(
        [model.thresholds[kind] for kind in PII_KINDS], "double"
    )

    def scored(found: Column) -> Column:
        margin = let(_build_features(found), model.trees.predict_column)
        return struct(
            *(found[field].alias(field) for field in ("start", "end", "kind")),
            ((found["generator"] < len(STANDARD_FORMATS)) & found["valid"]).alias(
                "standard"
            ),
            (1 / (1 + exp(-(model.slope * margin + model.intercept)))).alias("score"),
        )

    def selected(span: Column) -> Column:
        return span["standard"] | (span["score"] >= get(thresholds, _kind_index(span)))

    def merit(span: Column) -> Column:
        order = (
            span["standard"],
            span["score"],
            span["end"] - span["start"],
            -span["start"],
        )
        return array(*(part.cast("double") for part in (*order, -_kind_index(span))))

    chosen = F.filter(transform(_generate_candidates(col(text)), scored), selected)
    spans = keep_best(
        chosen, lambda rival, span: ~span["standard"] & (merit(rival) > merit(span))
    )
    marked = docs.withColumn("pii_spans", spans)
    return marked.withColumn("redacted_text", redact(col(text), col("pii_spans")))


def _generate_candidates(text: Column) -> Column:
    """What the generators propose, with its ``digits`` and the results of the kind's checks."""
    found = propose(text, STANDARD_FORMATS + LOOSE_FORMATS)
    found = transform(
        found,
        lambda one: one.withField("digits", _keep_characters(one["value"], "0-9")),
    )
    found = transform(
        found, lambda one: one.withField("checks_out", _passes_format_checks(one))
    )
    return transform(found, lambda one: one.withField("valid", _is_valid(one)))


def _passes_format_checks(found: Column) -> Column:
    """Whether check digits, ranges and lengths are those of the candidate's kind."""
    kind = found["kind"]
    value = found["value"]
    digits = found["digits"]
    return (
        when(
            kind == "ip",
            value.rlike(rf"^{_OCTET_PATTERN}(?:\D++{_OCTET_PATTERN}){{3}}$"),
        )
        .when(kind == "card", length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(8, 15))
        .when(kind == "ssn", digits.rlike(r"^(?!000|666|9)\d{3}(?!00)\d\d(?!0000)"))
        .when(kind == "iban", _passes_mod_97(_keep_characters(value, "0-9A-Z")))
        .otherwise(True)
    )


def _is_valid(found: Column) -> Column:
    short_card = (found["kind"] == "card") & (length(found["digits"]) < 16)
    return found["checks_out"] & ~short_card


def _passes_luhn(digits: Column) -> Column:
    def term(digit: Column, place: Column) -> Column:
        doubled = get(
            numeric_array_literal(_LUHN_DOUBLED_DIGIT_SUMS, "int"), digit.cast("int")
        )
        return when(place % 2 == 1, doubled).otherwise(digit.cast("int"))

    terms = transform(split(reverse(digits), ""), term)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97(account: Column) -> Column:
    def append(rest: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (rest * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(account, "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), append) == 1


def _build_features(found: Column) -> Column:
    value, digits, before, after = (
        found[part] for part in ("value", "digits", "before", "after")
    )

    def announced_by(words: str) -> Column:
        return before.rlike(
            rf"(?iU)\b(?:{words})\b\P{{L}}*+(?:\p{{L}}++\P{{L}}*+){{0,3}}$"
        )

    of_format = [
        _kind_index(found),
        found["checks_out"],
        length(value),
        length(digits),
        F.ascii(digits),
        regexp_count(value, lit(r"\w+")),
        length(regexp_extract(value, r"\w+", 0)),
        length(regexp_extract(reverse(value), r"\w+", 0)),
        *(
            length(_keep_characters(value, signs))
            for signs in (" ", ".", "-", ":", "/", "+", r"(\[{", "@")
        ),
        *(
            value.rlike(shape)
            for shape in (
                _DATE_PATTERN,
                _YEARS_PATTERN,
                "::",
                r"(?i)\bdot\b",
                r"^3[0478]",
            )
        ),
        *(
            value.rlike(shape)
            for shape in (_DECIMAL_PATTERN, _UNMATCHED_PAREN_PATTERN, "  ")
        ),
        value.rlike(rf"(?i)^(?:{NON_PII_CUES})\b"),
    ]
    of_context = [
        get(
            array(*(announced_by(PII_CUES[kind]) for kind in PII_KINDS)),
            _kind_index(found),
        ),
        announced_by(NON_PII_CUES),
        before.rlike(r"[$€£#] ?\z"),
        before.rlike(r"(?:[\w/=]|\d[ ().:-]{1,2})\z"),
        after.rlike(r"^(?:[\w/]|[ .,:-]\d)"),
        after.rlike(r"(?i)^ ?(?:[%€]|(?:usd|eur|km|kg|ms|bytes|people)\b)"),
    ]
    return array(*(feature.cast("double") for feature in of_format + of_context))


def _keep_characters(text: Column, characters: str) -> Column:
    return regexp_replace(text, f"[^{characters}]+", "")


def _kind_index(span: Column) -> Column:
    return (array_position(lit(list(PII_KINDS)), span["kind"]) - 1).cast("int")


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Platt scaling. Its softened targets keep the fit finite where the classes do not overlap."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    terms = np.column_stack([margins, np.ones(len(margins))])

    def loss(line: np.ndarray) -> float:
        return np.mean(np.logaddexp(0, terms @ line) - targets * (terms @ line))

    line, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-7:
        chances = sigmoid(terms @ line)
        curvature = (terms.T * (chances * (1 - chances))) @ terms
        step = np.linalg.lstsq(curvature, terms.T @ (targets - chances))[0]
        while loss(line + step) > loss(line):
            step /= 2
        line += step
    return float(line[0]), float(line[1])


def _find_min_cost_threshold(
    chances: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Among equally cheap thresholds, the one nearest to the best for perfectly true chances."""
    grid = np.arange(1, 20) / 20
    chosen = chances >= grid[:, None]
    costs = (chosen & ~labels).sum(axis=1) + miss_cost * (~chosen & labels).sum(axis=1)
    return float(grid[np.lexsort((np.abs(grid - 1 / (1 + miss_cost)), costs))[0]])
