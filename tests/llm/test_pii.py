"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random

import pytest

from tallyhouse.llm import pii, queries
from tallyhouse.llm.examples.personal_data import generate_labelled_sentences
from tests.llm.brute_force import find_standard_spans
from tests.support import assert_rows_equal

REDACTIONS = {
    "Write to ada.l@mail.example.": "Write to [EMAIL].",
    "Write to ada [at] mail [dot] example today": "Write to [EMAIL] today",
    "😀 seen at 192.0.2.17, then at 2001:db8:85a3::8a2e": "😀 seen at [IP], then at [IP]",
    "Visa 4111 1111 1111 1111 09 27 on file": "Visa [CARD] 09 27 on file",
    "both 4111111111111111 5555555555554444 work": "both [CARD] [CARD] work",
    "She paid with 3782 822463 10005 at once": "She paid with [CARD] at once",
    "Ring +44 20 7946 0958 or (415) 555-0134.": "Ring [PHONE] or [PHONE].",
    "You can call me on 555-0134 tonight": "You can call me on [PHONE] tonight",
    "Her desk has 415.555.0134 now": "Her desk has [PHONE] now",
    "His SSN is 123-45-6789 and": "His SSN is [SSN] and",
    "Pay to DE89 3704 0044 0532 0130 00 please": "Pay to [IBAN] please",
}
NON_PII_TEXTS = [
    "The war of 1914-1918 ended on 1918-11-11 at 11:00:00.",
    "Order 4155550134 weighs 3.14159265 and costs $12345678.",
    "It ran version 10.0.19041.1 on 4111111111111112 cycles.",
    "The manual is available at docs.example and in std::vector.",
    "row  mean      spread\n4  1.257788  1.369456\n5   100  720.50  720.93",
    "The wreck lies at (-25.98418959, 32.5), they say.",
]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(generate_labelled_sentences(spark))


def standard_ones(row):
    spans = [
        (span.kind, span.start, span.end) for span in row.pii_spans if span.standard
    ]
    return sorted(spans, key=lambda span: pii.PII_KINDS.index(span[0]))


def test_redacts_pii_without_false_positives(frame, model):
    redacted_df = pii.redact_personal_data(
        frame("text string", zip([*REDACTIONS, *NON_PII_TEXTS])), model
    )
    assert [row.redacted_text for row in redacted_df.collect()] == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]


def test_standard_spans_match_brute_force_on_fuzzed_text(frame, model):
    rng = random.Random(5)
    fragments = [
        "4111111111111111",
        "4111 1111-",
        "255.",
        "256.",
        "0001.",
        "+1 (415) ",
        "555-0134",
    ]
    fragments += ["a@b.c", "_d", "@", "x.y", *"0..-+ é😀\n\x01"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    rows = pii.redact_personal_data(frame("text string", zip(texts)), model).collect()
    expected = [find_standard_spans(text) for text in texts]
    assert list(map(standard_ones, rows)) == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(pii.PII_KINDS[:4])


def test_model_has_high_precision_and_recall_on_held_out_sentences(spark, model):
    rows = pii.redact_personal_data(
        generate_labelled_sentences(spark, 1000, seed=1), model
    ).collect()
    true_spans = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    predicted_spans = {
        (i, *span[:3]) for i, row in enumerate(rows) for span in row.pii_spans
    }
    standard_span_count = sum(span.standard for row in rows for span in row.pii_spans)
    assert len(true_spans & predicted_spans) > 0.95 * max(
        len(true_spans), len(predicted_spans)
    )
    assert standard_span_count < len(true_spans) / 2


def test_scans_long_texts_without_truncation(frame, model):
    prefixes = [
        "a" * 300_000,
        "1" * 300_000,
        "1." * 150_000,
        "x@y" + ".z" * 100_000 + " ",
    ]
    prefixes += [
        "1999 " * 60_000,
        "+1" + " (0)" * 70_000,
        "a at b" + " dot c" * 50_000,
        "0:" * 9000,
    ]
    texts = [f"{prefix} end@mail.example" for prefix in prefixes] + [
        "é a@b.c " * 20_000
    ]
    rows = pii.redact_personal_data(frame("text string", zip(texts)), model).collect()
    assert all(row.redacted_text.endswith(" [EMAIL]") for row in rows[:-1])
    assert rows[-1].redacted_text == "é [EMAIL] " * 20_000


def test_handles_nulls_duplicates_column_collisions_and_empty_input(frame, model):
    rows = [(None, None, 1, 2, 3), (1, "", 1, 2, 3), *[(2, "a@b.c", 1, 2, None)] * 2]
    schema = "doc_id bigint, text string, PII_SPANS int, redacted_text int, `found.value` int"
    redacted_df = pii.redact_personal_data(frame(schema, rows), model)
    expected = [
        (None, None, None, 3),
        (1, "", "", 3),
        *[(2, "a@b.c", "[EMAIL]", None)] * 2,
    ]
    assert_rows_equal(redacted_df.drop("pii_spans"), expected)
    assert pii.redact_personal_data(frame(schema, []), model).isEmpty()


def test_training_rejects_too_few_examples(spark):
    with pytest.raises(ValueError, match="Too few"):
        pii.fit_span_model(generate_labelled_sentences(spark, count=1))
