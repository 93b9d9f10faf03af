"""Synthetic sentences containing PII or non-PII values that resemble it."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.examples.drawing import (
    fill_template,
    generate_filler_text,
    create_literal_df,
)

# Check digit placeholders: trailing L (valid Luhn), trailing X (invalid Luhn) and ?? (IBAN).
# These formats are PII regardless of context.
_UNAMBIGUOUS_PII_TEMPLATES = {
    "email": (
        "<l3-9>.<l3-9>@<l4-9>.example",
        "<l3-9> [at] <l4-9> [dot] <l2-3>",
        "<l3-9>.<d2>(at)<l4-9>.<l2-7>",
        "<l3-9> at <l4-9> dot <l2-3>",
        "<l3-9>_<l4> AT <l4-9> DOT <l2> DOT <l2>",
        "<l3-9> @ <l4-9>.<l2-7>",
    ),
    "ip": (
        "1##.<d1-2>.1##.<d1-2>",
        "1##[.]<d1-2>[.]<d1-2>[.]1##",
        "2001:db8:<x4>:<x1-4>:<x4>:<x1-4>:<x4>:<x3-4>",
        "2001:db8:<x2-4>::<x1-4>",
        "fe80::<x4>:<x4>:<x3-4>",
    ),
    "card": (
        "4<d14>L",
        "5<d14>L",
        "6011<d11>L",
        "5### #### #### ###L",
        "4###-####-####-###L",
        "4###.####.####.###L",
        "37## ###### ####L",
        "34<d12>L",
    ),
    "phone": (
        "+<d1-2> (###) ###-####",
        "+<d2> <d2-3> <d6-8>",
        "+<d10-12>",
        "(###) ###-####",
        "<n>##-###-####",
        "<n>##.###.####",
        "1-<n>##-###-####",
        "0<n># #### ####",
        "0<n> ## ## ## ##",
    ),
    "ssn": ("1##-<n>#-####", "4##-#<n>-####", "5##-<n>#-####"),
    "iban": (
        "DE??<d18>",
        "DE?? #### #### #### #### ##",
        "GB??<U4><d14>",
        "NL?? <U4> #### #### ##",
    ),
}
# Formats that are PII only when the surrounding text indicates it.
_AMBIGUOUS_PII_TEMPLATES = {
    "email": ("<l3-9> at <l4-9>.<l2-7>",),
    "card": ("4<d11>L", "4### #### #### ###X"),
    "phone": (
        "<n><d9>",
        "<n>##-####",
        "0<d2-3>/<d6-7>",
        "<n>## ### ###",
        "<n>## ### ####",
    ),
    "ssn": ("1<d8>", "4## <n># ####"),
}
_NON_PII_TEMPLATES = (
    *(
        "20<d2>-0<n>-1#",
        "1#.0<n>.19##",
        "0<n>/1#/20##",
        "19##-20##",
        "(19##-19##)",
        "19## 19##",
    ),
    *(
        "1#:2#:3#",
        "20##-0<n>-2# 1#:3#:0#",
        "<x2>:<x2>:<x2>:<x2>:<x2>:<x2>",
        "<d1-2>:<d1-2>:<d1-2>",
    ),
    *(
        "<d1-2>.<d1-2>.<d4-5>.<d1-4>",
        "<d1-3>.<d1-3>.<d1-3>.9##",
        "3##.<d1-3>.<d1-3>.<d1-3>",
    ),
    *(
        "<d7-22>",
        "<d7-22>",
        "4<d14>X",
        "<d15>X",
        "#### #### #### ###X",
        "####-####-####-###X",
    ),
    *(
        "<d1-3>.<d6-12>",
        "<d1-3> ### ###",
        "<n>.###.###",
        "#####-####",
        "978-#-###-#####-#",
    ),
    *(
        "+<d1-2>.<d1-2>",
        "+<d3-7>",
        "+# ###-###",
        "+<d16-20>",
        "## ## ## ##",
        "# # # # # # # #",
    ),
    *(
        "<U2><d12-20>",
        "<U2>## #### #### ####",
        "$<d7-9>",
        "<d7-10> bytes",
        "/<l4>/<d7-16>/",
    ),
    *("<d2>-<d3>-<d3>-<d4>-<d2>", "<d4>-<d3>-<d2>-<d4>", "<w> at <l2-9>.<l2-7>"),
    *(
        "available at <l4-9>.example",
        "online at www.<l4-9>.<l3>",
        "look at <l4-9>.<l2-4>",
    ),
)
# Table rows, coordinates and hex dumps.
_NUMERIC_TEMPLATES = (
    *(
        "#  <d1-2>.<d6>  <d1-2>.<d6>",
        "<d1-3>  ###.##  ###.##",
        "#  #.<d1-6>  #.#",
        "#.## #.## #.##",
    ),
    *(
        "<d1-3>  <d2-3>  ###  ###",
        "19##  19##  19##",
        "(-<d1-3>.<d6-8>, ##.#)",
        "(<d2-3>.<d5-8>)",
    ),
    *(
        "[0# ## 0# ## ## #<U1> ##]",
        "<x2> ## ## ## ## ## ## ## ## <x2>",
        "<d2-3>.## - <d2-3>.##",
    ),
)
_PII_PREFIXES = {
    "email": (
        "Email:",
        "write to",
        "contact",
        "you can reach me on",
        "reply to",
        "correo:",
    ),
    "ip": ("IP", "client address", "login from", "connected to host"),
    "card": (
        "card number",
        "Visa",
        "paid by credit card",
        "Kreditkarte:",
        "my debit card is",
    ),
    "phone": ("Tel.", "call me on", "phone:", "her mobile number is", "Fax", "Telefon"),
    "ssn": ("SSN", "social security number:", "his SSN is"),
    "iban": ("IBAN:", "bank account", "transfer it to", "Konto"),
}
_NON_PII_PREFIXES = (
    *(
        "order",
        "invoice no.",
        "tracking number",
        "serial",
        "ISBN",
        "part number",
        "ticket",
    ),
    *("version", "build", "timestamp", "a total of", "ref:"),
)


def generate_labelled_sentences(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of ``text`` and ground-truth ``spans`` for ``pii.fit_span_model``."""
    rng = Random(seed)
    rows = [_generate_sentence(rng) for _ in range(count)]
    schema = "text string, spans array<struct<start int, end int, kind string>>"
    return create_literal_df(spark, rows, schema)


def _generate_sentence(rng: Random) -> dict:
    kind, prefix, template = _sample_case(rng)
    value = _with_check_digits(fill_template(rng, template))
    before = " ".join(filter(None, [generate_filler_text(rng, 0, 8), prefix])) + " "
    after = rng.choice(["", ".", ",", ""]) + " " + generate_filler_text(rng, 0, 8)
    # Card numbers can also precede an expiry date or appear in a list of non-card numbers.
    if template.endswith("L") and rng.random() < 0.3:
        before += _with_check_digits(fill_template(rng, "<d3-15>X")) + " "
    if template.endswith("L") and rng.random() < 0.3:
        after = (
            " "
            + _with_check_digits(fill_template(rng, rng.choice(["0<n>/2#", "<d15>X"])))
            + after
        )
    spans = (
        [{"start": len(before), "end": len(before + value), "kind": kind}]
        if kind
        else []
    )
    return {"text": before + value + after, "spans": spans}


def _sample_case(rng: Random) -> tuple[str | None, str, str]:
    """Sample a ground-truth PII kind (None for non-PII), a context prefix and a value template."""
    non_pii_prefix = rng.choice(["", rng.choice(_NON_PII_PREFIXES)])
    draw = rng.random()
    if draw < 0.4:
        return None, non_pii_prefix, rng.choice(_NON_PII_TEMPLATES + _NUMERIC_TEMPLATES)
    templates = _AMBIGUOUS_PII_TEMPLATES if draw < 0.65 else _UNAMBIGUOUS_PII_TEMPLATES
    kind, template = rng.choice(
        [(kind, template) for kind in templates for template in templates[kind]]
    )
    if rng.random() < 0.5:
        return kind, rng.choice(_PII_PREFIXES[kind]), template
    return (
        (kind, "", template)
        if templates is _UNAMBIGUOUS_PII_TEMPLATES
        else (None, non_pii_prefix, template)
    )


def _with_check_digits(value: str) -> str:
    if "??" in value:
        rotated = (value[4:] + value[:2] + "00").replace(" ", "")
        number = int("".join(str(int(character, 36)) for character in rotated))
        return value.replace("??", f"{98 - number % 97:02}")
    if value[0].isdigit() and value.endswith(("L", "X")):
        digits = [
            int(character) for character in reversed(value) if character.isdigit()
        ]
        luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
            digits[1::2]
        )
        return f"{value[:-1]}{(value.endswith('X') - luhn_sum) % 10}"
    return value
