"""Helpers for generating random text and building DataFrames from synthetic rows."""

import json
import re
import string
from collections.abc import Mapping, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Common English, German, French and Spanish words.
FILLER_WORDS = """
the of and to in is that it was for with as by from this are be or we they have not at a
river morning garden letter window village season market winter answer journey question
became carried noticed opened remained quietly later rather another several between because
der die und den nicht mit sich eine für über Stadt Wasser gestern vielleicht
le la les des et une dans avec été rivière toujours pendant
el los que por con para una más ciudad mañana también después
""".split()

_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "x": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "U": string.ascii_uppercase,
    "K": string.ascii_uppercase + string.digits,
    "T": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "p": string.ascii_letters + string.digits + "!#$%&*?_",
}


def fill_template(
    rng: Random, template: str, words: Sequence[str] = FILLER_WORDS
) -> str:
    """Replace ``<x8>`` with eight random characters from alphabet x and ``<w>`` with a random word.

    ``<x8-20>`` also randomizes the length, ``<W>`` is a capitalized word, and ``#`` is one digit.
    """

    def fill_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if name in ("w", "W"):
            word = rng.choice(words)
            return word.capitalize() if name == "W" else word
        length = rng.randint(int(min_length or 1), int(max_length or min_length or 1))
        return "".join(rng.choices(_ALPHABETS[name or "d"], k=length))

    return re.sub(r"#|<(\w)(\d+)?(?:-(\d+))?>", fill_placeholder, template)


def generate_filler_text(rng: Random, min_words: int, max_words: int) -> str:
    """Return between ``min_words`` and ``max_words`` random filler words, joined by spaces."""
    return " ".join(rng.choices(FILLER_WORDS, k=rng.randint(min_words, max_words)))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame as a query plan literal, so reading it starts no Python worker."""
    rows_array = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))
