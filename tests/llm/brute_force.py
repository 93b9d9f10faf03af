"""Brute-force reference implementations used to verify the operators."""

import os
import re
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tallyhouse.llm import bpe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def rank_encoding(name: str) -> tiktoken.Encoding:
    ranks = bpe.read_ranks(get_vocabulary_path(name))
    return tiktoken.Encoding(
        name, pat_str=bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_library(name: str, texts: Iterable[str | None]) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append token ID 0."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def packed(ids: Sequence[int]) -> bytes:
    return b"".join(token_id.to_bytes(4, "little") for token_id in ids)


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(packed(ids))


def find_standard_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character in string.digits]

    def is_valid_card(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * n, 10)) for n in reversed_digits[1::2]
        )
        return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    """Return the unsigned 64-bit SimHash of the text's word shingles."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = WORD_PATTERN.findall((text or "").translate(lowercase_table))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bits = "".join(f"{shingle_hash:064b}" for shingle_hash in hashes)
    return sum(
        (2 * bits[63 - bit :: 64].count("1") > len(hashes)) << bit for bit in range(64)
    )


def group_fingerprints(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, int]:
    """Map each unsigned fingerprint to the smallest one in its connected component.

    Compares all pairs and connects those with a Hamming distance of at most ``max_distance``.
    """
    distinct = np.array(sorted(set(fingerprints)), np.uint64)
    component_ids: dict[int, int] = {}
    for root in distinct.tolist():
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += distinct[
                    np.bitwise_count(distinct ^ node) <= max_distance
                ].tolist()
    return component_ids


def nearest(
    vectors: Mapping[int, Sequence[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    scores = (np.array(list(vectors.values())) * vectors[query_id]).sum(axis=1).tolist()
    candidates = [
        (key, score) for key, score in zip(vectors, scores) if key != query_id
    ]
    return sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[:k]


def get_sequence_lengths(segments: Iterable) -> list[int]:
    """Return each sequence's length, asserting that its segments are contiguous from offset 0."""
    end_offsets = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == end_offsets[segment.sequence_id]
        end_offsets[segment.sequence_id] += segment.length
    return list(end_offsets.values())
