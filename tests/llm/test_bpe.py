import base64
import hashlib
import random

import pytest

from tallyhouse.llm import bpe, queries
from tests.llm.brute_force import rank_encoding, get_vocabulary_path
from tests.support import assert_rows_equal, collect_rows

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.mark.parametrize(
    "name", [queries.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(frame, odd_texts, name):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aaeehtn  ='0\né漢😀", k=rng.randrange(60)))
        for _ in range(2000)
    ]
    long_texts = [
        "a" * 30_001,
        "".join(rng.choices("etaoin", k=30_000)),
        "many words, " * 50_000,
    ]
    texts = [*odd_texts, *random_texts, *long_texts]
    ranks = bpe.read_ranks(get_vocabulary_path(name))
    docs_df = frame("text string", zip(texts)).coalesce(2)

    rows = bpe.decode(bpe.encode(docs_df, ranks, shard_bytes=20_000), ranks).collect()

    for text, row in zip(texts, rows, strict=True):
        assert row.token_ids == rank_encoding(name).encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


def test_merges_lowest_rank_first_then_leftmost(frame):
    ranks = BYTE_VOCABULARY | {b"bc": 256, b"ab": 257, b"aa": 258}
    encoded_df = bpe.encode(frame("text string", zip(["abc", "aaa", "aaaaab"])), ranks)
    assert [row.token_ids for row in encoded_df.collect()] == [
        [97, 256],
        [258, 97],
        [258, 258, 257],
    ]


def test_null_and_unknown_token_ids_decode_to_null(frame):
    token_id_lists = [None, [], [104, 105], [104, None], [256], [-1]]
    decoded_df = bpe.decode(
        frame("token_ids array<int>", zip(token_id_lists)).coalesce(1), BYTE_VOCABULARY
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        b"",
        b"hi",
        None,
        None,
        None,
    ]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(frame):
    schema = "doc_id bigint, text string, token_ids string, decoded int"
    for rows in ([(None, "a", "x", 1)] * 2, []):
        docs_df = frame(schema, rows)
        for result_df in (
            bpe.decode(bpe.encode(docs_df, BYTE_VOCABULARY), BYTE_VOCABULARY),
            bpe.round_trip(docs_df, BYTE_VOCABULARY),
        ):
            assert collect_rows(result_df) == [(None, "a", [97], b"a")] * len(rows)


def test_read_ranks_rejects_file_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="every byte"):
        bpe.read_ranks(str(tmp_path / "ranks"))


def test_bpe_round_trip_query_matches_tiktoken(spark, sample_dir, sample_texts):
    def compute_count_and_digests(text):
        ids = rank_encoding(queries.BYTE_RANKS_FILE).encode_ordinary(text)
        serialized_ids = " ".join(map(str, ids))
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_ids, text)
        )

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in sample_texts.items()
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, str(sample_dir)), expected)
