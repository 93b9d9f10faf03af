from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from tallyhouse.llm import queries, tokenizing
from tallyhouse.llm.token_files import (
    PlaneLayout,
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from tests.llm.brute_force import (
    checksum,
    encode_with_library,
    packed,
    get_vocabulary_path,
)
from tests.support import assert_rows_equal

DOCS_SCHEMA = "doc_id bigint, text string, start string, key int"


@pytest.fixture(scope="module")
def encoder(spark):
    return tokenizing.load_encoder(
        spark, get_vocabulary_path(queries.BYTE_TOKENIZER_FILE), end_id=0
    )


def encode_texts(texts):
    return encode_with_library(queries.BYTE_TOKENIZER_FILE, texts)


def test_splits_token_ids_into_byte_or_bit_planes():
    ids = np.array([0x0102, 0xFF000001, 3], "<u4")
    assert PlaneLayout().to_planes(ids).tolist() == [
        [2, 1, 3],
        [1, 0, 0],
        [0, 0, 0],
        [0, 255, 0],
    ]
    assert PlaneLayout(plane_bits=1).to_planes(ids)[:3].tolist() == [
        [0b01100000],
        [0b10100000],
        [0],
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("count", [1, 8, 1001])
def test_token_ids_round_trip_through_planes(plane_bits, count):
    layout = PlaneLayout(plane_bits=plane_bits)
    ids = np.random.default_rng(count).integers(1 << 32, size=count, dtype="<u4")
    assert layout.from_planes(layout.to_planes(ids), count).tolist() == ids.tolist()


@pytest.mark.parametrize(
    "layout", [PlaneLayout(), PlaneLayout(block_ids=37, plane_bits=1)]
)
def test_edge_case_documents_round_trip_in_order_across_files(
    spark, frame, encoder, odd_texts, tmp_path, many_partitions, layout
):
    texts = [
        *odd_texts,
        "a long text " * 20_000,
        *odd_texts * 3,
        "twice",
        "twice",
        "no key",
    ]
    doc_ids = [*range(-5, len(texts) - 8), 2**62, 2**62, None]
    output_dir = str(tmp_path / "with space and %25")
    docs_df = frame(DOCS_SCHEMA, list(zip(doc_ids, texts))[::-1])
    write_token_files(docs_df, output_dir, encoder, layout=layout, ids_per_file=20)

    token_ids = encode_texts(texts)
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(packed, token_ids),
    )
    assert_rows_equal(read_token_files(spark, output_dir), expected)
    assert len(list(tmp_path.rglob("*.ids"))) > 8


def test_reader_reads_ranges_without_spark_and_detects_corruption(
    frame, encoder, tmp_path
):
    text = " ".join(map(str, range(500)))
    write_token_files(
        frame(DOCS_SCHEMA, [(1, text)]),
        str(tmp_path),
        encoder,
        layout=PlaneLayout(block_ids=64),
    )
    (ids,), (path,) = encode_texts([text]), tmp_path.glob("*.ids")
    data = bytearray(path.read_bytes())
    data[20] ^= 0xFF

    reader = TokenFileReader(pa.BufferReader(data))
    for start, end in [(64, 65), (127, 129), (100, len(ids))]:
        assert reader.read(start, end).tolist() == ids[start:end]
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="complete"):
        TokenFileReader(pa.BufferReader(data[:-1]))


def test_ignores_orphaned_task_files_and_rejects_overwrite(
    spark, frame, encoder, tmp_path
):
    docs_df = frame(DOCS_SCHEMA, [(1, "kept")])
    write_token_files(docs_df, str(tmp_path), encoder)
    (tmp_path / "00000000-00000-lost.ids").write_bytes(b"half a file")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        write_token_files(docs_df, str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).count() == 1


def test_empty_input_writes_empty_dataset(spark, frame, encoder, tmp_path):
    write_token_files(frame(DOCS_SCHEMA, []), str(tmp_path), encoder)
    result_df = read_token_files(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "packed_ids"],
        0,
    )


def test_compressed_planes_take_less_than_two_bytes_per_id(sample_texts):
    ids = np.fromiter(chain(*encode_texts(sample_texts.values())), "<u4")[
        : PlaneLayout().block_ids
    ]
    compressed_size = sum(
        len(zstandard.compress(plane.tobytes()))
        for plane in PlaneLayout().to_planes(ids)
    )
    assert compressed_size < 0.5 * ids.nbytes


def test_token_file_round_trip_query_matches_tokenizers_library(
    spark, sample_dir, sample_texts
):
    doc_ids = sorted(sample_texts)
    token_ids = encode_texts(map(sample_texts.get, doc_ids))
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(checksum, token_ids),
    )
    assert_rows_equal(queries.token_file_round_trip(spark, str(sample_dir)), expected)
