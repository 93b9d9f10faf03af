"""Write a corpus as compressed binary files of token ids, and read them back.

Ids are split into fixed-size blocks. Each block is transposed into bit or byte planes, so the
mostly equal high bits of neighboring ids are contiguous, and each plane is one zstandard frame. A
chunk index lets a training job read any range of ids without Spark. The file layout is:

    frames          per block, one frame per plane, lowest bits first
    chunk index     uint64: the start offset of every frame, and the end offset of the last
    document index  an Arrow stream of each document's id and ``n_tokens``
    footer          offsets of both indexes, ids per block, bits per plane, and the magic bytes

A dataset is a folder of these files and a Parquet ``manifest``. Each task attempt writes its own
files and Spark commits the manifest last, so orphaned files from a lost executor are never read.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from tallyhouse.llm.batches import (
    iter_bounded_slices,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    get_row_sizes,
)
from tallyhouse.llm.tokenizing import PACKED_ID_DTYPE, SLICE_BYTES, Encoder
from tallyhouse.sources import folders

_MAGIC = b"IDPLANE1"
_FOOTER_FORMAT = "<QQII8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class PlaneLayout:
    """Block layout. Byte planes usually compress better; bit planes suit tiny vocabularies."""

    block_ids: int = 1 << 16
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("A plane has 1 or 8 bits, and a block at least one id.")

    @property
    def planes(self) -> int:
        return 8 * PACKED_ID_DTYPE.itemsize // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose token ids into one row of bytes per plane."""
        planes = np.ascontiguousarray(ids.view(np.uint8).reshape(len(ids), -1).T)
        if self.plane_bits == 8:
            return planes
        return np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)

    def from_planes(self, planes: np.ndarray, num_ids: int) -> np.ndarray:
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=num_ids)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(list(planes), axis=1).view(PACKED_ID_DTYPE).ravel()


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    key: str = "doc_id",
    text: str = "text",
    *,
    layout: PlaneLayout = PlaneLayout(),
    ids_per_file: int = 1 << 28,
) -> None:
    """Tokenize full texts and write their ids to a new dataset in ascending ``key`` order.

    Each row is one document. Null keys sort last, ties are broken by a hash of the text, and a null
    or empty text yields only the EOS token. An empty input writes an empty dataset. Other columns
    are ignored. ``folder`` must be on a shared file system that ``pyarrow.fs`` can open.
    """
    folder = folders.qualify_path(docs.sparkSession, folder)

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.Array, pa.Array]]:
        ids_written = 0
        for keys, texts in (batch.columns for batch in batches):
            for row_slice in iter_bounded_slices(
                get_row_sizes(texts), min(SLICE_BYTES, ids_per_file)
            ):
                ids = encoder(texts[row_slice])
                yield ids_written // ids_per_file, keys[row_slice], ids
                ids_written += int(get_row_sizes(ids).sum()) // PACKED_ID_DTYPE.itemsize

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(folder)
        fs.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        for file_idx, parts in groupby(
            encode_batches(batches), key=lambda part: part[0]
        ):
            filename = f"{partition_id:08}-{file_idx:05}-{uuid4().hex}.ids"
            with fs.open_output_stream(f"{root}/{filename}") as stream:
                counts = _write_token_file(stream, (part[1:] for part in parts), layout)
            yield pa.RecordBatch.from_pylist([{"file": filename, **counts}])

    # Sort before encoding; otherwise range partition sampling would encode everything twice.
    keyed_texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    sort_cols = asc_nulls_last("key"), xxhash64("text")
    sorted_texts = keyed_texts.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    files = sorted_texts.mapInArrow(
        write_files, "file string, n_documents bigint, n_tokens bigint"
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    null_key = lit(None).cast(keyed_texts.schema["key"].dataType)
    manifest = files.withColumns(
        {"start": start_offset, "key_field": F.struct(null_key.alias(key))}
    )
    manifest.write.parquet(f"{folder}/manifest", mode="errorifexists")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's key, ``start`` (global token offset), ``n_tokens``, ``packed_ids``."""
    folder = folders.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    schema = manifest.select("key_field.*", "start", "n_tokens").schema.add(
        "packed_ids", "binary"
    )
    column_names = schema.names

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(folder)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as stream:
                for keys, offsets, ids in TokenFileReader(stream).documents():
                    packed_ids = from_bytes_and_offsets(
                        ids, (offsets - offsets[0]) * PACKED_ID_DTYPE.itemsize
                    )
                    columns = [
                        keys,
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        packed_ids,
                    ]
                    yield pa.record_batch(columns, column_names)

    files = manifest.select("file", "start").repartition(max(manifest.count(), 1))
    return files.mapInArrow(read_files, schema)


class TokenFileReader:
    """Random-access reader for an open token file."""

    def __init__(self, stream: pa.NativeFile) -> None:
        footer_offset = stream.size() - _FOOTER_BYTES
        footer = stream.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        chunk_index_offset, doc_index_offset, block_ids, plane_bits, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        doc_index = pa.ipc.open_stream(
            stream.read_at(footer_offset - doc_index_offset, doc_index_offset)
        )
        self._keys, token_counts = (
            column.combine_chunks() for column in doc_index.read_all().columns
        )
        self._bounds = np.r_[0, np.cumsum(token_counts.to_numpy())]
        self._frames = np.frombuffer(
            stream.read_at(doc_index_offset - chunk_index_offset, chunk_index_offset),
            "<u8",
        )
        self._stream = stream
        self.layout, self.n_tokens = PlaneLayout(block_ids, plane_bits), int(
            self._bounds[-1]
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``, fetching only the blocks that contain them."""
        if not 0 <= start < end <= self.n_tokens:
            raise IndexError(f"The file has no ids from {start} to {end}.")
        block_size = self.layout.block_ids
        blocks = [
            self._block(idx)
            for idx in range(start // block_size, (end - 1) // block_size + 1)
        ]
        return np.concatenate(blocks)[start % block_size :][: end - start]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as keys, token offsets in the file, and token ids."""
        for row_slice in iter_bounded_slices(np.diff(self._bounds), _IDS_PER_READ):
            offsets = self._bounds[row_slice.start : row_slice.stop + 1]
            yield self._keys[row_slice], offsets, self.read(offsets[0], offsets[-1])

    def _block(self, block_idx: int) -> np.ndarray:
        layout = self.layout
        decompress = zstandard.ZstdDecompressor().decompress
        base, *ends = self._frames[block_idx * layout.planes :][
            : layout.planes + 1
        ].tolist()
        data = self._stream.read_at(ends[-1] - base, base)
        frames = (
            data[start - base : end - base] for start, end in zip([base, *ends], ends)
        )
        planes = np.stack(
            [np.frombuffer(decompress(frame), np.uint8) for frame in frames]
        )
        num_ids = min(layout.block_ids, self.n_tokens - block_idx * layout.block_ids)
        return layout.from_planes(planes, num_ids)


def _write_token_file(
    stream: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, pa.Array]],
    layout: PlaneLayout,
) -> dict[str, int]:
    """Write batches of keys and packed ids, and return the document and token counts."""
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    frame_offsets = [0]
    index_batches = []
    buffered_ids = np.zeros(0, PACKED_ID_DTYPE)

    def write_block(ids: np.ndarray) -> None:
        for plane in layout.to_planes(ids):
            frame_offsets.append(
                frame_offsets[-1] + stream.write(compress(plane.tobytes()))
            )

    for keys, packed_ids in batches:
        data, offsets = to_bytes_and_offsets(packed_ids)
        token_counts = np.diff(offsets).astype(np.int64) // PACKED_ID_DTYPE.itemsize
        index_batches.append(
            pa.record_batch({"key": pa.concat_arrays([keys]), "n_tokens": token_counts})
        )
        buffered_ids = np.concatenate([buffered_ids, data.view(PACKED_ID_DTYPE)])
        while len(buffered_ids) >= layout.block_ids:
            write_block(buffered_ids[: layout.block_ids])
            buffered_ids = buffered_ids[layout.block_ids :]
    if len(buffered_ids):
        write_block(buffered_ids)

    doc_index = pa.Table.from_batches(index_batches)
    doc_index_offset = frame_offsets[-1] + stream.write(
        np.array(frame_offsets, "<u8").tobytes()
    )
    with pa.ipc.new_stream(stream, doc_index.schema) as writer:
        writer.write_table(doc_index)
    footer = (
        frame_offsets[-1],
        doc_index_offset,
        layout.block_ids,
        layout.plane_bits,
        _MAGIC,
    )
    stream.write(struct.pack(_FOOTER_FORMAT, *footer))
    return {
        "n_documents": len(doc_index),
        "n_tokens": int(doc_index["n_tokens"].to_numpy().sum()),
    }


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, which is not percent-encoded."""
    scheme, location = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
