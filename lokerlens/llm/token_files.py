"""Store token ids as binary files of zstandard-compressed byte or bit planes, with a chunk index.

A token folder contains::

    data/*.planes   the ids of consecutive documents, split into blocks of ``block_ids``
    index/          a Parquet table with one row per file

A block is transposed so that plane k has the k-th byte (or bit) of all its ids, and each plane is
one zstandard frame. High-order planes are nearly constant and compress well. A file's index row
records its frame end offsets and its documents, so any range of ids can be read with one seek.

Each task attempt writes uniquely named files, which become visible only through the index that
Spark commits. Orphaned files from a lost executor are therefore never read.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from lokerlens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    split_by_weight,
)
from lokerlens.llm.documents import document_id, normalized_text
from lokerlens.llm.tokenization import ID_TYPE, TextEncoder
from lokerlens.llm.workspace import write_table
from lokerlens.operators.ordered import running_total
from lokerlens.sources import filesystem

_INDEX_SCHEMA = (
    "shard bigint, part bigint, file string, n_ids bigint, planes string, block_ids bigint, "
    "id_bits bigint, frame_ends array<bigint>, doc_ids array<bigint>, doc_lengths array<bigint>"
)
_BITS_PER_PLANE = {"bit": 1, "byte": 8}
_IDS_PER_READ = 1 << 21


@dataclass(frozen=True)
class PlaneLayout:
    """A token file's layout: the plane type ("byte" or "bit"), ids per block and bits per id."""

    planes: str
    block_ids: int
    id_bits: int

    @property
    def shifts(self) -> range:
        """The bit offset of each plane."""
        return range(0, self.id_bits, _BITS_PER_PLANE[self.planes])

    def encode(self, ids: np.ndarray, level: int) -> list[bytes]:
        """Compress each plane of each block and return the frames in file order."""
        compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        frames = []
        for start in range(0, len(ids), self.block_ids):
            for shift in self.shifts:
                plane = (ids[start : start + self.block_ids] >> shift).astype(np.uint8)
                packed = np.packbits(plane & 1) if self.planes == "bit" else plane
                frames.append(compressor.compress(packed))
        return frames

    def read(
        self, file: pa.NativeFile, frame_ends: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, reading only the overlapping blocks."""
        start_block = start // self.block_ids
        stop_block = -(-stop // self.block_ids)
        n_planes = len(self.shifts)
        frame_offsets = np.append(0, frame_ends)[
            start_block * n_planes : stop_block * n_planes + 1
        ]
        compressed = memoryview(
            file.read_at(frame_offsets[-1] - frame_offsets[0], frame_offsets[0])
        )
        frame_offsets -= frame_offsets[0]
        decompressor = zstandard.ZstdDecompressor()
        blocks = np.zeros((stop_block - start_block, self.block_ids), ID_TYPE)
        for frame in range(len(frame_offsets) - 1):
            block_index, plane_index = divmod(frame, n_planes)
            packed = decompressor.decompress(
                compressed[frame_offsets[frame] : frame_offsets[frame + 1]]
            )
            plane = np.frombuffer(packed, np.uint8)
            if self.planes == "bit":
                plane = np.unpackbits(plane)[: self.block_ids]
            blocks[block_index, : len(plane)] |= (
                plane.astype(ID_TYPE) << self.shifts[plane_index]
            )
        return blocks.ravel()[
            start - start_block * self.block_ids : stop - start_block * self.block_ids
        ]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    planes: str = "byte",
    block_ids: int = 1 << 16,
    ids_per_file: int = 1 << 23,
    level: int = 3,
) -> DataFrame:
    """Tokenize ``docs``, write their token ids in ascending doc_id order, and return the index.

    Every document ends with ``end_id``; an empty or null text yields only that token. Null doc_ids
    sort first, ties are broken by text hash, and duplicate rows are preserved. The writer rolls
    over to a new file after the batch that reaches ``ids_per_file``; no document spans two files.
    ``folder`` must not already contain an index and must be accessible to executors via PyArrow.
    """
    if planes not in _BITS_PER_PLANE:
        raise ValueError(
            f"planes must be one of {sorted(_BITS_PER_PLANE)}, not {planes!r}"
        )
    spark = docs.sparkSession
    encoder = TextEncoder(spark, tokenizer_path, end_id)
    data_uri = filesystem.qualify_path(spark, f"{folder}/data")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, data_folder = _resolve_filesystem(data_uri)
        fs.create_dir(data_folder)
        shard = TaskContext.get().partitionId()
        for part, batch in enumerate(
            _rebatch_by_file(encoder.encode_batches(batches), ids_per_file)
        ):
            data, doc_offsets = flatten_bytes(batch["ids"])
            ids = data.view(ID_TYPE)
            layout = PlaneLayout(planes, block_ids, max(1, int(ids.max()).bit_length()))
            frames = layout.encode(ids, level)
            file_name = f"{shard:06d}-{part:04d}-{uuid.uuid4().hex}.planes"
            with fs.open_output_stream(f"{data_folder}/{file_name}") as file:
                file.writelines(frames)
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "part": [part],
                    "file": [file_name],
                    "n_ids": [len(ids)],
                    "planes": [planes],
                    "block_ids": [block_ids],
                    "id_bits": [layout.id_bits],
                    "frame_ends": to_list_array(
                        np.cumsum([len(frame) for frame in frames])
                    ),
                    "doc_ids": to_list_array(batch["doc_id"]),
                    "doc_lengths": to_list_array(
                        np.diff(doc_offsets) // ID_TYPE.itemsize
                    ),
                }
            )

    # Sort before tokenizing, because range partitioning evaluates its input twice (once to sample).
    sort_keys = ("doc_id", "text_hash")
    texts = docs.select(document_id(), normalized_text()).withColumn(
        "text_hash", xxhash64("text")
    )
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("text_hash")
    )
    return write_table(shards.mapInArrow(write_shard, _INDEX_SCHEMA), f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a token folder into one (doc_id, start, n_tokens, ids) row per document.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned
    32-bit integers. A corrupt frame fails its checksum, which fails the job.
    """
    data_uri = filesystem.qualify_path(spark, f"{folder}/data")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, data_folder = _resolve_filesystem(data_uri)
        for batch in batches:
            for entry in batch.to_struct_array():
                with fs.open_input_file(f"{data_folder}/{entry['file']}") as file:
                    yield from _read_documents(file, entry.as_py())

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    keyed_index = index.withColumn("stream", lit(0))
    files = running_total(keyed_index, ["stream"], ["shard", "part"], col("n_ids"))
    # Index rows are tiny compared to their files, so index size must not determine read parallelism.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(n_partitions, "shard", "part").mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _rebatch_by_file(
    batches: Iterator[pa.RecordBatch], ids_per_file: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered_ids = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_ids += batch["ids"].total_values_length // ID_TYPE.itemsize
        if n_buffered_ids >= ids_per_file:
            file_batch = pa.concat_batches(buffer)
            buffer = []
            n_buffered_ids = 0
            yield file_batch
    if buffer:
        yield pa.concat_batches(buffer)


def _read_documents(file: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
    layout = PlaneLayout(entry["planes"], entry["block_ids"], entry["id_bits"])
    frame_ends = np.array(entry["frame_ends"])
    lengths = np.array(entry["doc_lengths"])
    doc_offsets = lengths_to_offsets(lengths)
    for start, stop in split_by_weight(lengths, _IDS_PER_READ):
        ids = layout.read(file, frame_ends, doc_offsets[start], doc_offsets[stop])
        yield pa.record_batch(
            {
                "doc_id": pa.array(entry["doc_ids"][start:stop], pa.int64()),
                "start": entry["preceding"] + doc_offsets[start:stop],
                "n_tokens": lengths[start:stop],
                "ids": to_binary_array(
                    ids, doc_offsets[start : stop + 1] - doc_offsets[start]
                ),
            }
        )
