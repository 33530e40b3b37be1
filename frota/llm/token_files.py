"""Read and write token ids as Huffman-coded shard files, ordered by document id.

A directory contains the shards and a Parquet ``manifest`` listing each shard's global token offset.
The manifest is written last and lists only files from successful tasks, so orphaned files from a
lost executor are never read. Each shard is self-contained and uses little-endian integers:

    header        magic, tokens per block, vocabulary size, document count, block count
    code lengths  one byte per vocabulary id, from which the canonical Huffman code is derived
    documents     id, non-null id flag and token count of each document
    checkpoints   bit offset of each block in the stream, followed by the end offset
    stream        the codes, most significant bit first; each document starts a new byte and block
"""

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.llm.batches import (
    MIB,
    slice_by_bytes,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    broadcast_lazy_model,
    slice_by_size,
    with_batch_columns,
)
from frota.llm.huffman import MAX_CODE_BITS, HuffmanCode, code_lengths
from frota.llm.tokens import TOKEN_ID, token_count
from frota.settings import shuffle_partitions
from frota.sources.filesystem import FileSystem, escape_glob
from frota.sources.scratch import create_small_dataframe, staged_table

_MAGIC = b"HUFFIDS1"
_HEADER_FORMAT = "<8sIIQQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_CHECKPOINT_DTYPE = np.dtype("<i8")

_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"

# Token ids decoded per batch: enough blocks to vectorize while keeping memory usage low.
_IDS_PER_BATCH = 2**20

# Approximate upper limit on the encoded bytes that one task sorts and writes.
_PART_BYTES = 512 * MIB


def _blocks(n_tokens: np.ndarray, block_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's block offset and each block's token count."""
    offsets = sizes_to_offsets(-(-n_tokens // block_ids))
    sizes = np.full(offsets[-1], block_ids)
    non_empty = n_tokens > 0
    sizes[offsets[1:][non_empty] - 1] = (n_tokens[non_empty] - 1) % block_ids + 1
    return offsets, sizes


def _count_token_ids(docs: DataFrame) -> np.ndarray:
    """Count token id frequencies across the corpus. Each task emits one row per distinct id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in slice_by_bytes(batch[0], 4 * MIB)
        ):
            data, offsets = flatten_bytes(chunk)
            if (offsets % TOKEN_ID.itemsize).any():
                raise ValueError(f"token ids take {TOKEN_ID.itemsize} bytes each")
            if data.view(TOKEN_ID).max(initial=0) >= 2**MAX_CODE_BITS:
                raise ValueError(f"token ids must be below {2**MAX_CODE_BITS}")
            new_counts = np.bincount(data.view(TOKEN_ID), minlength=len(counts))
            new_counts[: len(counts)] += counts
            counts = new_counts
        yield pa.record_batch([counts.nonzero()[0], counts[counts > 0]], ["id", "seen"])

    partial_counts = docs.select("token_ids").mapInArrow(
        count_partition, "id bigint, seen bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(totals["id"].to_numpy().max(initial=0) + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _encode_documents(
    docs: DataFrame, lengths: np.ndarray, block_ids: int
) -> DataFrame:
    """Replace token ids with an encoded ``stream`` and ``checkpoints`` (bit offsets into it)."""
    get_codec = broadcast_lazy_model(docs.sparkSession, HuffmanCode, lengths)

    def encode(token_ids: pa.Array) -> list:
        data, offsets = flatten_bytes(token_ids)
        offsets = offsets // TOKEN_ID.itemsize
        stream, byte_offsets, bit_offsets = get_codec().encode(
            data.view(TOKEN_ID).astype(np.intp), offsets
        )
        block_offsets, block_sizes = _blocks(np.diff(offsets), block_ids)
        doc_bit_offsets = np.repeat(8 * byte_offsets[:-1], np.diff(block_offsets))
        checkpoints = bit_offsets[sizes_to_offsets(block_sizes)[:-1]] - doc_bit_offsets
        return [
            unflatten_bytes(stream, byte_offsets),
            pa.ListArray.from_arrays(block_offsets, checkpoints),
        ]

    schema = "stream binary, checkpoints array<bigint>"
    return with_batch_columns(docs, F.col("token_ids"), encode, schema).drop(
        "token_ids"
    )


def _range_partition_by_id(
    encoded: DataFrame, ids: DataFrame, n_partitions: int
) -> DataFrame:
    """Range-partition and sort by document id, adding the partition index as ``part``.

    Bounds are computed from the ids alone; ``orderBy`` would encode all rows twice to sample them.
    """
    fractions = [i / n_partitions for i in range(1, n_partitions + 1)]
    [quantiles] = ids.agg(
        F.percentile_approx("doc_id", fractions, 10 * n_partitions)
    ).first()
    bounds = np.array((quantiles or [])[:-1], np.int64)

    @F.arrow_udf("int")
    def get_partition_id(doc_ids: pa.Array) -> pa.Array:
        ids_nulls_last = doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        return pa.array(bounds.searchsorted(ids_nulls_last), pa.int32())

    partitioned = encoded.withColumn(
        "part", get_partition_id("doc_id")
    ).repartitionById(n_partitions, "part")
    return partitioned.sortWithinPartitions(
        F.asc_nulls_last("doc_id"), "n_tokens", "stream"
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Buffer encoded documents into tables, flushing each once it reaches ``shard_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["stream"]).to_numpy() + _DOCUMENT_DTYPE.itemsize
        for doc_slice in slice_by_size(sizes, shard_bytes // 4):
            buffer.append(batch[doc_slice])
            buffered_bytes += sizes[doc_slice].sum()
            if buffered_bytes >= shard_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_shard(
    file: pa.NativeFile, docs: pa.Table, lengths: np.ndarray, block_ids: int
) -> None:
    stream, byte_offsets = flatten_bytes(docs["stream"].combine_chunks())
    checkpoints = docs["checkpoints"].combine_chunks()
    starts = (
        checkpoints.flatten().to_numpy()
        + 8 * byte_offsets[checkpoints.value_parent_indices()]
    )
    index = np.empty(len(docs), _DOCUMENT_DTYPE)
    index["doc_id"], index["has_id"] = (
        docs["doc_id"].fill_null(0),
        docs["doc_id"].is_valid(),
    )
    index["n_tokens"] = docs["n_tokens"]
    file.write(
        struct.pack(
            _HEADER_FORMAT, _MAGIC, block_ids, len(lengths), len(index), len(starts)
        )
    )
    for section in (
        lengths,
        index,
        np.append(starts, 8 * len(stream)).astype(_CHECKPOINT_DTYPE),
        stream,
    ):
        file.write(section.view(np.uint8))


def _read_shard(
    file: pa.NativeFile, shard_start: int, token_range: range
) -> Iterator[pa.RecordBatch]:
    """Yield documents that start within ``token_range``, reading and decoding only their blocks."""

    def read_section(dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(file.read(dtype.itemsize * count), dtype, count)

    header = file.read(struct.calcsize(_HEADER_FORMAT))
    magic, block_ids, vocab_size, n_documents, n_blocks = struct.unpack(
        _HEADER_FORMAT, header
    )
    if magic != _MAGIC:
        raise ValueError("not a shard of token ids")
    codec = HuffmanCode(read_section(np.dtype(np.uint8), vocab_size))
    index = read_section(_DOCUMENT_DTYPE, n_documents)
    checkpoints = read_section(_CHECKPOINT_DTYPE, n_blocks + 1)
    block_offsets, block_sizes = _blocks(index["n_tokens"], block_ids)
    starts = shard_start + sizes_to_offsets(index["n_tokens"])[:-1]
    stream_start = file.tell()
    first_doc, end_doc = starts.searchsorted([token_range.start, token_range.stop])
    index = index[first_doc:end_doc]
    starts = starts[first_doc:end_doc]
    block_offsets = block_offsets[first_doc:]
    for doc_slice in slice_by_size(index["n_tokens"], _IDS_PER_BATCH):
        docs = index[doc_slice]
        low = block_offsets[doc_slice.start]
        high = block_offsets[doc_slice.stop]
        file.seek(stream_start + checkpoints[low] // 8)
        stream = read_section(
            np.dtype(np.uint8), (checkpoints[high] - checkpoints[low]) // 8
        )
        token_ids = codec.decode(
            stream, checkpoints[low:high] - checkpoints[low], block_sizes[low:high]
        )
        offsets = sizes_to_offsets(docs["n_tokens"]) * TOKEN_ID.itemsize
        columns = {
            "doc_id": pa.array(docs["doc_id"].copy(), mask=~docs["has_id"]),
            "start": starts[doc_slice],
            "n_tokens": docs["n_tokens"].copy(),
            "token_ids": unflatten_bytes(token_ids.astype(TOKEN_ID), offsets).cast(
                pa.binary()
            ),
        }
        yield pa.record_batch(columns)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    *,
    end_id: int | None = None,
    max_bits: int = 18,
    block_ids: int = 256,
    shard_bytes: int = 64 * MIB,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> None:
    """Write each document's token ids, followed by ``end_id`` if given, to a new directory.

    All shards share one Huffman code, built from corpus-wide token frequencies with code lengths
    limited to ``max_bits``. Documents are encoded before sorting, so only compressed data is
    shuffled. A checkpoint every ``block_ids`` tokens marks a position where decoding can start.

    Null document ids sort last. Documents with duplicate ids are all written, ordered by token
    count and then by encoded bytes. Null token ids are treated as empty, documents are never split
    across shards, and empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, output_dir)
    if filesystem.children(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    filesystem.make_folder(output_dir)
    uri = filesystem.qualified(output_dir)

    end_token = b"" if end_id is None else np.array([end_id], TOKEN_ID).tobytes()
    token_ids = F.concat(F.coalesce(ids_column, F.lit(b"")), F.lit(end_token)).alias(
        "token_ids"
    )
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), token_ids)
    docs = staged_table(
        docs.withColumn("n_tokens", token_count("token_ids")), compression="zstd"
    )
    counts = _count_token_ids(docs)
    lengths = code_lengths(counts, max_bits)
    n_partitions = max(
        shuffle_partitions(spark), int(counts @ lengths) // 8 // _PART_BYTES + 1
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (arrow_fs, path), attempt_id, start = (
            fs.FileSystem.from_uri(uri),
            uuid.uuid4().hex,
            0,
        )
        for shard_index, shard in enumerate(_iter_shards(batches, shard_bytes)):
            partition_id = shard["part"][0].as_py()
            n_tokens = pc.sum(shard["n_tokens"]).as_py()
            filename = f"tokens-{partition_id:06d}-{shard_index:04d}-{attempt_id}.huff"
            with arrow_fs.open_output_stream(f"{path}/{filename}") as file:
                _write_shard(file, shard, lengths, block_ids)
            entry = {
                "file": filename,
                "start": start,
                "n_tokens": n_tokens,
                "n_documents": len(shard),
            }
            yield pa.RecordBatch.from_pylist([entry | {"part": partition_id}])
            start += n_tokens

    sorted_docs = _range_partition_by_id(
        _encode_documents(docs, lengths, block_ids), docs, n_partitions
    )
    shards = staged_table(
        sorted_docs.mapInArrow(write_partition, f"{_MANIFEST_SCHEMA}, part bigint")
    )
    _with_global_starts(shards).write.parquet(f"{output_dir}/manifest")


def _with_global_starts(shards: DataFrame) -> DataFrame:
    """Convert partition-relative shard offsets to global ones, collecting one sum per partition."""
    totals = (
        shards.groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
        .sort_by("part")
    )
    offset_rows = zip(
        totals["part"].to_pylist(), sizes_to_offsets(totals["size"].to_numpy()).tolist()
    )
    offsets = create_small_dataframe(
        shards.sparkSession, offset_rows, "part bigint, earlier bigint"
    )
    joined = shards.join(F.broadcast(offsets), "part")
    return joined.withColumn("start", F.col("start") + F.col("earlier")).drop(
        "part", "earlier"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, token_range: range = range(2**62)
) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. Pass ``token_range`` to read only documents
    that start in that range, for example when resuming training.
    """
    uri = FileSystem(spark, input_dir).qualified(input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = fs.FileSystem.from_uri(uri)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with arrow_fs.open_input_file(f"{path}/{shard['file']}") as file:
                yield from _read_shard(file, shard["start"], token_range)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob(f"{input_dir}/manifest")
    )
    shard_start = F.col("start")
    shard_end = F.col("start") + F.col("n_tokens")
    matching_shards = manifest.filter(
        (shard_start < token_range.stop) & (shard_end >= token_range.start)
    )
    return matching_shards.repartitionByRange(
        max(matching_shards.count(), 1), "file"
    ).mapInArrow(read_shards, _DOCUMENTS_SCHEMA)
