"""Read and write a tokenised corpus as Simple-8b encoded shard files, ordered by document id.

Each ``shards/*.s8b`` file is a sequence of *segments*, each holding a bounded number of complete documents. A segment
consists of ``MAGIC``, the element count of each of its ``SECTIONS`` as a 64-bit integer, and the sections themselves,
each padded to a multiple of eight bytes. All numbers are little-endian.

``manifest/`` is a Parquet table with one row per segment: its ``file``, byte ``offset`` and ``size``, its ``n_tokens``,
and ``start``, its global token offset. The manifest is written last, and only the files it lists belong to the corpus.
Each task attempt writes to a unique file name, so a lost executor leaves at worst an orphan file.
"""

import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from peakcast.files import FileSystemClient
from peakcast.llm.batches import split_batches_by_bytes, to_id_lists, lengths_to_offsets
from peakcast.llm.frames import cache_per_worker, resolve_folder_uri
from peakcast.llm.simple8b import PackedIds, pack, unpack
from peakcast.llm.tokenizing import TextEncoder
from peakcast.scratch import materialized

MAGIC = b"S8BSEG01"
SECTIONS = {
    "doc_ids": "<i8",
    "lacks_id": "?",
    "n_tokens": "<u4",
    "word_offsets": "<u4",
    "escape_offsets": "<u4",
    "words": "<u8",
    "escapes": "<u4",
}

_SEGMENT_INDEX_SCHEMA = "shard bigint, file string, offset bigint, size bigint, n_tokens bigint, start bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenise each document in full, append ``end_id``, and write the ids to a new folder shared by all executors.

    Null text is treated as empty and produces only ``end_id``. Rows are not deduplicated. Null document ids sort first,
    and ties are broken by a hash of the text. If ``shards`` is not set, Spark chooses the number of partitions.
    """
    if FileSystemClient(docs.sparkSession, folder).exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    location = resolve_folder_uri(docs.sparkSession, f"{folder}/shards", create=True)
    text = make_valid_utf8(coalesce("text", lit("")))
    df = docs.select(
        col("doc_id").cast("bigint"), text.alias("text"), xxhash64("text").alias("tie")
    )
    partitioned = (
        df.repartitionByRange(shards, "doc_id", "tie")
        if shards
        else df.repartitionByRange("doc_id", "tie")
    )
    get_encoder = cache_per_worker(
        docs.sparkSession, TextEncoder, Path(tokenizer_path).read_text("utf-8")
    )
    write = partial(_write_shard, get_encoder, location, end_id)
    with materialized(
        partitioned.sortWithinPartitions("doc_id", "tie").mapInArrow(
            write, _SEGMENT_INDEX_SCHEMA
        )
    ) as segments:
        # The unpartitioned window is safe because its input has only one row per shard.
        shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        shard_totals = segments.groupBy("shard").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        with_offsets = segments.join(
            shard_totals.select("shard", shard_offset.alias("earlier")), "shard"
        )
        manifest = with_offsets.withColumn("start", col("start") + col("earlier")).drop(
            "earlier"
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read the corpus as one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optional ``ids``.

    ``start`` is the document's global token offset. The checksum covers the ids as little-endian 32-bit integers.
    """
    segments = spark.read.parquet(f"{folder}/manifest").repartition(
        spark.sparkContext.defaultParallelism * 4
    )
    schema = _DOCUMENT_SCHEMA + (", ids array<int>" if with_ids else "")
    return segments.mapInArrow(
        partial(
            _read_segments, resolve_folder_uri(spark, f"{folder}/shards"), with_ids
        ),
        schema,
    )


def _write_shard(
    get_encoder: Callable[[], TextEncoder],
    location: str,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = split_batches_by_bytes(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder = get_encoder()
    shard = TaskContext.get().partitionId()
    fs, folder = FileSystem.from_uri(location)
    file_name = f"{shard:06d}-{uuid.uuid4().hex}.s8b"
    entries = []
    token_offset = 0
    with fs.open_output_stream(f"{folder}/{file_name}") as file:
        for chunk in chain([first_chunk], chunks):
            encoded = encoder.encode(chunk["text"])
            lengths = np.diff(encoded.offsets.to_numpy())
            ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id)
            entry = {"shard": shard, "file": file_name, "offset": file.tell()}
            size = file.write(encode_segment(chunk["doc_id"], lengths + 1, ids))
            entries.append(
                entry | {"size": size, "n_tokens": len(ids), "start": token_offset}
            )
            token_offset += len(ids)
    yield pa.RecordBatch.from_pylist(entries)


def _read_segments(
    location: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(location)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{entry['file']}") as file:
            doc_ids, lengths, ids = decode_segment(
                file.read_at(entry["size"], entry["offset"])
            )
        offsets = lengths_to_offsets(lengths)
        documents = pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(tokens)
                    for tokens in np.split(ids.astype("<u4", copy=False), offsets[1:-1])
                ],
            }
        )
        yield (
            documents.append_column("ids", to_id_lists(ids, offsets))
            if with_ids
            else documents
        )


def encode_segment(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialise documents into a segment. ``lengths`` holds the token count of each document."""
    arrays = (doc_ids.fill_null(0), doc_ids.is_null(), lengths, *pack(ids))
    sections = (
        np.asarray(values).astype(dtype).tobytes()
        for values, dtype in zip(arrays, SECTIONS.values())
    )
    header = MAGIC + np.array([len(values) for values in arrays], "<u8").tobytes()
    return header + b"".join(section + bytes(-len(section) % 8) for section in sections)


def decode_segment(segment: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialise the output of ``encode_segment`` into document ids, token counts and token ids."""
    if not segment.startswith(MAGIC):
        raise ValueError("not a segment of token ids")
    sections = []
    offset = len(MAGIC) + 8 * len(SECTIONS)
    for count, dtype in zip(
        np.frombuffer(segment, "<u8", len(SECTIONS), len(MAGIC)).tolist(),
        SECTIONS.values(),
    ):
        sections.append(np.frombuffer(segment, dtype, count, offset))
        offset += sections[-1].nbytes + -sections[-1].nbytes % 8
    doc_ids, null_mask, lengths, *packed = sections
    return pa.array(doc_ids, mask=null_mask), lengths, unpack(PackedIds(*packed))
