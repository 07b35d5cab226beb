"""Read and write a corpus as binary files of token ids, in ascending ``doc_id`` order.

A folder contains one ``.s8b`` file per task and a Parquet ``manifest`` of the segments in those files. A segment is
``MAGIC`` followed by four Simple-8b streams: the ``doc_id`` null mask, ``doc_id`` deltas, document lengths and
token ids. Each task attempt writes its own file, and the manifest, written last, lists only the files from attempts
that Spark accepted. A lost executor can therefore leave an orphan file but cannot corrupt the corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from lakeload.llm import simple8b
from lakeload.llm.arrays import limit_batch_bytes, lengths_to_offsets, to_binary
from lakeload.llm.corpus import select_text_columns
from lakeload.llm.offsets import with_offsets
from lakeload.llm.tokens import ID_TYPE, Vocabulary
from lakeload.llm.workers import ship_library
from lakeload.session import pin
from lakeload.storage import folders

MAGIC = b"S8BTOK01"
SEGMENT_TEXT_BYTES = 4 << 20

_MANIFEST_SCHEMA = "file string, part bigint, position bigint, size bigint, crc32 bigint, n_docs bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_SEGMENTS_PER_TASK = 8


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    segment_bytes: int = SEGMENT_TEXT_BYTES,
) -> None:
    """Tokenize each text and write the ids to ``folder``, which must be a new path that PyArrow can access.

    Null and empty texts are encoded as just the end-of-document token. Rows with a null ``doc_id`` sort first. Rows
    with duplicate ids are all written, ordered by text hash. Each segment covers about ``segment_bytes`` of text.
    """
    spark = docs.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_text_columns(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_file, vocabulary, folders.to_uri(spark, folder), segment_bytes
    )
    segments_df = pin(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    manifest, _ = with_offsets(
        segments_df, ["part", "position"], {"start": col("n_tokens")}
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A segment that fails its checksum raises an error.
    """
    ship_library(spark)
    manifest = spark.read.parquet(f"{folder}/manifest")
    num_tasks = max(
        spark.sparkContext.defaultParallelism, manifest.count() // _SEGMENTS_PER_TASK
    )
    return manifest.repartition(num_tasks).mapInArrow(
        partial(_read_segments, folders.to_uri(spark, folder)), _DOCUMENTS_SCHEMA
    )


def encode_segment(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    """Encode documents as a segment. Deltas wrap around, so a negative or very large first id becomes an escape."""
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8)
    deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0).view(np.uint64)
    streams = [
        simple8b.encode(values)
        for values in (null_mask, deltas, np.diff(offsets).astype(np.uint64), token_ids)
    ]
    return b"".join([MAGIC, *streams])


def decode_segment(segment: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a segment into document ids, token ids and offsets. The inverse of ``encode_segment``."""
    if not segment.startswith(MAGIC):
        raise ValueError("This is not a segment of a token file.")
    *metadata_streams, token_stream = simple8b.split_streams(
        np.frombuffer(segment, simple8b.WORD, offset=len(MAGIC))
    )
    null_mask, deltas, lengths = map(simple8b.decode, metadata_streams)
    doc_ids = pa.array(np.cumsum(deltas).view(np.int64), mask=null_mask.astype(bool))
    return (
        doc_ids,
        simple8b.decode(token_stream, dtype=ID_TYPE),
        lengths_to_offsets(lengths),
    )


def _open_store(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_file(
    vocabulary: Vocabulary,
    folder: str,
    segment_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a token file and yield its manifest entries."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, path = _open_store(folder)
    fs.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.s8b"
    entries = []
    with fs.open_output_stream(f"{path}/{file_name}") as file:
        for batch in limit_batch_bytes(chain([first_batch], batches), segment_bytes):
            token_ids, offsets = vocabulary.encode(batch["text"])
            segment = encode_segment(batch["doc_id"], token_ids, offsets)
            location = {
                "file": file_name,
                "part": partition_id,
                "position": file.tell(),
                "size": len(segment),
            }
            entries.append(
                location
                | {
                    "crc32": zlib.crc32(segment),
                    "n_docs": len(batch),
                    "n_tokens": len(token_ids),
                }
            )
            file.write(segment)
    yield pa.RecordBatch.from_pylist(entries)


def _read_segments(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _open_store(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            segment = file.read_at(entry["size"], entry["position"])
        if zlib.crc32(segment) != entry["crc32"]:
            raise ValueError(
                f"{entry['file']} is damaged after byte {entry['position']}."
            )
        doc_ids, token_ids, offsets = decode_segment(segment)
        columns = [
            doc_ids,
            entry["start"] + offsets[:-1],
            np.diff(offsets),
            to_binary(token_ids, offsets),
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
