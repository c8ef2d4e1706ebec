"""Read and write a tokenized corpus as seekable Zstandard files, with one frame per document.

The folder contains ``tokens-*.zst`` files, whose names sort in document order, and a Parquet
``index`` that maps each document to its file and frame. Each task attempt writes uniquely named
files, and Spark commits the index rows of only one attempt. The index therefore acts as a manifest,
and orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_list
from pyspark.sql.pandas.types import from_arrow_schema

from wellspark.llm.arrays import slice_by_size
from wellspark.llm.bpe import TOKEN_ID_DTYPE, Codec, broadcast_tokenizer, load_codec
from wellspark.llm.documents import keyed
from wellspark.llm.seekable import SeekableReader, SeekableWriter
from wellspark.llm.workers import SLICE_BYTES, prepare_workers, rebatch_by_size
from wellspark.sources import files

TARGET_FILE_BYTES = 512 << 20
DOCUMENTS_PER_FILE = 500_000

INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "file": pa.string(),
        "frame": pa.int32(),
        "n_tokens": pa.int64(),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _encode_documents(
    batches: Iterable[pa.RecordBatch], codec: Codec
) -> Iterator[tuple[int | None, bytes]]:
    for batch in rebatch_by_size(batches, "text"):
        yield from zip(
            batch["doc_id"].to_pylist(), codec.encode(batch["text"]).to_pylist()
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Tokenize each text, append ``eos_id`` and write the token ids in ascending ``doc_id`` order.

    The folder must be new or empty, and on a filesystem that PyArrow can open from the executors.
    Token ids are stored as uint16 if they all fit, and as uint32 otherwise.

    Every row gets a frame, including duplicates. A null or empty text produces only the EOS token.
    Document ids must be integers; nulls sort last, and ties are broken by text hash. Other columns
    are ignored. Empty input produces an empty index and no token files.
    """
    spark = docs.sparkSession
    if files.list_names(spark, folder):
        raise ValueError(f"{folder} is not empty")
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    uri = files.qualify_path(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(tokenizer.value)
        id_dtype = "<u2" if max(codec.vocabulary_size - 1, eos_id) < 2**16 else "<u4"
        fs, path = _resolve_filesystem(uri)
        encoded_docs = _encode_documents(batches, codec)
        for file_index, first_doc in enumerate(encoded_docs):
            filename = f"tokens-{TaskContext.get().partitionId():07}-{file_index:05}-{uuid.uuid4().hex}.zst"
            doc_ids, lengths = [], []
            with fs.open_output_stream(
                f"{path}/{filename}", None, SLICE_BYTES
            ) as stream:
                writer = SeekableWriter(stream)
                for doc_id, encoded in chain([first_doc], encoded_docs):
                    token_ids = np.frombuffer(encoded + eos_bytes, TOKEN_ID_DTYPE)
                    writer.add(token_ids.astype(id_dtype).tobytes())
                    doc_ids.append(doc_id)
                    lengths.append(len(token_ids))
                    if (
                        stream.tell() >= file_bytes
                        or len(lengths) == DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish({"id_type": id_dtype, "doc_ids": doc_ids})
            yield pa.record_batch(
                [doc_ids, [filename] * len(lengths), range(len(lengths)), lengths],
                INDEX_SCHEMA,
            )

    prepare_workers(spark)
    files.make_folder(spark, folder)
    sort_cols = (asc_nulls_last("doc_id"), "text_hash")
    sorted_df = (
        keyed(docs).repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    )
    sorted_df.mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")


def _read_frames(
    reader: SeekableReader, file_start: int, frames: list[int] | None
) -> Iterator[pa.RecordBatch]:
    doc_ids = reader.description["doc_ids"]
    id_dtype = np.dtype(reader.description["id_type"])
    offsets = reader.content_offsets // id_dtype.itemsize
    frame_indices = np.arange(len(doc_ids)) if frames is None else np.sort(frames)
    lengths = np.diff(offsets)[frame_indices]
    for chunk in slice_by_size(lengths * TOKEN_ID_DTYPE.itemsize, SLICE_BYTES):
        token_arrays = (
            np.frombuffer(reader.read(frame), id_dtype)
            for frame in frame_indices[chunk]
        )
        columns = [
            [doc_ids[frame] for frame in frame_indices[chunk]],
            file_start + offsets[frame_indices[chunk]],
            lengths[chunk],
            [token_ids.astype(TOKEN_ID_DTYPE).tobytes() for token_ids in token_arrays],
        ]
        yield pa.record_batch(columns, DOCUMENT_SCHEMA)


def read_token_files(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read token files into a DataFrame of ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus, and ``token_ids`` holds little-endian
    uint32 values. If ``doc_ids_df`` is given, only the frames of those documents are decompressed;
    null and unknown ids are ignored. A corrupt frame fails the job.
    """
    uri = files.qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        for task in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{task['file']}") as file:
                yield from _read_frames(
                    SeekableReader(file), task["start"], task.get("frames")
                )

    prepare_workers(spark)
    index_df = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    # The unpartitioned window is cheap because its input has only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    file_totals_df = index_df.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    tasks_df = file_totals_df.select("file", start_offset.alias("start"))
    if doc_ids_df is not None:
        selected_df = index_df.join(doc_ids_df.select("doc_id").distinct(), "doc_id")
        frames_df = selected_df.groupBy("file").agg(
            collect_list("frame").alias("frames")
        )
        tasks_df = tasks_df.join(frames_df, "file")
    # Each row represents a whole file, so set the partition count to prevent AQE from coalescing.
    partitioned_df = tasks_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file"
    )
    return partitioned_df.mapInArrow(read_partition, from_arrow_schema(DOCUMENT_SCHEMA))
