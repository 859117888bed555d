"""Store a corpus as a single stream of token ids in seekable binary files for training jobs.

Tasks write :mod:`hourcast.llm.plane_format` files in parallel, each for a range of document ids.
The Parquet table ``manifest`` is written last and lists each ``file`` with its ``n_ids`` and its
``start`` offset in the stream. Every task attempt uses unique file names, so orphaned files from a
lost executor are never listed or read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from hourcast.llm.batches import (
    WorkerCache,
    to_list_array,
    flatten,
    map_batches,
    chunk_row_ranges,
    split_batches,
)
from hourcast.llm.frames import materialize
from hourcast.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from hourcast.llm.tokenizing import (
    TEXT_BYTES_PER_BATCH,
    library_encoder,
    read_tokenizer_json,
)
from hourcast.storage.folders import Folder

BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 27

_IDS_PER_BATCH = 1 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    plane_bits: int = 8,
    block_ids: int = BLOCK_IDS,
    file_ids: int = FILE_IDS,
) -> None:
    """Tokenize each full text, append ``end_id``, and write a new store ordered by ``doc_id``.

    A null or empty text yields only the end id. Rows are not deduplicated, and ties on ``doc_id``
    are ordered by text hash. Documents never span files, and a file is closed once it has at least
    ``file_ids`` ids. Executors access the folder through PyArrow's file systems.
    """
    spark = docs.sparkSession
    output_folder = Folder(spark, folder)
    if Folder(spark, f"{folder}/manifest").names():
        raise FileExistsError(f"{folder} holds a token store already.")
    definition = read_tokenizer_json(spark, tokenizer_file)
    max_token_id = max(end_id, 1, *Tokenizer.from_str(definition).get_vocab().values())
    layout = PlaneLayout((max_token_id.bit_length() + 7) // 8, plane_bits, block_ids)
    output_folder.create()

    texts = docs.select(col("doc_id").cast("long"), "text")
    sort_keys = "doc_id", xxhash64("text")
    write_partition = partial(
        _write_files,
        encoder=WorkerCache(spark, library_encoder, definition),
        end_id=end_id,
        uri=output_folder.uri(),
        layout=layout,
        file_ids=file_ids,
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files = materialize(
        map_batches(sorted_texts, write_partition, "file string, n_ids long")
    )
    # There is one row per file, and file names sort in stream order.
    start_offset = F.sum("n_ids").over(Window.orderBy("file")) - col("n_ids")
    files.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    The ids are an array or, if ``packed``, bytes of little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    read_partition = partial(
        _read_files, uri=Folder(spark, folder).uri(), packed=packed
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        manifest.repartition(max(manifest.count(), 1)), read_partition, schema
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    encoder: WorkerCache,
    end_id: int,
    uri: str,
    layout: PlaneLayout,
    file_ids: int,
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    batch_iter = split_batches(batches, "text", min(TEXT_BYTES_PER_BATCH, file_ids))
    for file_idx, first_batch in enumerate(batch_iter):
        name = f"ids-{TaskContext.get().partitionId():08}-{file_idx:06}-{uuid.uuid4().hex}.planes"
        with fs.open_output_stream(f"{folder}/{name}") as stream:
            writer = PlaneWriter(stream, layout)
            for batch in chain([first_batch], batch_iter):
                ids, offsets = flatten(encoder.get().encode(batch["text"]))
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                writer.add(batch["doc_id"], terminated_ids, np.diff(offsets) + 1)
                if writer.n_ids >= file_ids:
                    break
            writer.finish()
        yield pa.record_batch({"file": [name], "n_ids": [writer.n_ids]})


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{entry['file']}") as file:
            reader = PlaneReader(file)
            for start, stop in chunk_row_ranges(reader.offsets, _IDS_PER_BATCH):
                offsets = reader.offsets[start : stop + 1]
                ids = reader.ids(offsets[0], offsets[-1])
                columns = {
                    "doc_id": reader.doc_ids[start:stop],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": _split_ids_by_document(ids, offsets - offsets[0], packed),
                }
                yield pa.record_batch(columns)


def _split_ids_by_document(
    ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    if packed:
        return pa.array(
            [part.tobytes() for part in np.split(ids, offsets[1:-1])], pa.binary()
        )
    return to_list_array(ids.astype(np.int32), offsets)
