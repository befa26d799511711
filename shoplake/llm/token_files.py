"""Read and write a tokenized corpus as compact binary files, in ascending ``doc_id`` order.

Each token id is replaced by its corpus-wide frequency rank, so that the 256 most frequent tokens take one
byte, and ranks are encoded with Stream VByte. A folder contains ``tokens-*.svb`` files, whose names sort
in document order, and a Parquet ``manifest`` that is written last and records each file's token offset.

Each file can be decoded independently. All integers are little-endian::

    "SVB1", u32 table size, u32 id of each rank
    frames: u32 documents, u32 tokens, u32 data bytes, u32 CRC-32 of the rest of the frame
            per document: i64 doc_id, u8 doc_id is null, u32 tokens
            control bytes, data bytes
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from shoplake.llm import stream_vbyte
from shoplake.llm.arrays import RaggedArray, iter_slices_by_size
from shoplake.llm.frames import store
from shoplake.llm.task_files import create_output_folder, open_file, publish_file
from shoplake.llm.tokenizing import TOKEN_ID, Vocabulary, select_id_and_text, tokenize
from shoplake.operators.ordering import sort_rows
from shoplake.scratch import disposable_scratch
from shoplake.sources.storage import Storage
from shoplake.sources.tables import read_parquet
from shoplake.tasks import Batches, map_batches, iter_rows, repartition_across_cores

MAGIC = b"SVB1"
FILE_HEADER = "<4sI"
FRAME_HEADER = "<4I"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("tokens", "<u4")])

TOKENS_PER_FRAME = 1 << 18


def write_token_files(docs: DataFrame, vocabulary: Vocabulary, folder: str) -> None:
    """Tokenize all ``docs`` and write them to ``folder``, which must be new or empty.

    A null or empty text is stored as just the end token, and long texts are not truncated. Rows are not
    deduplicated. Null ids sort first, and ties on ``doc_id`` are broken by a hash of the text. Other
    columns are ignored regardless of their names, and an empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    sort_keys = ["doc_id", xxhash64("text")]
    with disposable_scratch(spark):
        sorted_docs = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        tokens = store(
            tokenize(sorted_docs, vocabulary).withColumn(
                "serial", monotonically_increasing_id()
            )
        )
        ranked_ids = _rank_ids_by_frequency(tokens)
        file_stats = map_batches(
            tokens,
            lambda batches: _write_files(batches, ranked_ids, folder),
            "file string, n_docs long, n_tokens long",
        )
        manifest = (
            sort_rows(store(file_stats), ["file"])
            .running(end=(F.sum, col("n_tokens")))
            .rows
        )
        manifest.withColumn("start", col("end") - col("n_tokens")).drop(
            "end"
        ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds the original token ids as little-endian 32-bit integers. A corrupt file raises an error.
    """
    location = Storage(spark).qualify(folder)

    def read_partition(batches: Batches) -> Batches:
        for entry in iter_rows(batches):
            token_offset = entry["start"]
            with open_file(f"{location}/{entry['file']}") as stream:
                for doc_ids, token_ids in read_frames(stream):
                    columns = [
                        doc_ids,
                        token_offset + token_ids.offsets[:-1],
                        token_ids.lengths,
                        token_ids.to_arrow(),
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "start", "n_tokens", "ids"]
                    )
                    token_offset += len(token_ids.values)
            if token_offset != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold the tokens that the manifest lists"
                )

    manifest = repartition_across_cores(read_parquet(spark, f"{folder}/manifest"))
    return map_batches(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_frames(stream: BinaryIO) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Decode one file, frame by frame, into document ids and their token ids."""
    magic, table_size = struct.unpack(
        FILE_HEADER, stream.read(struct.calcsize(FILE_HEADER))
    )
    if magic != MAGIC:
        raise ValueError("not a token file")
    ranked_ids = np.frombuffer(stream.read(table_size * TOKEN_ID.itemsize), TOKEN_ID)
    while header := stream.read(struct.calcsize(FRAME_HEADER)):
        n_docs, n_tokens, data_size, checksum = struct.unpack(FRAME_HEADER, header)
        section_sizes = (
            n_docs * DOCUMENT_DTYPE.itemsize,
            stream_vbyte.count_control_bytes(n_tokens),
            data_size,
        )
        index, control, data = map(stream.read, section_sizes)
        if zlib.crc32(index + control + data) != checksum:
            raise ValueError("a frame of the token file is damaged")
        documents = np.frombuffer(index, DOCUMENT_DTYPE)
        token_ids = ranked_ids.take(stream_vbyte.decode(control, data, n_tokens))
        doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["is_null"].copy())
        yield doc_ids, RaggedArray(token_ids, documents["tokens"].astype(np.int64))


def _rank_ids_by_frequency(tokens: DataFrame) -> np.ndarray:
    """Return the distinct token ids by descending frequency, breaking ties by id. The vocabulary bounds the result size."""

    def count_tokens(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for frame in _split_into_frames(batch):
                counts = np.bincount(
                    RaggedArray.from_arrow(frame["ids"], TOKEN_ID).values,
                    minlength=len(totals),
                )
                counts[: len(totals)] += totals
                totals = counts
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    totals = (
        map_batches(tokens.select("ids"), count_tokens, "id long, uses long")
        .groupBy("id")
        .sum("uses")
        .toArrow()
    )
    token_ids, frequencies = (column.to_numpy() for column in totals.columns)
    return token_ids[np.lexsort((token_ids, -frequencies))].astype(TOKEN_ID)


def _write_files(batches: Batches, ranked_ids: np.ndarray, folder: str) -> Batches:
    """Write one file for each run of consecutive documents, named after the run's first serial number."""
    rank_by_id = np.zeros(int(ranked_ids.max(initial=0)) + 1, TOKEN_ID)
    rank_by_id[ranked_ids] = np.arange(len(ranked_ids))
    for first_serial, frames in groupby(
        _iter_frames_by_run(batches), key=itemgetter(0)
    ):
        file_name = f"tokens-{first_serial:016x}.svb"
        n_docs = 0
        n_tokens = 0
        with publish_file(folder, file_name) as stream:
            stream.write(
                struct.pack(FILE_HEADER, MAGIC, len(ranked_ids)) + ranked_ids.tobytes()
            )
            for _, frame in frames:
                token_ids = RaggedArray.from_arrow(frame["ids"], TOKEN_ID)
                stream.write(
                    _encode_frame(
                        frame["doc_id"],
                        RaggedArray(
                            rank_by_id.take(token_ids.values), token_ids.lengths
                        ),
                    )
                )
                n_docs, n_tokens = n_docs + len(frame), n_tokens + len(token_ids.values)
        yield pa.record_batch(
            {"file": [file_name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        )


def _iter_frames_by_run(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield frames of documents, each keyed by the first serial number of its contiguous run."""
    first_serial = expected_serial = None
    for batch in batches:
        serials = batch["serial"].to_numpy()
        run_starts = np.flatnonzero(np.diff(serials, prepend=-2) != 1).tolist()
        for start, stop in zip(run_starts, [*run_starts[1:], len(serials)]):
            if serials[start] != expected_serial:
                first_serial = int(serials[start])
            expected_serial = serials[stop - 1] + 1
            for frame in _split_into_frames(batch[start:stop]):
                yield first_serial, frame


def _split_into_frames(batch: pa.RecordBatch) -> Batches:
    token_counts = pc.binary_length(batch["ids"]).to_numpy() // TOKEN_ID.itemsize
    return (
        batch[row_slice]
        for row_slice in iter_slices_by_size(token_counts, TOKENS_PER_FRAME)
    )


def _encode_frame(doc_ids: pa.Array, ranks: RaggedArray) -> bytes:
    documents = np.zeros(len(doc_ids), DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents["tokens"] = ranks.lengths
    control, data = stream_vbyte.encode(ranks.values)
    body = documents.tobytes() + control + data
    return (
        struct.pack(
            FRAME_HEADER, len(documents), len(ranks.values), len(data), zlib.crc32(body)
        )
        + body
    )
