"""Split CSV files of any size into records in parallel, preserving their exact bytes.

Lines end in LF or CRLF. Lines are merged into a multiline record only if together they form valid CSV
with the expected field count. Any other line is its own record, so an unclosed quote affects only
that line. Spark's CSV reader can split a file only if no field contains a line break.

A multiline record spans from a line with an odd number of quotes to the next such line, so the only
parser state a task needs is whether its split starts inside a record. A first pass computes each
split's end state for both start states, and a window over those few rows resolves the actual states.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lag,
    last,
    least,
    lit,
    regexp_replace,
    sequence,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType

from shoplake.functions.columns import sum_or_zero
from shoplake.functions.csv_text import BYTE_ORDER_MARK
from shoplake.schemas import build_schema
from shoplake.scratch import materialize
from shoplake.sources.tables import literal_table
from shoplake.sources.task_storage import COMPRESSION_CODECS, open_content
from shoplake.tasks import (
    FILES_PER_TASK,
    Batches,
    map_batches,
    iter_rows,
    file_task_weight,
)

RECORDS = "path string, file_bytes bigint, line_no bigint, offset bigint, is_first boolean, record binary"

# A task buffers one block at a time. Only a compressed file's single split can span multiple blocks.
BLOCK_BYTES = 32 << 20
TO_THE_END = 2**63 - 1

_ENDINGS = "path string, length long, start long, stop long, lines long, from_outside boolean, from_inside boolean"

_FIELD = rb'(?:"[^"]*(?:""[^"]*)*"|[^",\r\n]*)'
_RECORD = re.compile(rb"%b(?:,%b)*(?:\r?\n)?" % (_FIELD, _FIELD))
_QUOTED = re.compile(rb'"[^"]*"')


def read_records(
    spark: SparkSession, paths: str | list[str], fields: int | None = None
) -> DataFrame:
    """Read every record at ``paths``, including empty lines, into the ``RECORDS`` schema.

    ``record`` is the content without its final line terminator, ``line_no`` its 1-based starting line,
    and ``offset`` its starting byte. ``is_first`` marks each file's first non-empty record. A byte
    order mark is skipped. ``fields`` is the expected field count of multiline records; if omitted, any
    count is accepted. As usual in Spark, files starting with ``_`` or ``.`` are ignored as metadata,
    and compressed files are not splittable.
    """
    files_df = _list_files(spark, paths)
    file_count, total_bytes, max_file_bytes = files_df.agg(
        count("*"), sum_or_zero("length"), zeroifnull(F.max("length"))
    ).first()
    split_size, num_tasks = _compute_split_size(spark, total_bytes)
    is_compressed = concat(lit("."), substring_index("path", ".", -1)).isin(
        *COMPRESSION_CODECS
    )
    step = when(is_compressed, TO_THE_END).otherwise(split_size)
    start_offsets = explode(sequence(lit(0), col("length") - 1, step))
    splits_df = files_df.withColumn("start", start_offsets).withColumn(
        "stop", col("start") + step
    )
    if max_file_bytes > split_size:
        end_states_df = map_batches(
            splits_df.repartition(num_tasks),
            partial(_compute_end_states, fields),
            _ENDINGS,
        )
        splits_df = materialize(_with_start_states(end_states_df)).repartition(
            num_tasks
        )
    else:
        # Every split is a whole file, so the first pass can be skipped.
        splits_df = splits_df.withColumns(
            {"lines_before": lit(0), "inside": lit(False)}
        )
    if file_count > spark.sparkContext.defaultParallelism:
        splits_df = _assign_splits_to_tasks(splits_df)
    return map_batches(splits_df, partial(_read_splits, fields), RECORDS)


def _list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """List each file's ``path`` and ``length``.

    Spark partitions this scan as if it read the file contents, so the result is coalesced.
    """
    df = spark.read.format("binaryFile").load(paths).select("path", "length")
    return df.coalesce(
        max(
            df.rdd.getNumPartitions() // FILES_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )
    )


def _assign_splits_to_tasks(splits_df: DataFrame) -> DataFrame:
    """Pack splits into tasks sequentially, in directory order.

    Each task touches few directories, while a large directory is still spread across tasks.
    One row per directory is collected to the driver.
    """
    weight = file_task_weight(least("stop", "length") - col("start"))
    weighted_df = splits_df.withColumns(
        {"folder": regexp_replace("path", "/[^/]*$", ""), "share": weight}
    )
    dir_weights = dict(sorted(weighted_df.groupBy("folder").sum("share").collect()))
    *offsets, total_weight = accumulate(dir_weights.values(), initial=0.0)
    offsets_df = literal_table(
        splits_df.sparkSession,
        zip(dir_weights, offsets),
        build_schema(folder=StringType(), first=DoubleType()),
    )
    dir_window = Window.partitionBy("folder").orderBy("path", "start")
    task_id = (col("first") + F.sum("share").over(dir_window) - col("share")).cast(
        "int"
    )
    assigned_df = weighted_df.join(broadcast(offsets_df), "folder").withColumn(
        "task", task_id
    )
    return assigned_df.repartitionById(math.ceil(total_weight), col("task")).select(
        *splits_df.columns
    )


def _compute_split_size(spark: SparkSession, total: int) -> tuple[int, int]:
    """Return the split size and task count for ``total`` bytes, following Spark's file scan settings and formula."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = max(
        sql_conf.filesOpenCostInBytes(),
        total // spark.sparkContext.defaultParallelism,
        1,
    )
    bytes_per_task = min(bytes_per_core, BLOCK_BYTES)
    return min(bytes_per_task, sql_conf.filesMaxPartitionBytes()), math.ceil(
        total / bytes_per_task
    )


def _with_start_states(end_states_df: DataFrame) -> DataFrame:
    """Add each split's ``lines_before`` and whether it starts ``inside`` a record.

    A split either resets the parser state to a fixed value, preserves it, or flips it. Its end state
    is therefore the value of the most recent reset, inverted once for each flip since.
    """
    file_window = Window.partitionBy("path").orderBy("start")
    outside = col("from_outside")
    inside = col("from_inside")
    last_reset = last(
        when(outside == inside, outside.cast("int") + col("flips")), ignorenulls=True
    )
    return (
        end_states_df.withColumn("flips", count_if(outside & ~inside).over(file_window))
        .withColumn(
            "ends_inside",
            (coalesce(last_reset.over(file_window), lit(0)) + col("flips")) % 2 == 1,
        )
        .withColumn("inside", lag("ends_inside", 1, False).over(file_window))
        .withColumn("lines_before", F.sum("lines").over(file_window) - col("lines"))
    )


def _compute_end_states(fields: int | None, batches: Batches) -> Batches:
    for split in iter_rows(batches):
        end_state = {"lines": 0, "from_outside": False, "from_inside": True}
        has_next_split = split["stop"] < split["length"]
        for block in _iter_blocks(split, fields) if has_next_split else ():
            end_state = dict(
                zip(
                    end_state,
                    [
                        block.lines,
                        block.join(False).ends_inside,
                        block.join(True).ends_inside,
                    ],
                )
            )
        yield pa.RecordBatch.from_pylist([split | end_state])


def _read_splits(fields: int | None, batches: Batches) -> Batches:
    for split in iter_rows(batches):
        lines_before = split["lines_before"]
        first_record_pending = split["start"] == 0
        for block in _iter_blocks(split, fields):
            start_lines, records = block.take_records(block.join(split["inside"]))
            non_empty = pc.binary_length(records).to_numpy() > 0
            yield pa.record_batch(
                {
                    "path": pa.repeat(split["path"], len(start_lines)),
                    "file_bytes": pa.repeat(split["length"], len(start_lines)),
                    "line_no": lines_before + start_lines + 1,
                    "offset": block.offset + block.bounds[start_lines],
                    "is_first": first_record_pending
                    & non_empty
                    & (np.cumsum(non_empty) == 1),
                    "record": records,
                }
            )
            lines_before = lines_before + block.lines
            first_record_pending = first_record_pending and not non_empty.any()


def _iter_blocks(split: dict, fields: int | None) -> Iterator[_Block]:
    """Yield blocks of the complete lines that start within ``split``."""
    with open_content(split["path"]) as stream, open_content(
        split["path"]
    ) as lookahead:
        if split["start"]:
            stream.seek(split["start"] - 1)
            stream.readline(split["stop"] - stream.tell())
        while (offset := stream.tell()) < split["stop"]:
            content = stream.read(min(split["stop"] - offset, BLOCK_BYTES))
            if not content:
                return
            if not content.endswith(b"\n"):
                content += stream.readline()
            text = content if offset else content.removeprefix(BYTE_ORDER_MARK.encode())
            yield _Block(text, stream, lookahead, fields)


@dataclass(frozen=True)
class _RecordBoundaries:
    """Record boundaries within a block.

    ``begins`` marks the lines that start a record. ``overhang`` is the number of bytes past the end
    of the block needed to complete the last record.
    """

    begins: np.ndarray
    ends_inside: bool = False
    overhang: int = 0


class _Block:
    """A buffer of complete lines just read from ``stream``. ``lookahead`` is a second handle on the same file."""

    def __init__(
        self, text: bytes, stream: BinaryIO, lookahead: BinaryIO, fields: int | None
    ) -> None:
        self._text = text
        self._stream = stream
        self._scout = lookahead
        self._fields = fields
        self.offset = stream.tell() - len(text)
        byte_values = np.frombuffer(text, np.uint8)
        starts_line = np.append(True, byte_values == ord("\n"))[:-1]
        self.bounds = np.append(np.flatnonzero(starts_line), len(text))
        self.lines = len(self.bounds) - 1
        quote_counts = np.diff(
            np.searchsorted(np.flatnonzero(byte_values == ord('"')), self.bounds)
        )
        self._odd_lines = np.flatnonzero(quote_counts % 2).tolist()

    def join(self, starts_inside: bool) -> _RecordBoundaries:
        """Find record boundaries by pairing lines with unbalanced quotes wherever they span a valid record."""
        starts_record = np.ones(self.lines, bool)
        unbalanced = deque(self._odd_lines)
        if starts_inside and not unbalanced:
            return _RecordBoundaries(~starts_record, ends_inside=True)
        if starts_inside:
            starts_record[: unbalanced.popleft() + 1] = False
        while len(unbalanced) > 1:
            start_line = unbalanced.popleft()
            if self._is_whole(
                _count_delimiters(
                    self._text[self.bounds[start_line] : self.bounds[unbalanced[0] + 1]]
                )
            ):
                starts_record[start_line + 1 : unbalanced.popleft() + 1] = False
        if unbalanced and (
            remaining_bytes := self._overhang(self._text[self.bounds[unbalanced[0]] :])
        ):
            starts_record[unbalanced[0] + 1 :] = False
            return _RecordBoundaries(starts_record, True, remaining_bytes)
        return _RecordBoundaries(starts_record)

    def take_records(
        self, boundaries: _RecordBoundaries
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each record's starting line index and content, reading past the block to complete the last one."""
        remainder = self._stream.read(boundaries.overhang)
        self.lines += remainder.count(b"\n")
        text = self._text + remainder
        start_lines = np.flatnonzero(boundaries.begins)
        byte_values = np.frombuffer(text, np.uint8)
        record_offsets = np.append(self.bounds[start_lines], len(text))
        starts = record_offsets[:-1]
        ends = record_offsets[1:]
        has_lf = byte_values[ends - 1] == ord("\n")
        has_cr = has_lf & (ends - starts > 1) & (byte_values[ends - 2] == ord("\r"))
        # Build one Arrow array of alternating records and line terminators, then take the records.
        offsets = np.append(
            np.column_stack([starts, ends - has_lf - has_cr]), len(text)
        )
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(text)],
        )
        return start_lines, segments.take(np.arange(0, len(segments), 2)).cast(
            pa.binary()
        )

    def _overhang(self, partial_record: bytes) -> int:
        """Count the bytes past the block needed to complete ``partial_record``, without buffering them.

        Returns 0 if it cannot be completed to a valid record.
        """
        delimiter_count = _count_delimiters(partial_record + b'"')
        bytes_read = 0
        self._scout.seek(self.offset + len(self._text))
        while delimiter_count is not None and (line := self._scout.readline()):
            bytes_read += len(line)
            if quote_count := line.count(b'"'):
                line_delimiters = _count_delimiters(
                    b'"' + line + (b"" if quote_count % 2 else b'"')
                )
                delimiter_count = (
                    None
                    if line_delimiters is None
                    else delimiter_count + line_delimiters
                )
                if quote_count % 2:
                    return bytes_read if self._is_whole(delimiter_count) else 0
        return 0

    def _is_whole(self, delimiter_count: int | None) -> bool:
        return delimiter_count is not None and self._fields in (
            None,
            delimiter_count + 1,
        )


def _count_delimiters(text: bytes) -> int | None:
    """Count the field delimiters in ``text``, or return None if it is not a single valid CSV record."""
    return _QUOTED.sub(b"", text).count(b",") if _RECORD.fullmatch(text) else None
