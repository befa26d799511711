"""Executor-side Parquet I/O for many tables with different schemas.

Spark's writer and reader handle one schema at a time, so each table needs its own job and scan.
Instead, Spark partitions the rows into parts of bounded size, and Arrow writes one file per part.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

from shoplake.sources.storage import SUCCESS_MARKER
from shoplake.sources.task_storage import locate
from shoplake.tasks import Batches, iter_rows

_PART_FILENAME_TEMPLATE = "part-{:05d}.parquet"


def find_leftovers(batches: Batches) -> Batches:
    """Yield the ``path`` of each table that a single rename cannot overwrite without risking stale rows."""
    for table in iter_rows(batches):
        overwritten_files = (
            {_PART_FILENAME_TEMPLATE.format(0), SUCCESS_MARKER}
            if table["parts"] == 1
            else set()
        )
        if not overwritten_files.issuperset(
            _list_file_names(table["path"], allow_not_found=True)
        ):
            yield pa.record_batch({"path": [table["path"]]})


def write_part(staging_dir: str, part_spec: pa.Table, rows: pa.Table) -> pa.Table:
    """Write ``rows`` to the part file described by ``part_spec``. A retried task overwrites its own file.

    Each row has one list column per type, named after the type, holding the values of the ``columns`` of that type.
    """
    (part,) = part_spec.to_pylist()
    rows = rows.sort_by([("out_path", "ascending"), ("record_no", "ascending")])
    columns = {name: rows[name] for name in ("out_path", "record_no")}
    index_by_type = {}
    for column_spec in part["columns"]:
        index_by_type[column_spec["type"]] = index = (
            index_by_type.get(column_spec["type"], -1) + 1
        )
        columns[column_spec["stored"]] = pc.list_element(
            rows[column_spec["type"]], index
        )

    filesystem, table_dir = locate(part["path"])
    temp_path = f"{locate(staging_dir)[1]}/{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        pq.write_table(pa.table(columns), stream)
    filesystem.create_dir(table_dir)
    filesystem.move(
        temp_path, f"{table_dir}/{_PART_FILENAME_TEMPLATE.format(part['part'])}"
    )
    return pa.table({"rows": [rows.num_rows]})


def mark_complete(batches: Batches) -> Batches:
    """Write a success marker to each table ``path``, as Spark's writer does on commit."""
    for batch in batches:
        for filesystem, table_dir in map(locate, batch.column("path").to_pylist()):
            filesystem.open_output_stream(f"{table_dir}/{SUCCESS_MARKER}").close()
        yield pa.record_batch({"tables": [batch.num_rows]})


def list_parts(batches: Batches) -> Batches:
    """Expand each table to one row per data file, with the file's ``path`` and ``part`` number."""
    for batch in batches:
        parts = [
            table | {"path": f"{table['path']}/{name}", "part": part_index}
            for table in batch.to_pylist()
            for part_index, name in enumerate(
                sorted(
                    name
                    for name in _list_file_names(table["path"])
                    if name[0] not in "_."
                )
            )
        ]
        yield pa.RecordBatch.from_pylist(
            parts, batch.schema.append(pa.field("part", pa.int64()))
        )


def read_parts(schema: pa.Schema, batches: Batches) -> Batches:
    """Read the file at each ``path`` and unpivot it to one row per cell, using the output ``schema``."""
    for part in iter_rows(batches):
        filesystem, path = locate(part["path"])
        with filesystem.open_input_file(path) as stream:
            for batch in pq.ParquetFile(stream).iter_batches(use_threads=False):
                yield from (
                    _unpivot_column(schema, batch, part["source_id"], column_spec)
                    for column_spec in part["columns"]
                )


def _unpivot_column(
    schema: pa.Schema, batch: pa.RecordBatch, source_id: str | None, column_spec: dict
) -> pa.RecordBatch:
    literals = {
        "source_id": source_id,
        "column_name": column_spec["name"],
        "column_type": column_spec["type"],
    }
    column_mapping = {
        "out_path": "out_path",
        "record_no": "record_no",
        f"{column_spec['type']}_value": column_spec["stored"],
    }
    columns = [
        (
            batch[column_mapping[name]]
            if name in column_mapping
            else pa.repeat(pa.scalar(literals.get(name), data_type), batch.num_rows)
        )
        for name, data_type in zip(schema.names, schema.types)
    ]
    return pa.record_batch(columns, schema=schema)


def _list_file_names(path: str, allow_not_found: bool = False) -> list[str]:
    filesystem, directory = locate(path)
    return [
        info.base_name
        for info in filesystem.get_file_info(
            fs.FileSelector(directory, allow_not_found)
        )
    ]
