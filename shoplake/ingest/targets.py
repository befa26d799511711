"""Target path resolution and dry runs for ingestion requests. Nothing here fetches URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from shoplake.functions.dates import iso_day
from shoplake.functions.files import is_safe_name, url_filename
from shoplake.lake import Lake
from shoplake.operators.joins import with_group_totals

FILES_FOLDER = "files"


def landed_files(lake: Lake, folder: str = FILES_FOLDER) -> DataFrame:
    """Read all of the lake's ingested files, or only those in one ``folder`` of its raw zone."""
    return lake.raw_zone.read(lake.raw_zone.list_files(folder))


def with_target_paths(requests: DataFrame) -> DataFrame:
    """Add ``filename`` and ``out_path`` (``files/<source_id>/<day>/<filename>``) to each request.

    The day is ``run_date``, falling back to the date of ``requested_at``. If the source or filename
    is not a safe path segment, the path is null and the request is never fetched.
    """
    filename = col("filename")
    source = col("source_id")
    day = coalesce(iso_day(col("run_date")), iso_day(col("requested_at")))
    target_path = concat_ws("/", lit(FILES_FOLDER), source, day, filename)
    return requests.withColumn("filename", url_filename(col("url"))).withColumn(
        "out_path", when(is_safe_name(source) & is_safe_name(filename), target_path)
    )


def dry_run(requests: DataFrame, existing_files: DataFrame) -> DataFrame:
    """Return each request's ``action`` (``fetch``, ``skip`` or ``reject``), assuming every fetch succeeds.

    ``existing_files`` has one row for each ``out_path`` that is already in the raw zone.
    """
    request_id = col("request_id")
    targets = with_target_paths(requests).select(
        request_id, "filename", "out_path", "force"
    )
    # Union existing files with the requests as rows with a null request_id.
    combined = targets.unionByName(
        existing_files.select("out_path"), allowMissingColumns=True
    )
    grouped = with_group_totals(
        combined,
        ["out_path"],
        "request_id",
        first_id=(F.min, request_id),
        is_landed=(F.max, request_id.isNull()),
    )
    is_first = ~col("is_landed") & (request_id == col("first_id"))
    action = (
        when(col("out_path").isNull(), "reject")
        .when(col("force") | is_first, "fetch")
        .otherwise("skip")
    )
    return grouped.filter(request_id.isNotNull()).select(
        request_id, "filename", "out_path", action.alias("action")
    )
