"""Remove exact and near-duplicate lines across a corpus.

Lines are compared by their sets of character shingles. High-recall MinHash LSH generates candidate
pairs, exact Jaccard similarity verifies them, and union-find groups the matches into connected
components. Only the first line of each component is kept, ordered by ``doc_id`` and line number.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shoplake.llm.frames import nest_columns, bind_once, alias_columns, unnest_columns
from shoplake.llm.similarity.groups import (
    find_first_occurrences,
    find_near_duplicate_texts,
)
from shoplake.llm.similarity.minhash import SimilarityConfig
from shoplake.llm.similarity.shingles import CharacterShingler
from shoplake.llm.words import WORD_CHAR_PATTERN

_JOIN_KEYS = ["text_hash", "id", "no_id"]


def build_line_similarity_config(
    shingle_size: int = 9,
    threshold: float = 0.8,
    num_bands: int = 20,
    rows_per_band: int = 5,
) -> SimilarityConfig:
    """Build a character-shingle similarity config. The defaults give 99.96% LSH recall at the threshold."""
    return SimilarityConfig(
        CharacterShingler(shingle_size), threshold, num_bands, rows_per_band
    )


def dedupe_lines(
    docs: DataFrame, similarity: SimilarityConfig | None = None, min_chars: int = 1
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (the original line count) and ``n_removed``.

    Lines are split on ``\\n``, and retained lines keep their order and exact content. Blank lines
    and lines with fewer than ``min_chars`` visible characters are always kept. Null text stays null
    and has zero lines, and text with all lines removed becomes empty. Lines are compared without
    truncation. Duplicate rows are treated as one document and get the same result. Different texts
    with the same ID are ordered by hash, and null IDs sort last. Existing ``n_lines`` and
    ``n_removed`` columns are replaced. Empty input returns no rows.
    """
    lines_df = _lines(docs, min_chars)
    first_occurrences_df = find_first_occurrences(lines_df)
    near_duplicates_df = find_near_duplicate_texts(
        lines_df,
        first_occurrences_df,
        similarity or build_line_similarity_config(),
        partial(_with_line_text, docs),
    )
    flagged_df = first_occurrences_df.select("place.*", lit(False).alias("goes")).union(
        near_duplicates_df.select("place.*", lit(True))
    )
    first_line_numbers, duplicate_line_numbers = (
        collect_list(when(col("goes") == is_duplicate, col("number")))
        for is_duplicate in (False, True)
    )
    retained_df = (
        flagged_df.repartition(*_JOIN_KEYS)
        .groupBy(*_JOIN_KEYS)
        .agg(array_except(first_line_numbers, duplicate_line_numbers).alias("staying"))
    )

    def select_retained_lines(all_lines: Column) -> Column:
        exempt_line_numbers = transform(
            all_lines,
            lambda line, line_number: when(
                ~_is_eligible_line(line, min_chars), line_number
            ),
        )
        line_numbers = sort_array(
            concat(array_compact(exempt_line_numbers), coalesce("staying", array()))
        )
        return transform(line_numbers, lambda line_number: all_lines[line_number])

    deduplicated_df = (
        nest_columns(docs, **_document_key_columns())
        .join(retained_df, _JOIN_KEYS, "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumn("remaining", bind_once(col("lines"), select_retained_lines))
        .withColumns(
            {
                "row": col("row").withField("text", array_join("remaining", "\n")),
                "n_lines": zeroifnull(array_size("lines")),
                "n_removed": zeroifnull(array_size("lines") - array_size("remaining")),
            }
        )
    )
    return unnest_columns(deduplicated_df, "n_lines", "n_removed")


def _document_key_columns() -> dict[str, Column]:
    """Return the key columns that identify and order a document. They are non-null so a plain equi-join works."""
    return {
        "no_id": isnull("doc_id"),
        "id": zeroifnull("doc_id"),
        "text_hash": xxhash64("text"),
    }


def _is_eligible_line(line: Column, min_chars: int) -> Column:
    return line.rlike(rf"\A(?:\s*+{WORD_CHAR_PATTERN}){{{max(min_chars, 1)}}}")


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the location (``place``) and ``text`` of each line eligible for deduplication."""
    return (
        docs.select(*alias_columns(**_document_key_columns()), "text")
        .select(
            *_JOIN_KEYS, posexplode_outer(split("text", "\n")).alias("number", "text")
        )
        .filter(_is_eligible_line(col("text"), min_chars))
        .select(struct(*_document_key_columns(), "number").alias("place"), "text")
    )


def _with_line_text(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add the line ``text`` for each ``place`` in ``wanted``, splitting only the referenced documents, once each."""
    requests_df = wanted.groupBy(*(f"place.{name}" for name in _JOIN_KEYS)).agg(
        collect_list(struct("*")).alias("asked")
    )

    def attach_text(all_lines: Column) -> Column:
        return transform(
            "asked",
            lambda row: row.withField("text", all_lines[row["place"]["number"]]),
        )

    joined_df = docs.select(*alias_columns(**_document_key_columns()), "text").join(
        requests_df, _JOIN_KEYS
    )
    return joined_df.select(inline(bind_once(split("text", "\n"), attach_text)))
