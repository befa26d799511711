"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and
``labels.parquet``. Every stage except the last preserves its input columns, including extra columns
with arbitrary names. Texts are never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <sf_dir> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shoplake.llm.frames import MATERIALIZE_SPARK_CONF, nest_columns, unnest_columns
from shoplake.llm.line_dedup import dedupe_lines
from shoplake.llm.mixing import assign_round_robin_weights, mix
from shoplake.llm.near_dedup import drop_near_duplicates
from shoplake.llm.plans import (
    SOURCE_WEIGHTS,
    compute_document_statistics,
    load_documents,
    pack_tokens,
)
from shoplake.llm.quality_rules import learn_rules
from shoplake.llm.words import has_word
from shoplake.scratch import disposable_scratch, new_scratch_path
from shoplake.session import build_session, temporary_settings
from shoplake.sources.tables import read_table, replace_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return learn_rules(
        compute_document_statistics(docs), read_table(spark, sf_dir, "labels")
    ).filter(docs)


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, recompute ``n_chars``, and drop documents left without words.

    Null and empty texts are retained. Duplicate rows are treated as one document and get identical output.
    """
    deduped = dedupe_lines(nest_columns(docs, doc_id=col("doc_id"), text=col("text")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return unnest_columns(
        deduped.filter((col("n_removed") == 0) | has_word(col("text"))).select(
            row.alias("row")
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Documents are matched on five-word shingles at a similarity threshold of 0.8. Texts without words are retained.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus by source weight, targeting the same total word count.

    Weights 1, 2, 3 are assigned round-robin, with the null source last. Upsampled documents appear once per copy.
    """
    return mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4,096-token sequences. A null text becomes a single EOS token.

    Returns one row per chunk, with its token ``ids``, ``sequence_id`` and ``offset`` within the sequence.
    """
    return pack_tokens(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_duplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written as Parquet and read back for the next stage."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        with disposable_scratch(spark), temporary_settings(
            spark, MATERIALIZE_SPARK_CONF
        ):
            docs = replace_parquet(
                stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="new folder for the placed pieces and their token ids, as Parquet",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
