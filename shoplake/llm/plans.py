"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` and, for the learned filters, ``labels.parquet``. Token
ids and texts that an operator passes through unchanged are reported as checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, md5, struct, unhex
from pyspark.sql.types import StructType

from shoplake.llm.frames import (
    MATERIALIZE_SPARK_CONF,
    alias_columns,
    store,
    text_or_empty,
)
from shoplake.llm.line_dedup import dedupe_lines
from shoplake.llm.mixing import (
    assign_round_robin_weights,
    plan_mix,
    compute_prose_weight,
)
from shoplake.llm.near_dedup import (
    mark_near_duplicates,
    build_document_similarity_config,
)
from shoplake.llm.packing import tokenize_and_split, pack
from shoplake.llm.quality_classifier import fit_quality_model
from shoplake.llm.quality_rules import learn_rules
from shoplake.llm.sharding import write_shards
from shoplake.llm.text_statistics import add_text_statistics
from shoplake.llm.token_files import read_token_files, write_token_files
from shoplake.llm.tokenizing import Vocabulary, get_tokenizer_path
from shoplake.llm.words import word_count
from shoplake.scratch import new_scratch_path
from shoplake.session import temporary_settings
from shoplake.sources.tables import read_table
from shoplake.tasks import ensure_min_partitions

SEQUENCE_TOKENS = 4096
NUM_SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_SCORE_THRESHOLD = 0.7


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize each ``doc_id`` with its text statistics, so training and scoring need not read the text."""
    return store(add_text_statistics(docs.select("doc_id", "text")).drop("text"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack the pieces of ``docs`` into sequences of 4,096 word-level tokens."""
    return pack(_build_token_pieces(docs).drop("ids"), SEQUENCE_TOKENS)


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Pack as in :func:`pack_documents`, also returning each piece's ``ids``.

    To build a sequence, concatenate the ids of its pieces in ``offset`` order.
    """
    # Different texts may share a ``doc_id``, and a 32-bit checksum is too collision-prone for the join key.
    join_key = struct("doc_id", "piece", unhex(md5("ids")).alias("digest"))
    pieces = store(_build_token_pieces(docs).withColumn("key", join_key))
    placements = pack(pieces.drop("ids"), SEQUENCE_TOKENS)
    return placements.join(
        pieces.select("key", "ids").dropDuplicates(["key"]), "key"
    ).drop("key")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, returning one row per document."""
    return dedupe_lines(load_documents(spark, data_dir).select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.8 on four-word shingles, marking the first of each as kept."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return mark_near_duplicates(docs, build_document_similarity_config(width=4)).drop(
        "text"
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(words) - 2, 2)), lambda n: array_to_string(words[n:n + 3], ' ')))
               AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn threshold rules from the quality labels and report which rule, if any, rejects each document."""
    doc_stats = compute_document_statistics(load_documents(spark, data_dir))
    results = learn_rules(doc_stats, read_table(spark, data_dir, "labels")).judge(
        doc_stats
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training on 75% of the labels and holding out the rest for evaluation."""
    doc_stats = compute_document_statistics(load_documents(spark, data_dir))
    model = fit_quality_model(
        doc_stats, read_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return model.score(doc_stats).select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible, returning one row per piece."""
    return pack_documents(load_documents(spark, data_dir))


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 40 shards, balanced by row count and stratified by source, and return a manifest."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "shards")
    with temporary_settings(spark, MATERIALIZE_SPARK_CONF):
        write_shards(docs, output_dir, NUM_SHARDS)
    # An empty corpus writes no files, so the schema cannot be inferred.
    schema = (
        StructType([*docs.select("doc_id", "text", "source").schema])
        .add("slot", "long")
        .add("shard", "integer")
    )
    text_bytes = text_or_empty().cast("binary")
    # Record size is the text length plus 16 bytes of framing.
    metrics = alias_columns(
        size=length(text_bytes).cast("long") + 16, text_crc32=crc32(text_bytes)
    )
    sharded = spark.read.schema(schema).parquet(output_dir).select("*", *metrics)
    manifest = sharded.withColumns(
        {"law": lit("rows"), "grown_shard": lit(None).cast("int")}
    )
    return manifest.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "source"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to its original word count, with source weights 1, 2, 3 assigned round-robin."""
    text = col("text")
    metrics = alias_columns(size=word_count(text), quality=compute_prose_weight(text))
    docs = store(load_documents(spark, data_dir).select("doc_id", "source", *metrics))
    mix_plan = plan_mix(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        col("size"),
        col("quality"),
    )
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "source",
        "quality",
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as files of byte-level token ids and return a manifest of their contents."""
    output_dir = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load(
        spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary, output_dir)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def _build_token_pieces(docs: DataFrame) -> DataFrame:
    vocabulary = Vocabulary.load(
        docs.sparkSession, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return tokenize_and_split(docs, vocabulary, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
