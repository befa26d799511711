"""Command-line interface for corpus processing: ``python -m shoplake.llm <command> <input> <new output folder>``."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import xxhash64

from shoplake.llm.archives.convert import convert_arc
from shoplake.llm.fingerprints import with_fingerprints
from shoplake.llm.frames import store
from shoplake.llm.line_dedup import dedupe_lines, build_line_similarity_config
from shoplake.llm.mixing import mix
from shoplake.llm.near_dedup import (
    drop_near_duplicates,
    build_document_similarity_config,
)
from shoplake.llm.packing import assemble_sequences, tokenize_and_split, pack
from shoplake.llm.plans import SEQUENCE_TOKENS, NUM_SHARDS, compute_document_statistics
from shoplake.llm.quality_classifier import fit_quality_model
from shoplake.llm.quality_rules import learn_rules
from shoplake.llm.sharding import write_shards
from shoplake.llm.token_files import write_token_files
from shoplake.llm.tokenizing import Vocabulary
from shoplake.scratch import disposable_scratch
from shoplake.session import build_session
from shoplake.sources.tables import read_parquet


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="python -m shoplake.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str, handler: Callable[[SparkSession, Namespace], None], **options: object
    ) -> None:
        """Register a subcommand. Each option maps to its default value, or to its type if it is required."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output")
        for option, spec in options.items():
            kwargs = (
                {"type": spec, "required": True}
                if callable(spec)
                else {"type": type(spec), "default": spec}
            )
            subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
        subparser.set_defaults(run=handler)

    add("convert-arc", _convert_arc)
    add("fingerprint", _fingerprint)
    add("filter", _filter, labels=str)
    add("score", _score, labels=str)
    add("dedup-lines", _dedup_lines, threshold=0.8, min_chars=1)
    add("dedup", _dedup, threshold=0.8, shingle_words=5)
    add("mix", _mix, weights=str, budget_share=1.0, max_epochs=3, seed=0)
    add("shard", _shard, shards=NUM_SHARDS, seed=0)
    add("pack", _pack, tokenizer=str, end_id=int, capacity=SEQUENCE_TOKENS)
    add("tokenize", _tokenize, tokenizer=str, end_id=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and clean up its scratch tables."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    with disposable_scratch(spark):
        args.run(spark, args)


def _convert_arc(spark: SparkSession, args: Namespace) -> None:
    """Convert a directory of ARC files to WARC and report corrupt files."""
    convert_arc(spark, args.input, args.output).dropna(subset="damage").show(
        truncate=False
    )


def _fingerprint(spark: SparkSession, args: Namespace) -> None:
    """Write each document's ID and paragraph fingerprint."""
    with_fingerprints(read_parquet(spark, args.input)).select(
        "doc_id", "fingerprint"
    ).write.parquet(args.output)


def _filter(spark: SparkSession, args: Namespace) -> None:
    """Learn quality rules from a labels table (doc_id, quality), print them, and keep the documents that pass."""
    docs = read_parquet(spark, args.input)
    rule_set = learn_rules(
        compute_document_statistics(docs), read_parquet(spark, args.labels)
    )
    for rule in rule_set.rules:
        print("reject if", " and ".join(map(str, rule)))
    rule_set.filter(docs).write.parquet(args.output)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Fit a classifier on a labels table (doc_id, quality) and write each document's statistics and score."""
    stats_df = compute_document_statistics(read_parquet(spark, args.input))
    fit_quality_model(stats_df, read_parquet(spark, args.labels)).score(
        stats_df
    ).write.parquet(args.output)


def _dedup_lines(spark: SparkSession, args: Namespace) -> None:
    """Remove lines that are exact or near duplicates of an earlier line."""
    similarity_config = build_line_similarity_config(threshold=args.threshold)
    dedupe_lines(
        read_parquet(spark, args.input), similarity_config, args.min_chars
    ).write.parquet(args.output)


def _dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate documents, keeping one per near-duplicate cluster."""
    similarity_config = build_document_similarity_config(
        args.shingle_words, args.threshold
    )
    drop_near_duplicates(
        read_parquet(spark, args.input), similarity_config
    ).write.parquet(args.output)


def _mix(spark: SparkSession, args: Namespace) -> None:
    """Resample documents according to a weights table (source, weight)."""
    docs = read_parquet(spark, args.input)
    weights = read_parquet(spark, args.weights)
    mix(docs, weights, args.budget_share, args.max_epochs, args.seed).write.parquet(
        args.output
    )


def _shard(spark: SparkSession, args: Namespace) -> None:
    """Write shuffled shards, stratified by source."""
    write_shards(
        read_parquet(spark, args.input), args.output, args.shards, seed=args.seed
    )


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Write packed training sequences with their token IDs."""
    vocabulary = Vocabulary.load(spark, args.tokenizer, args.end_id)
    tokenized_df = tokenize_and_split(
        read_parquet(spark, args.input), vocabulary, args.capacity
    )
    chunks_df = store(tokenized_df.withColumn("digest", xxhash64("ids")))
    assemble_sequences(
        pack(chunks_df.drop("ids"), args.capacity), chunks_df
    ).write.parquet(args.output)


def _tokenize(spark: SparkSession, args: Namespace) -> None:
    """Write all documents as compact token files."""
    write_token_files(
        read_parquet(spark, args.input),
        Vocabulary.load(spark, args.tokenizer, args.end_id),
        args.output,
    )


if __name__ == "__main__":
    main()
