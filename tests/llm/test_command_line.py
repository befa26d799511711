"""Tests for the corpus operators' command-line interface."""

import random

import pytest

from shoplake.llm.__main__ import main
from shoplake.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import documents, generate_text
from tests.support import table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    text = generate_text(random.Random(1), 60)
    documents(spark, [text, text, "short"]).write.parquet(f"{root}/docs")
    table(spark, "doc_id long, quality int", [(0, 1), (2, 0)]).write.parquet(
        f"{root}/labels"
    )
    table(spark, "source string, weight double", [("web", 1.0)]).write.parquet(
        f"{root}/weights"
    )
    return root


@pytest.mark.parametrize(
    ("command", "result", "rows"),
    [
        ("fingerprint", "", 3),
        ("filter --labels {folder}/labels", "", 2),
        ("score --labels {folder}/labels", "", 3),
        ("dedup-lines --min-chars 9", "", 3),
        ("dedup --threshold 0.9", "", 2),
        ("mix --weights {folder}/weights --budget-share 2", "", 6),
        ("shard --shards 2", "shard=0", 2),
        ("pack --tokenizer {tokenizer} --end-id 0", "", 1),
        ("tokenize --tokenizer {tokenizer} --end-id 0", "manifest", 1),
    ],
)
def test_command_writes_expected_row_count(
    spark, folder, tmp_path, command, result, rows
):
    args = command.format(
        folder=folder, tokenizer=get_tokenizer_path("byte_bpe_50k.json")
    ).split()
    main([*args, f"{folder}/docs", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out/{result}").count() == rows
