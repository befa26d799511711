"""Synthetic test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

DOCUMENTS = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        " \t\r\n\x0b\x0c",
        "one",
        "One  two",
        "a b c\x1cd",
        "É é",
        "😀 é\0x",
    ),
    *(
        "tail \n",
        "\n\nlead",
        "same\nsame\n \n \nsame\r",
        "it's <|endoftext|>, 12,5.\n\n  x",
        "go " * 30_000,
    ),
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random pseudo-words."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouä"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, using each text's index as its ``doc_id``."""
    return table(
        spark, DOCUMENTS, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    ).repartition(3)


def words_of(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace, treating ``None`` as empty."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return text.encode().lower().decode()


def expected_components(sets: Mapping[Hashable, set]) -> dict:
    """Map each key to the minimum key in its connected component, linking non-empty sets with Jaccard similarity >= 0.8."""
    components = {key: {key} for key in sets}
    for left, right in combinations([key for key in sets if sets[key]], 2):
        overlap = len(sets[left] & sets[right])
        if components[left] is not components[right] and 5 * overlap >= 4 * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}
