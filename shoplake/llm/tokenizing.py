"""Tokenize texts using a vocabulary file from the ``tokenizers`` library.

Most tokenizers pre-tokenize text into words before applying merges, so a word's token ids do not
depend on its context. Texts are therefore split at word boundaries, and only the distinct fragments
are passed to the library, which produces the same ids several times faster.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from shoplake.errors import MissingInputError
from shoplake.llm.arrays import RaggedArray, iter_text_chunks
from shoplake.llm.frames import text_or_empty
from shoplake.tasks import Batches, map_batches

TOKEN_ID = np.dtype("<u4")

CHUNK_BYTES = 4 << 20
REMEMBERED_BYTES = 64 << 20
FRAGMENTS_PER_CALL = 500

# Covers every boundary type in ``_split_into_fragments``. Tokenizers that merge across one get unsplit texts.
_PROBE = "It's one of the 12 cats, e.g. New York.\nIn  the end...\n\n\tof the é́ , 世界 \r\nx.y"


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_BLANK = _build_byte_mask(b" \n")
_LETTER = _build_byte_mask(string.ascii_letters.encode())
_STOP = _build_byte_mask(b".,")
# Leading bytes of characters that cannot be whitespace; non-ASCII UTF-8 whitespace starts with C2 or E1 to E3.
_VISIBLE = _build_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    shared: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Vocabulary:
        """Read a tokenizer file on the driver and broadcast it, so executors do not need the file."""
        with open(path, encoding="utf-8") as file:
            return cls(
                spark.sparkContext.broadcast({"definition": file.read()}), end_id
            )

    def encode(self, batches: Batches) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Yield document ids and token ids for batches of ``doc_id`` and ``text``. Runs inside a task."""
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            ids = self._encoder().encode(chunk["text"])
            yield chunk["doc_id"], RaggedArray(
                np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths + 1
            )

    def _encoder(self) -> Encoder:
        """Return the encoder, stored on the worker's broadcast value so it and its cache persist across tasks."""
        worker_state = self.shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the two columns required by :meth:`Vocabulary.encode`."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` (little-endian uint32) per row. Null text yields only the end id."""

    def tokenize_batches(batches: Batches) -> Batches:
        for doc_ids, ids in vocabulary.encode(batches):
            yield pa.record_batch({"doc_id": doc_ids, "ids": ids.to_arrow()})

    return map_batches(
        select_id_and_text(docs), tokenize_batches, "doc_id long, ids binary"
    )


class Encoder:
    """Encodes texts without special tokens, using a bounded fragment cache."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _create_empty_cache()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # The library splits text at added tokens, so a whitespace run before one must stay in a single fragment.
        self._word_starts = _VISIBLE & ~_build_byte_mask(
            bytes(token.encode()[0] for token in added_tokens)
        )
        probe = pa.array([" \n\n".join([_PROBE, *added_tokens, _PROBE])])
        self._splits_words = np.array_equal(
            self._by_fragment(probe).values, self._whole(probe).values
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        return self._by_fragment(texts) if self._splits_words else self._whole(texts)

    def _whole(self, texts: pa.Array) -> RaggedArray:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return RaggedArray(
            np.concatenate(ids).astype(TOKEN_ID), np.array([len(row) for row in ids])
        )

    def _by_fragment(self, texts: pa.Array) -> RaggedArray:
        fragments, fragment_counts = _split_into_fragments(
            RaggedArray.from_arrow(texts), self._word_starts
        )
        dict_encoded = fragments.to_arrow().dictionary_encode()
        ids = RaggedArray.from_arrow(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices), TOKEN_ID
        )
        return RaggedArray(ids.values, RaggedArray(ids.lengths, fragment_counts).sums())

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return token ids as one binary value per distinct fragment, encoding and caching any misses."""
        hits = self._known.filter(pc.is_in(self._known["fragment"], fragments))
        misses = fragments.filter(pc.invert(pc.is_in(fragments, hits["fragment"])))
        batches = (
            misses[start : start + FRAGMENTS_PER_CALL]
            for start in range(0, len(misses), FRAGMENTS_PER_CALL)
        )
        encoded = pa.table(
            {
                "fragment": misses,
                "ids": pa.chunked_array(map(self._separately, batches), pa.binary()),
            }
        )
        lookup = pa.concat_tables([hits, encoded]).combine_chunks()
        has_capacity = self._known.nbytes < REMEMBERED_BYTES
        self._known = (
            pa.concat_tables([self._known, encoded.combine_chunks()])
            if has_capacity
            else lookup
        )
        return (
            lookup["ids"]
            .take(pc.index_in(fragments, lookup["fragment"]))
            .combine_chunks()
        )

    def _separately(self, fragments: pa.Array) -> pa.Array:
        decoded = [
            fragment.decode(errors="replace")
            for fragment in fragments.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(fragments)
        )
        return RaggedArray(np.array(encoding.ids, TOKEN_ID), lengths).to_arrow()


def _create_empty_cache() -> pa.Table:
    return pa.schema({"fragment": pa.binary(), "ids": pa.binary()}).empty_table()


def _split_into_fragments(
    texts: RaggedArray, word_start_mask: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Split UTF-8 texts into fragments and return them with the fragment count per text.

    A fragment starts at the last space or newline before a word, at a word after a newline, and at
    a period or comma after a letter.
    """
    prev_bytes = texts.values[:-1]
    next_bytes = texts.values[1:]
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[texts.offsets] = True
    word_follows = word_start_mask[next_bytes] & ~is_boundary[1:-1]
    is_boundary[:-2] |= _BLANK[prev_bytes] & word_follows
    is_boundary[1:-1] |= ((prev_bytes == ord("\n")) & word_follows) | (
        _LETTER[prev_bytes] & _STOP[next_bytes]
    )
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(texts.values, np.diff(boundaries)), np.diff(
        np.searchsorted(boundaries, texts.offsets)
    )
