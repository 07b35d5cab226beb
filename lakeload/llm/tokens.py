"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakeload.llm.arrays import (
    factorize,
    from_binary,
    find_indices,
    run_offsets,
    to_binary,
)
from lakeload.llm.workers import ship_library

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Binary format of the token ids passed between operators: little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 4096
_ID_LIST_TYPE = pa.list_(pa.uint32())


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = 0
    ) -> Vocabulary:
        """Broadcast a tokenizer JSON file, by default from ``$TOKENIZER_DIR``. Only the driver needs the file."""
        ship_library(spark)
        tokenizer_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        return cls(
            spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8")),
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. Appends ``end_id`` to each text and adds no other special token."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id).astype(
            ID_TYPE, copy=False
        ), offsets + np.arange(len(offsets))


class WordEncoder:
    """Tokenizes each distinct word once and caches the result, producing the same ids as whole-text tokenization.

    A byte-level tokenizer never merges across the start of whitespace, or from a letter or digit into
    punctuation, so texts can be split at those points. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.safe_cuts = _build_safe_split_table(json.loads(definition))
        self.cache_bytes = cache_bytes
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        text_bytes, text_offsets = from_binary(texts)
        word_offsets = self._word_bounds(text_bytes, text_offsets)
        codes, distinct_words = factorize(to_binary(text_bytes, word_offsets))
        ids = self._ids_of(distinct_words).take(codes)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _word_bounds(
        self, text_bytes: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_word_start = np.zeros(len(text_bytes), bool)
        is_word_start[1:] = self.safe_cuts.take(
            text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
        )
        # All non-ASCII whitespace has one of these UTF-8 lead bytes, so never split after a character that has one.
        is_word_start[2:] &= text_bytes[:-2] != 0xC2
        is_word_start[3:] &= (text_bytes[:-3] < 0xE1) | (text_bytes[:-3] > 0xE3)
        is_word_start[text_offsets[text_offsets < len(text_bytes)]] = True
        return run_offsets(is_word_start)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. A full cache evicts its newer half, since common words appear early."""
        if self.words.nbytes + self.ids.nbytes > self.cache_bytes:
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.ids) // 2],
            )
        input_indices = find_indices(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = [
            self._tokenize(new_words.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        self.words, self.ids = pa.concat_arrays(
            [self.words, new_words]
        ), pa.concat_arrays([self.ids, *new_ids])
        # Concatenation reallocates the cache, and Arrow's memory pool would otherwise retain the old buffers.
        pa.default_memory_pool().release_unused()
        return self.ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        encodings = self.tokenizer.encode_batch_fast(
            words.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordEncoder:
    """Return this Python worker's encoder, so that all of its tasks share one word cache."""
    return WordEncoder(definition)


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that can be split without changing the token ids."""
    is_safe = np.zeros((256, 256), bool)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if is_byte_level_regex and not (
        pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or is_context_sensitive
    ):
        is_safe[ord("!") :, list(b" \n")] = True
        is_safe[
            np.ix_(
                list((string.ascii_letters + string.digits).encode()),
                list(string.punctuation.encode()),
            )
        ] = True
        for token in added_tokens:
            token_bytes = list(token["content"].encode())
            is_safe[token_bytes[:-1], token_bytes[1:]] = False
    return is_safe
