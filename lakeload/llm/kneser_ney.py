"""Byte-level interpolated Kneser-Ney language models for binary classification, one per class.

Each byte of a word, and its end marker, is predicted from up to seven preceding bytes, so the models generalize
to variants of known words. An n-gram packs those eight bytes into one integer with the predicted byte in the lowest
position; its *context* is the same integer with that byte cleared. For class c,

    P(byte | context) = (max(count(c, n-gram) - D, 0) + reserved(c, context) * backoff(byte)) / total(c, context)

where ``reserved`` is the count mass removed by the discount D. Rare expressions are smoothed with shared counts in
two ways. First, both classes back off to the same continuation counts. Second, only *discriminative* words, those
with an n-gram whose rate clearly differs between the classes, are counted per class; all other words contribute
their pooled count to both. Pooling applies to whole words rather than individual n-grams, so an insult does not
change the odds of common words with the same prefix.

If a class has never seen a context and the context has no discriminative n-gram, that class falls back to the
other, so a known suffix carries no more weight than an unseen one. The models differ only in the contexts of
discriminative words, so only those contexts are stored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lakeload.llm import arrays
from lakeload.llm.corpus import broadcast_if_small
from lakeload.session import pin, create_literal_df

DISCOUNT = 0.75
CONTEXT_MASK = ~0xFF
# Minimum ratio between class rates for a discriminative n-gram. Smaller gaps reflect the mix of languages and topics.
MIN_RATE_RATIO = 4

_WORD = re.compile(r"\w+")
_NGRAM_ORDER = 8
_WORD_BOUNDARY = ord(" ")
_WORD_COUNTS_SCHEMA = "word string, n0 bigint, n1 bigint"


def tokenize_words(
    texts: pa.Array, once_per_text: bool = False
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into lowercase words. Return each token's text index and word index, plus the vocabulary."""
    per_text = (_WORD.findall(text.lower()) for text in texts.to_pylist())
    words = pa.array(
        [list(set(tokens)) if once_per_text else tokens for tokens in per_text],
        pa.list_(pa.string()),
    )
    return arrays.offsets_to_parent_indices(
        words.offsets.to_numpy()
    ), *arrays.factorize(words.flatten())


def extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and packed value of every n-gram in ``words``."""
    buffer, offsets = arrays.from_binary(words)
    padding = [0] * (_NGRAM_ORDER - 2) + [_WORD_BOUNDARY]
    padded = np.concatenate(
        [np.array(padding, np.uint8), np.insert(buffer, offsets[1:], _WORD_BOUNDARY)]
    )
    offsets = offsets + np.arange(len(offsets))
    word_indices = arrays.offsets_to_parent_indices(offsets)
    windows = np.ndarray(offsets[-1], ">u8", padded, strides=1).astype(np.uint64)
    excess_bits = 8 * np.maximum(
        _NGRAM_ORDER - 2 - (np.arange(offsets[-1]) - offsets[word_indices]), 0
    ).astype(np.uint64)
    return word_indices, (windows << excess_bits >> excess_bits).view(np.int64)


def train_log_ratios(examples: DataFrame, min_evidence: float) -> DataFrame:
    """Train on all of ``examples`` (``text``, ``label`` 0 or 1), counting each word once per text.

    Returns ``log_ratio``, the log of class 1's probability over class 0's, per ``ngram``. A context's entry applies
    to its unseen n-grams. Contexts missing from the output have the same probabilities in both classes.
    """
    words = pin(
        _sum_counts(examples.mapInArrow(_count_words, _WORD_COUNTS_SCHEMA), "word")
    )
    counts = pin(_aggregate_ngram_counts(words))
    suffix = col("ngram").bitwiseAND(0xFFFF).alias("ending")
    # Safe to collect: there are at most 65,536 two-byte suffixes.
    suffix_rows = (
        counts.groupBy(suffix).agg(F.count("*"), F.sum("n0"), F.sum("n1")).collect()
    )
    suffix_stats = np.array(suffix_rows, np.int64).reshape(-1, 4)
    totals = suffix_stats[:, 2:].sum(axis=0)
    if not totals.all():
        return create_literal_df(
            examples.sparkSession, [], "ngram bigint, log_ratio double"
        )

    class_shares = (totals / totals.sum()).tolist()
    is_discriminative = _is_discriminative(class_shares, min_evidence)
    discriminative_words = _filter_words_by_ngrams(
        words, pin(counts.where(is_discriminative).select("ngram"))
    )
    unpooled = pin(
        _aggregate_ngram_counts(discriminative_words).toDF("ngram", "own0", "own1")
    )
    context = col("ngram").bitwiseAND(CONTEXT_MASK).alias("context")
    stats = counts.select("*", suffix, context).join(
        broadcast_if_small(unpooled.select(context)), "context", "left_semi"
    )
    backoff = zip(
        suffix_stats[:, 0].tolist(),
        _continuation_probabilities(suffix_stats[:, 0], suffix_stats[:, 1]).tolist(),
    )
    backoff = broadcast(
        create_literal_df(
            examples.sparkSession, backoff, "ending bigint, backoff double"
        )
    )
    stats = (
        stats.join(unpooled, "ngram", "left")
        .fillna(0, ["own0", "own1"])
        .join(backoff, "ending")
    )
    pooled = col("n0") + col("n1") - col("own0") - col("own1")

    def build_model(label: int) -> Column:
        """Return the ``seen`` probability and ``unseen`` backoff weight; both null on fallback to the other class."""
        count = pooled + col(f"own{label}") / class_shares[label]
        discount = least(count, lit(DISCOUNT))
        window = Window.partitionBy("context")
        total, reserved = (F.sum(amount).over(window) for amount in (count, discount))
        weight = coalesce(
            try_divide(reserved, total),
            when(bool_or(is_discriminative).over(window), 1.0),
        )
        seen = zeroifnull(try_divide(count - discount, total)) + weight * col("backoff")
        return struct(seen.alias("seen"), weight.alias("unseen"))

    seen, unseen = (
        log(build_model(1)[field] / build_model(0)[field])
        for field in ("seen", "unseen")
    )
    entries = stats.select(
        create_map("ngram", seen, "context", unseen).alias("entries")
    )
    return pin(
        entries.select(explode("entries").alias("ngram", "log_ratio"))
        .dropna()
        .distinct()
    )


def _is_discriminative(class_shares: list[float], min_evidence: float) -> Column:
    """Check that an n-gram's class rate ratio reaches ``MIN_RATE_RATIO`` with a G statistic above ``min_evidence``."""
    pooled = col("n0") + col("n1")
    rates = [col(f"n{label}") / share for label, share in enumerate(class_shares)]
    g_statistic = 2 * sum(
        zeroifnull(col(f"n{label}") * log(rate / pooled))
        for label, rate in enumerate(rates)
    )
    meets_rate_ratio = greatest(*rates) >= MIN_RATE_RATIO * least(*rates)
    return meets_rate_ratio & (g_statistic > min_evidence)


def _filter_words_by_ngrams(words: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return the rows of ``words`` that contain any of the ``ngrams``."""
    with_ngrams = words.mapInArrow(
        _append_ngrams, f"{_WORD_COUNTS_SCHEMA}, ngrams array<bigint>"
    )
    exploded = with_ngrams.select(*words.columns, explode("ngrams").alias("ngram"))
    return (
        exploded.join(broadcast_if_small(ngrams), "ngram", "left_semi")
        .select(*words.columns)
        .distinct()
    )


def _aggregate_ngram_counts(words: DataFrame) -> DataFrame:
    return _sum_counts(
        words.mapInArrow(_count_ngrams, "ngram bigint, n0 bigint, n1 bigint"), "ngram"
    )


def _sum_counts(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.limit_batch_bytes(batches):
        text_indices, codes, words = tokenize_words(batch["text"], once_per_text=True)
        labels = batch["label"].to_numpy()[text_indices]
        counts = {
            f"n{label}": np.bincount(codes[labels == label], minlength=len(words))
            for label in (0, 1)
        }
        yield pa.record_batch({"word": words} | counts)


def _append_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_indices, ngrams = extract_ngrams(batch["word"])
        yield batch.append_column(
            "ngrams",
            arrays.to_lists(
                ngrams, arrays.lengths_to_offsets(np.bincount(word_indices))
            ),
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_indices, ngrams = extract_ngrams(batch["word"])
        codes, unique_ngrams = arrays.factorize(ngrams)
        sums = {
            name: np.bincount(codes, batch[name].to_numpy()[word_indices]).astype(
                np.int64
            )
            for name in ("n0", "n1")
        }
        yield pa.record_batch({"ngram": unique_ngrams} | sums)


def _continuation_probabilities(
    suffixes: np.ndarray, continuation_counts: np.ndarray
) -> np.ndarray:
    """Compute the shared backoff P(byte | previous byte) from the distinct n-gram count of each two-byte suffix."""
    bigram_counts = np.bincount(suffixes, continuation_counts, 1 << 16).reshape(
        256, 256
    )
    unigram_probs = _apply_discounting(
        (bigram_counts > 0).sum(axis=0), np.full(256, 1 / 256)
    )
    return _apply_discounting(bigram_counts, unigram_probs).ravel()[suffixes]


def _apply_discounting(counts: np.ndarray, lower_order_probs: np.ndarray) -> np.ndarray:
    """Apply absolute discounting along the last axis and interpolate with ``lower_order_probs``."""
    discounts = np.minimum(counts, DISCOUNT)
    totals = counts.sum(axis=-1, keepdims=True)
    smoothed = (
        counts - discounts + discounts.sum(axis=-1, keepdims=True) * lower_order_probs
    )
    return np.where(totals > 0, smoothed / np.maximum(totals, 1), lower_order_probs)
