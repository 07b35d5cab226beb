"""Score toxicity using the likelihood ratio between language models of toxic and non-toxic text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode_outer,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lakeload.llm import arrays, kneser_ney
from lakeload.llm.corpus import select_text_columns
from lakeload.llm.logistic import fit_logistic_curve
from lakeload.llm.sieve import BloomFilterLookup
from lakeload.llm.workers import ship_library
from lakeload.operators.skew import skew_aware_join
from lakeload.session import pin

# G-test threshold above which an n-gram's frequency is considered to differ between the classes. About one n-gram
# in twenty million exceeds it by chance.
MIN_EVIDENCE = 30.0
MAX_BROADCAST_NGRAMS = 4_000_000

# Smoothing term added to the word count, so that one unusual word cannot give a very short text an extreme score.
_NEUTRAL_WORDS = 10
# Clipping range and rounding precision used to bin log ratios for calibration.
_RATIO_RANGE, _RATIO_DIGITS = 10.0, 3
_CALIBRATION_RIDGE = 1e-4


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-n-gram log-likelihood ratios between the two models, from ``kneser_ney.train_log_ratios``."""

    table: DataFrame
    max_broadcast: int = MAX_BROADCAST_NGRAMS

    def per_word(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``log_ratio``, its log-likelihood ratio divided by the smoothed word count.

        A table of up to ``max_broadcast`` n-grams is broadcast; a larger one is joined, with the same result.
        """
        ship_library(df.sparkSession)
        base_schema = df.drop("text").schema
        if self._shipped:
            output_schema = _extend_schema(base_schema, "words bigint, total double")
            sums_df = df.mapInArrow(partial(_sum_ratios, self._shipped), output_schema)
        else:
            sums_df = self._joined(df, base_schema)
        return sums_df.select(
            *base_schema.names,
            (col("total") / (col("words") + _NEUTRAL_WORDS)).alias("log_ratio"),
        )

    @cached_property
    def _shipped(self) -> Broadcast | None:
        if self.table.count() > self.max_broadcast:
            return None
        columns = self.table.select("ngram", "log_ratio").toArrow().columns
        return self.table.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in columns]
        )

    def _joined(self, df: DataFrame, base_schema: StructType) -> DataFrame:
        ngrams_df = df.mapInArrow(
            _list_ngrams,
            _extend_schema(base_schema, "words bigint, ngrams array<bigint>"),
        )
        indexed_df = pin(ngrams_df.withColumn("_row", monotonically_increasing_id()))
        exploded_df = indexed_df.withColumn("ngram", explode_outer("ngrams")).drop(
            "ngrams"
        )
        contexts_df = self.table.select(
            col("ngram").alias("context"), col("log_ratio").alias("unseen")
        )
        keys_df = exploded_df.select(
            "ngram", col("ngram").bitwiseAND(kneser_ney.CONTEXT_MASK).alias("context")
        ).distinct()
        ratios_df = pin(
            keys_df.join(contexts_df, "context").join(self.table, "ngram", "left")
        )
        total = zeroifnull(F.sum(coalesce("log_ratio", "unseen"))).alias("total")
        return (
            skew_aware_join(exploded_df, ratios_df, "ngram")
            .groupBy("_row", "words", *base_schema.names)
            .agg(total)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A likelihood-ratio classifier whose output is calibrated to a probability with Platt scaling."""

    ratio: LikelihoodRatio
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, min_evidence: float = MIN_EVIDENCE
    ) -> ToxicityModel:
        """Train on every document that has a row in ``labels`` (``doc_id``, ``toxic``).

        Null ids and null labels are ignored. Texts are deduplicated and treated as toxic if any of their labels is
        toxic. Unless both classes are present, all texts get the same score, which is low if there are no labels.
        """
        ship_library(docs.sparkSession)
        label = F.max((col("toxic").cast("int") != 0).cast("int")).alias("label")
        doc_labels_df = pin(
            labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(label)
        )
        labelled_df = BloomFilterLookup(doc_labels_df, "doc_id").matched(
            select_text_columns(docs)
        )
        train_df = pin(labelled_df.groupBy("text").agg(F.max("label").alias("label")))
        ratio = LikelihoodRatio(kneser_ney.train_log_ratios(train_df, min_evidence))
        return cls(ratio, *_fit_platt_scaling(ratio.per_word(train_df)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``log_ratio`` and ``score`` (the toxicity probability) for each input row.

        The score depends only on the text. Null texts and texts with no words have a log ratio of zero.
        """
        logit = self.slope * col("log_ratio") + self.intercept
        return self.ratio.per_word(select_text_columns(docs)).withColumn(
            "score", 1 / (1 + exp(-logit))
        )


def _fit_platt_scaling(ratios_df: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling with smoothed targets and one non-toxic pseudo-observation at log ratio zero."""
    ratio_bin = F.round(
        least(greatest("log_ratio", lit(-_RATIO_RANGE)), lit(_RATIO_RANGE)),
        _RATIO_DIGITS,
    )
    bins, labels, counts = np.array(
        [(0.0, 0, 1), *sorted(ratios_df.groupBy(ratio_bin, "label").count().collect())]
    ).T
    toxic_count = counts @ labels
    non_toxic_count = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (toxic_count + 1) / (toxic_count + 2), 1 / (non_toxic_count + 2)
    )
    return fit_logistic_curve(bins, targets, counts, _CALIBRATION_RIDGE)


def _extend_schema(schema: StructType, fields_ddl: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(fields_ddl)])


def _sum_ratios(
    shipped: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model_ngrams, log_ratios = shipped.value
    log_ratios = np.append(log_ratios, 0.0)
    for batch in arrays.limit_batch_bytes(batches):
        text_idx, codes, words = kneser_ney.tokenize_words(batch["text"])
        word_idx, ngrams = kneser_ney.extract_ngrams(words)
        lookup_keys = np.concatenate([ngrams, ngrams & kneser_ney.CONTEXT_MASK])
        ngram_idx, context_idx = arrays.find_indices(lookup_keys, model_ngrams).reshape(
            2, -1
        )
        word_totals = np.bincount(
            word_idx,
            log_ratios[np.where(ngram_idx >= 0, ngram_idx, context_idx)],
            len(words),
        )
        text_totals = np.bincount(text_idx, word_totals[codes], len(batch)).astype(
            float
        )
        yield _replace_text_column(
            batch, words=np.bincount(text_idx, minlength=len(batch)), total=text_totals
        )


def _list_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.limit_batch_bytes(batches):
        text_idx, codes, words = kneser_ney.tokenize_words(batch["text"])
        word_idx, ngrams = kneser_ney.extract_ngrams(words.take(codes))
        text_ngrams = arrays.to_lists(
            ngrams,
            arrays.lengths_to_offsets(
                np.bincount(text_idx[word_idx], minlength=len(batch))
            ),
        )
        yield _replace_text_column(
            batch, words=np.bincount(text_idx, minlength=len(batch)), ngrams=text_ngrams
        )


def _replace_text_column(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name] for name in batch.column_names if name != "text"} | columns
    )
