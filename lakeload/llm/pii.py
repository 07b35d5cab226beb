"""Detect personally identifiable information (PII) using weak supervision.

Regex, gazetteer and context labelers vote on candidate spans. A label model estimates their reliability from the
votes across the corpus and gives every candidate a soft label. A classifier trained on these labels makes the
final decision. It also uses shape and context-word features, so it learns cues that no labeler covers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from lakeload.llm.arrays import (
    limit_batch_bytes,
    to_contiguous_array,
    offsets_to_parent_indices,
)
from lakeload.llm.corpus import select_text_columns
from lakeload.llm.label_model import LabelModel
from lakeload.llm.logistic import fit_sparse_logistic, sigmoid
from lakeload.llm.pii_labelers import KINDS, LABELERS, Candidate, candidates
from lakeload.llm.workers import ship_library
from lakeload.session import pin

MAX_TRAINING_SPANS = 50_000

_NUM_FEATURES = 1 << 16
_SHAPE_CHARS = 40
_EXAMPLES_SCHEMA = pa.schema(
    {"votes": pa.list_(pa.int32()), "features": pa.list_(pa.int32())}
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
            "score": pa.float64(),
        }
    )
)
_RESULT_SCHEMA = (
    "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, base: boolean, score: double>>, "
    "redacted string"
)

Span = tuple[str, int, int, bool, float]


@dataclass(frozen=True)
class PiiModel:
    """A PII detector consisting of a label model and the span classifier's hashed-feature weights."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, max_training_spans: int = MAX_TRAINING_SPANS
    ) -> PiiModel:
        """Fit the label model on all candidates and the classifier on up to ``max_training_spans`` distinct ones."""
        ship_library(docs.sparkSession)
        features_df = (
            select_text_columns(docs)
            .select("text")
            .mapInArrow(_extract_examples, "votes array<int>, features array<int>")
        )
        examples_df = pin(features_df.groupBy("votes", "features").count())

        # Safe to collect: there are at most 3 ** len(LABELERS) distinct vote patterns.
        vote_counts = (
            examples_df.groupBy("votes")
            .agg(F.sum("count").alias("count"))
            .orderBy("votes")
            .toArrow()
        )
        label_model = LabelModel.fit(
            _vote_matrix(vote_counts), vote_counts["count"].to_numpy()
        )

        sample_modulus = examples_df.count() // max_training_spans + 1
        sampled_df = examples_df.where(xxhash64("features") % sample_modulus == 0)
        sample = (
            sampled_df.orderBy(F.hash("features")).limit(max_training_spans).toArrow()
        )
        features = to_contiguous_array(sample["features"])
        targets = label_model.probabilities(_vote_matrix(sample))
        row_indices = offsets_to_parent_indices(features.offsets.to_numpy())
        return cls(
            label_model,
            fit_sparse_logistic(
                features.flatten().to_numpy(), row_indices, targets, _NUM_FEATURES
            ),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each input row's ``doc_id``, PII ``spans``, and text ``redacted`` with markers such as [EMAIL].

        A span has ``kind``, ``start`` and ``end`` in code points, ``base`` and the classifier's ``score``. Spans
        are ordered by kind, then start. Null texts are treated as empty. Null or duplicate ids pass through.
        """
        ship_library(docs.sparkSession)
        return select_text_columns(docs).mapInArrow(
            partial(_detect_pii_batches, self), _RESULT_SCHEMA
        )

    def score(self, span: Candidate) -> float:
        """Return the predicted probability that a candidate is PII."""
        return float(
            sigmoid(self.weights[_features(span, _apply_labelers(span))].sum())
        )

    def spans(self, text: str) -> list[Span]:
        """Return all base spans, plus accepted candidates that overlap no base or higher-scoring selected span."""
        scored = [(span, self.score(span)) for span in candidates(text)]
        selected = []
        covered = bytearray(len(text) if scored else 0)
        for span, score in sorted(
            scored, key=lambda pair: (not pair[0].is_base, -pair[1])
        ):
            if (
                span.is_base
                or score > 0.5
                and covered.find(1, span.start, span.end) < 0
            ):
                selected.append((span.kind, span.start, span.end, span.is_base, score))
                covered[span.start : span.end] = b"\1" * len(span.value)
        return sorted(selected, key=lambda span: (KINDS.index(span[0]), span[1]))


def redacted(text: str, spans: list[Span]) -> str:
    """Replace each span with a redaction marker. Overlapping spans share the first one's marker."""
    parts, last_end = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= last_end:
            parts += [text[last_end:start], f"[{kind.upper()}]"]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])


def _apply_labelers(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return (
        to_contiguous_array(table["votes"])
        .flatten()
        .to_numpy()
        .reshape(-1, len(LABELERS))
    )


def _features(span: Candidate, votes: list[int]) -> list[int]:
    shape = re.sub(r"\d", "9", re.sub(r"[^\W\d_]+", "a", span.value[:_SHAPE_CHARS]))
    vote_features = [
        f"vote {labeler_idx} {vote}" for labeler_idx, vote in enumerate(votes) if vote
    ]
    context_features = [f"before {word}" for word in span.before[-2:]] + [
        f"after {word}" for word in span.after
    ]
    kind_features = [
        "",
        f"votes {votes}",
        f"shape {shape}",
        *vote_features,
        *context_features,
    ]
    return [
        zlib.crc32(name.encode()) % _NUM_FEATURES
        for name in (*vote_features, *(f"{span.kind} {name}" for name in kind_features))
    ]


def _extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        spans = [
            span for text in batch["text"].to_pylist() for span in candidates(text)
        ]
        votes = [_apply_labelers(span) for span in spans]
        yield pa.record_batch(
            [votes, list(map(_features, spans, votes))], schema=_EXAMPLES_SCHEMA
        )


def _detect_pii_batches(
    model: PiiModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        texts = batch["text"].to_pylist()
        spans = [model.spans(text) for text in texts]
        columns = [
            batch["doc_id"],
            pa.array(spans, _SPANS_TYPE),
            list(map(redacted, texts, spans)),
        ]
        yield pa.record_batch(columns, names=["doc_id", "spans", "redacted"])
