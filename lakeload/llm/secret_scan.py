"""Detect credentials in text: a high-recall regex extracts candidates, and a random forest filters false positives.

The forest is trained with Spark ML and compiled to a single SQL expression. Scanning therefore uses only row-level
column expressions, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from lakeload.llm.corpus import wrap_rows, select_text_columns, unwrap_rows
from lakeload.llm.secret_features import CANDIDATE_PATTERN, features
from lakeload.operators.relational import with_optimizer_barrier
from lakeload.session import pin

REDACTION_MARKER = "[SECRET]"
CONTEXT_CHARS = 48


@dataclass(frozen=True)
class SecretScanner:
    """Detect and redact secrets using a random forest compiled to SQL.

    ``forest`` is a SQL expression for the fraction of trees that classify the feature array ``x`` as a secret.
    Candidates that score above ``threshold`` are treated as secrets.
    """

    forest: str
    threshold: float = 0.5

    @classmethod
    def fit(
        cls, findings: DataFrame, num_trees: int = 21, max_depth: int = 9, seed: int = 0
    ) -> SecretScanner:
        """Train on all labelled ``findings``: ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

        These columns match the candidate fields from ``scan``, with ``is_secret`` as the label. Rows with a null
        value or label are ignored, and at least one row must remain.
        """
        labelled_df = findings.dropna(subset=["value", "is_secret"])
        feature_vector = _feature_array(
            struct("value", "before", "after", "path")
        ).alias("x")
        training_df = pin(
            labelled_df.select(
                feature_vector, col("is_secret").cast("double").alias("label")
            )
        )
        if training_df.isEmpty():
            raise ValueError("There is no labelled finding to train on.")
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=seed
        )
        model = classifier.fit(training_df.withColumn("features", array_to_vector("x")))
        return cls(
            f"({' + '.join(_tree_to_sql(tree.toDebugString) for tree in model.trees)}) / {num_trees}"
        )

    def scan(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Return ``doc_id``, the scored ``candidates`` and the ``redacted`` text for each input row.

        Each candidate has ``start`` and ``end`` offsets in code points, ``score``, ``is_secret``, and the fields
        that ``fit`` expects. ``path`` names the source path column. Null texts and paths are treated as empty.
        Ids are passed through unchanged, including nulls and duplicates.
        """
        segment_lengths = transform(
            "values", lambda value, index: length(col("gaps")[index]) + length(value)
        )

        def annotate_finding(finding: Column, index: Column) -> Column:
            end = col("ends")[index]
            score = col("scores")[index]
            with_span = finding.withField(
                "start", end - length(finding["value"])
            ).withField("end", end)
            return with_span.withField("score", score).withField(
                "is_secret", score > self.threshold
            )

        scored_df = self._scored(select_text_columns(docs, _path_or_empty(path)))
        scored_df = scored_df.withColumn(
            "ends", with_optimizer_barrier(_prefix_sums(segment_lengths))
        )
        return scored_df.select(
            "doc_id",
            transform("findings", annotate_finding).alias("candidates"),
            "redacted",
        )

    def redact(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Replace every detected secret with ``REDACTION_MARKER``, preserving all rows and columns."""
        return unwrap_rows(
            self._scored(wrap_rows(docs, _path_or_empty(path))), "redacted"
        )

    def score(self, findings: DataFrame) -> DataFrame:
        """Add the forest's ``score`` to existing findings, such as those from another scanner."""
        feature_vector = _feature_array(struct("value", "before", "after", "path"))
        features_df = findings.select(
            struct("*").alias("row"), with_optimizer_barrier(feature_vector).alias("x")
        )
        return features_df.select(
            col("row").withField("score", expr(self.forest)).alias("row")
        ).select("row.*")

    def _scored(self, df: DataFrame) -> DataFrame:
        """Add candidate ``values``, the surrounding text (``gaps``), ``findings``, ``scores`` and ``redacted``."""

        def build_finding(value: Column, index: Column) -> Column:
            before = right(col("gaps")[index], lit(CONTEXT_CHARS)).alias("before")
            after = left(col("gaps")[index + 1], lit(CONTEXT_CHARS)).alias("after")
            return struct(value.alias("value"), before, after, "path")

        def build_redacted_segment(gap: Column, index: Column) -> Column:
            is_secret = get("scores", index) > self.threshold
            return concat_ws(
                "",
                gap,
                when(is_secret, REDACTION_MARKER).otherwise(get("values", index)),
            )

        gaps = when(size("values") > 0, split("text", CANDIDATE_PATTERN)).otherwise(
            array("text")
        )
        return (
            df.withColumn(
                "values",
                with_optimizer_barrier(
                    regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)
                ),
            )
            .withColumn("gaps", with_optimizer_barrier(gaps))
            .withColumn(
                "findings", with_optimizer_barrier(transform("values", build_finding))
            )
            .withColumn("vectors", transform("findings", _feature_array))
            .withColumn(
                "scores",
                with_optimizer_barrier(expr(f"transform(vectors, x -> {self.forest})")),
            )
            .withColumn(
                "redacted", array_join(transform("gaps", build_redacted_segment), "")
            )
        )


def _path_or_empty(path_col: str | None) -> Column:
    return coalesce(
        col(path_col).cast("string") if path_col else lit(None), lit("")
    ).alias("path")


def _feature_array(finding: Column) -> Column:
    return array(*features(finding).values())


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan; appending one sum at a time would be quadratic."""
    levels = sequence(lit(0), log2(size(values) + 1).cast("int"))

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(acc, lambda x, index: x + zeroifnull(get(acc, index - stride)))

    return aggregate(levels, values, scan_step)


def _tree_to_sql(debug_string: str) -> str:
    """Compile a tree's debug string (``If (feature 3 <= 0.5)``, ``Else ...`` and ``Predict: 1.0`` lines) to SQL."""
    lines = (
        line.split()
        for line in debug_string.splitlines()[1:]
        if not line.lstrip().startswith("Else")
    )

    def parse_subtree() -> str:
        match next(lines):
            case ["If", "(feature", feature_index, "<=", threshold]:
                return f"if(x[{feature_index}] <= {threshold.rstrip(')')}D, {parse_subtree()}, {parse_subtree()})"
            case ["Predict:", label]:
                return str(round(float(label)))
            case line:
                raise ValueError(f"Unexpected line in a tree: {line}")

    return parse_subtree()
