"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeload.session import create_literal_df

Row = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "chunk",
    "size",
    "digest",
    "count",
    "key",
    "label",
    "score",
    "kept",
    "words",
    "path",
    "values",
    "ids",
    "start",
    "shard",
    "spans",
    "a.b",
)
_SYLLABLES = (
    "ba co di fu ga he jo ki lu me no pa qui ro su te vo wa xe yo zu ré ñu".split()
)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words, formatted as one sentence per line."""
    return "\n".join(
        " ".join(words(rng, min(12, count - offset))).capitalize() + "."
        for offset in range(0, count, 12)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


def make_edge_case_rows() -> list[Row]:
    """Return rows with nulls, blanks, extreme and duplicate IDs, duplicate rows, mixed scripts and very long texts."""
    rng = random.Random(99)
    duplicate_text = generate_prose(rng, 70)
    null_id_text = generate_prose(rng, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c "),
        (None, null_id_text),
        (None, None),
        (9004, null_id_text),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, generate_prose(rng, 55)),
        (9006, generate_prose(rng, 65)),
        (-(2**63), "Ünï\xa0cödé 😀 漢字\N{LINE SEPARATOR}ΣΊΣΥΦΟΣ İ\x00nul\x85end"),
        (2**63 - 2, "x"),
        (9007, generate_prose(rng, 30_000)),
        (9008, "a" * 100_000),
        (9009, "7" * 50_000),
        (9010, "ha ho " * 10_000),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with extra columns to expose name collisions."""
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    return docs_df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )
