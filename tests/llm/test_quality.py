import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from lakeload.llm.quality import QualityRules, assess_quality, clean_documents
from tests.compare import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import get_explain_output

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    random_rows = [
        (n, "".join(rng.choices("aaabA😀#|    \n\n\t\r", k=rng.randint(0, 300))))
        for n in range(200)
    ]
    rows = (
        random_rows
        + [(300, "a a a"), (301, "a a a a"), (302, "a b")]
        + make_edge_case_rows()
    )
    expected = [
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    ]
    assert_rows(
        assess_quality(documents(spark, rows)).select("doc_id", *METRIC_COLUMNS),
        expected,
    )


def test_classifies_lines_by_violated_rule(frame):
    cases = [
        ("An ordinary sentence ends here.", None),
        ("One sentence ends. The next is cut o", None),
        ("Is a > b in this rather long sentence, or is it not?", None),
        (" \t", None),
        ("Home | Shop | About us.", "navigation"),
        ("Home » News » Sport", "navigation"),
        ("  Read more…", "navigation"),
        ("© 2020 Acme. All Rights Reserved.", "boilerplate"),
        (
            "The court found that the privacy policy was " + "very " * 30 + "vague.",
            None,
        ),
        ("no sentence ends in this line", "punctuation"),
        ("BUY!! NOW!! CHEAP!! pills.", "punctuation"),
        ("one### two$$$ three.%%%", "punctuation"),
    ]
    lines_df = frame("line string", [(line,) for line, _ in cases])
    assert_rows(
        lines_df.select("line", QualityRules().fault(col("line")).alias("fault")), cases
    )


def test_filters_lines_then_drops_documents_over_removal_threshold(spark):
    clean_text = generate_prose(random.Random(2), 80)
    menu = " | ".join(generate_prose(random.Random(3), 120).split())
    rows = [
        (1, clean_text + "\n\n"),
        (2, f"Menu\n{clean_text}\nAll rights reserved."),
        (3, f"{menu}\n{clean_text}"),
        (4, "Too short."),
    ]
    docs = documents(spark, rows).withColumn("n_chars", lit(7))
    cleaned = clean_documents(docs)
    assert cleaned.dtypes == docs.dtypes
    extra_values = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    assert_rows(
        cleaned,
        [
            (1, clean_text + "\n\n", *extra_values, 7),
            (2, clean_text, *extra_values, len(clean_text)),
        ],
    )
    quality_df = assess_quality(docs).select(
        "doc_id", "base_failed", "kept", "n_navigation_lines", "n_boilerplate_lines"
    )
    assert_rows(
        quality_df.where("doc_id > 1"),
        [(2, False, True, 1, 1), (3, False, False, 1, 0), (4, True, False, 0, 0)],
    )


@pytest.mark.parametrize(
    "rows, kept",
    [([], []), (make_edge_case_rows(), [None, 9004, 9005, 9005, 9006, 9006, 9007])],
)
def test_handles_edge_case_rows_and_empty_input(spark, rows, kept):
    assert_rows(
        clean_documents(documents(spark, rows)).select("doc_id"),
        [(doc_id,) for doc_id in kept],
    )


def test_cleaning_plan_has_no_shuffle_or_python_udf(spark):
    docs = spark.range(3).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    plan = get_explain_output(clean_documents(docs), "simple")
    assert (
        not re.search("Exchange|Python|Arrow", plan) and plan.count("sort_array") == 1
    )
