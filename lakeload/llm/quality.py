"""Line-level text cleaning: classify each line, remove failing lines, and reject documents that lose too much text.

All logic uses row-level column expressions, so no shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    col,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zeroifnull,
)

from lakeload.llm.corpus import WHITESPACE, wrap_rows, select_text_columns, unwrap_rows
from lakeload.operators.relational import with_optimizer_barrier

SYMBOLS = "#*$%&|<>"
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Navigation link texts, matched against the whole line.
NAVIGATION_LINES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "learn more",
    "log in",
    "sign in",
    "sign up",
    "subscribe",
    "share this",
    "contact us",
    "about us",
)
# Phrases that identify a short line as a legal or technical notice.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "copyright ©",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "powered by wordpress",
    "lorem ipsum",
)

_SENTENCE_END = "[.!?…。！？؟।]"
_MENU_SEPARATOR = " [|>»›·•] "
_NOISE = f"[{SYMBOLS}!?~^]{{2,}}"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for line-level and document-level quality filters.

    A line is *navigation* if it is a known link text, or a delimited list of items averaging ``max_item_words``
    words or fewer. It is *boilerplate* if it contains a known phrase and has at most ``max_notice_chars``
    characters. It fails the *punctuation* rule if it has no sentence-ending punctuation, or more than
    ``max_noise_percent`` symbol runs such as ``!!`` or ``###`` per hundred words. Blank lines never fail.

    A document is rejected if it has fewer than ``min_words`` words, more than ``max_repeat_percent`` of its words
    in repeated trigrams, or more than ``max_lost_percent`` of its characters in failing lines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    max_item_words: int = 3
    max_notice_chars: int = 160
    max_noise_percent: int = 30
    navigation_lines: Sequence[str] = NAVIGATION_LINES
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES

    def fault(self, line: Column) -> Column:
        """Return the first rule in ``LINE_RULES`` that the line violates, or null if it passes."""
        word_count = (
            octet_length(line)
            - octet_length(replace(line, lit(" ")))
            + lit(1).cast("long")
        )
        separator_count = regexp_count(line, lit(_MENU_SEPARATOR))
        is_menu = line.rlike(_MENU_SEPARATOR) & (
            word_count - separator_count <= self.max_item_words * (separator_count + 1)
        )
        is_short = length(line) <= self.max_notice_chars
        is_link = is_short & line.rlike(
            rf"(?iU)^\W*+{_build_phrase_pattern(self.navigation_lines)}\W*+$"
        )
        is_boilerplate = is_short & lower(line).rlike(
            _build_phrase_pattern(self.boilerplate_phrases)
        )
        is_noisy = (
            regexp_count(line, lit(_NOISE)).cast("long") * 100
            > self.max_noise_percent * word_count
        )
        return (
            when(_is_blank(line), None)
            .when(is_menu | is_link, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per input row with its quality metrics, ``kept`` flag and ``clean_text``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and
    ``n_repeat_words`` describe the text before cleaning; ``base_failed`` flags documents rejected on these metrics
    alone. ``n_<rule>_lines`` and ``lost_chars`` count the lines and characters removed by cleaning. Null and empty
    texts have no words and are rejected. IDs are passed through unchanged, including nulls and duplicates.
    """
    non_blank_lines = F.filter("lines", lambda line: ~_is_blank(line))
    metrics = {
        "n_words": col("n_words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": length(regexp_replace("text", f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
        "n_repeat_words": col("n_repeat_words"),
        **{
            f"n_{rule}_lines": size("faults") - size(array_remove("faults", rule))
            for rule in LINE_RULES
        },
        "lost_chars": col("lost_chars"),
    }
    metric_columns = [
        metric.cast("long").alias(name) for name, metric in metrics.items()
    ]
    return _apply_quality_rules(select_text_columns(docs), rules).select(
        "doc_id", *metric_columns, "base_failed", "kept", "clean_text"
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns preserved and failing lines removed."""
    return unwrap_rows(
        _apply_quality_rules(wrap_rows(docs), rules).where("kept"), "clean_text"
    )


def _apply_quality_rules(rows: DataFrame, rules: QualityRules) -> DataFrame:
    valid_lines = F.filter("lines", lambda _, index: col("faults")[index].isNull())
    is_repetitive = (
        col("n_repeat_words") * 100 > col("n_words") * rules.max_repeat_percent
    )
    exceeds_loss_threshold = (
        col("lost_chars") * 100 > length("text").cast("long") * rules.max_lost_percent
    )
    return (
        rows.withColumn("lines", with_optimizer_barrier(split("text", "\n")))
        .withColumn(
            "faults",
            with_optimizer_barrier(transform("lines", lambda line: rules.fault(line))),
        )
        .withColumn("clean_text", with_optimizer_barrier(array_join(valid_lines, "\n")))
        .withColumn("lost_chars", (length("text") - length("clean_text")).cast("long"))
        .withColumn(
            "words", with_optimizer_barrier(array_remove(split("text", WHITESPACE), ""))
        )
        .withColumn("n_words", size("words").cast("long"))
        .transform(_with_repeat_count)
        .withColumn("base_failed", (col("n_words") < rules.min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & ~exceeds_loss_threshold)
    )


def _with_repeat_count(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words in repeated trigrams. Sorting makes duplicate trigrams adjacent."""
    trigram_count = size("words") - 2
    first, second, third = (
        F.slice("words", start, trigram_count).alias(f"word{start}")
        for start in (1, 2, 3)
    )
    trigrams = arrays_zip(first, second, third).alias("phrase")
    sorted_trigrams = when(
        trigram_count > 1,
        sort_array(
            arrays_zip(trigrams, sequence(lit(1), trigram_count).alias("start"))
        ),
    )

    def is_repeated(trigram: Column, index: Column) -> Column:
        previous_phrase, next_phrase = (
            get("windows", index + offset)["phrase"] for offset in (-1, 1)
        )
        return (trigram["phrase"] == previous_phrase) | (
            trigram["phrase"] == next_phrase
        )

    repeated_positions = transform(
        F.filter("windows", is_repeated),
        lambda trigram: sequence(trigram["start"], trigram["start"] + 2),
    )
    repeated_word_count = zeroifnull(
        array_size(array_distinct(flatten(repeated_positions)))
    ).cast("long")
    return rows.withColumn(
        "windows", with_optimizer_barrier(sorted_trigrams)
    ).withColumn("n_repeat_words", with_optimizer_barrier(repeated_word_count))


def _is_blank(line: Column) -> Column:
    return line.rlike(rf"\A{WHITESPACE}*+\z")


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    """Build a regex matching any of the lowercased phrases. With no phrases, the regex never matches."""
    return (
        "(?:"
        + ("|".join(re.escape(phrase.lower()) for phrase in phrases) or "(?!)")
        + ")"
    )
