"""String cleaning: remove line breaks and replace null sentinels with nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace, when
from pyspark.sql.types import StringType

# All Unicode line boundaries: LF, VT, FF, CR, FS, GS, RS, NEL, LS and PS. CRLF counts as one line break.
_LINE_BREAK_CHARS = r"\n\x0B\f\r\x1C\x1D\x1E\x85\x{2028}\x{2029}"
LINE_BREAK = rf"[{_LINE_BREAK_CHARS}](?:(?<=\r)\n)?"
_SINGLE_LINE = f"[ -~]*+[^{_LINE_BREAK_CHARS}]*+"

# Strings that export tools write for missing values.
NULL_SENTINELS = ("", "None", "NaT", "nan")
_NULL_SENTINEL_LINE = f"(?:{'|'.join(NULL_SENTINELS)}){LINE_BREAK}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def flatten_lines(text: Column) -> Column:
    """Strip one trailing line break and replace each remaining one with a space."""
    return regexp_replace(regexp_replace(text, rf"{LINE_BREAK}\z", ""), LINE_BREAK, " ")


def nullify_sentinels(text: Column) -> Column:
    """Replace values in ``NULL_SENTINELS`` with null. Matching is case- and whitespace-sensitive."""
    return when(~text.isin(*NULL_SENTINELS), text)


def clean_text(text: Column) -> Column:
    """Flatten lines, then replace null sentinels with null.

    Nesting ``flatten_lines`` in ``nullify_sentinels`` would flatten every value twice. Instead, single-line values
    (the common case) are only scanned, and the rest are flattened once.
    """
    single_line_case = when(is_full_match(text, _SINGLE_LINE), nullify_sentinels(text))
    return single_line_case.when(
        ~is_full_match(text, _NULL_SENTINEL_LINE), flatten_lines(text)
    )


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def clean_strings(df: DataFrame) -> DataFrame:
    """Apply ``clean_text`` to every top-level string column. Array elements are left unchanged."""
    return df.withColumns({name: clean_text(col(name)) for name in string_columns(df)})
