"""Detect PII leaks: values of encrypted columns that also appear unencrypted in free-text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, lower, regexp_extract_all

from lakeload.functions.crypto import create_ephemeral_tokenizer
from lakeload.operators.relational import union_all
from lakeload.operators.skew import skew_aware_join
from lakeload.session import pin

# A token is a maximal run of these characters. Only tokens containing '@' or starting with '+' can be contacts.
_CONTACT_CHAR_CLASS = "[A-Za-z0-9._+@-]"
_CONTACT_PATTERNS = {
    "email": f"[A-Za-z0-9._+-]*+@{_CONTACT_CHAR_CLASS}*+",
    "phone": rf"\+{_CONTACT_CHAR_CLASS}*+",
}


def _extract_contacts(
    rows: DataFrame, text_column: str, pattern: str, *kept: Column | str
) -> DataFrame:
    """Return one row per ``token`` in ``text_column`` that matches ``pattern``, along with the ``kept`` columns."""
    matches = regexp_extract_all(
        text_column, lit(f"(?<!{_CONTACT_CHAR_CLASS})(?:{pattern})"), 0
    )
    candidates_df = rows.where(
        col(text_column).contains("@") | col(text_column).contains("+")
    )
    return candidates_df.select(*kept, explode(matches).alias("token"))


def find_leaked_contacts(
    text_df: DataFrame, id_column: str, text_column: str, people: DataFrame
) -> DataFrame:
    """Count the distinct ``people.email`` and ``people.phone`` values found in free text, per text ID and ``kind``.

    The matches are small relative to the text, so they are checkpointed and hot keys are detected from them.
    Contacts are tokenized with an ephemeral per-call secret before being shuffled or checkpointed.
    """
    contacts_df = union_all(
        _extract_contacts(people, kind, pattern, lit(kind).alias("kind"))
        for kind, pattern in _CONTACT_PATTERNS.items()
    )
    matches_df = _extract_contacts(
        text_df, text_column, "|".join(_CONTACT_PATTERNS.values()), id_column
    )
    tokenized_contact = create_ephemeral_tokenizer()(lower("token"))
    contacts_df, matches_df = (
        df.withColumn("token", tokenized_contact).distinct()
        for df in (contacts_df, matches_df)
    )
    return (
        skew_aware_join(pin(matches_df), contacts_df, "token", "inner")
        .groupBy(id_column, "kind")
        .agg(count("*").alias("hits"))
    )
