"""Queries that run each operator on a directory with the ``documents``, ``labels`` and ``benchmark`` tables.

The results are reports, with counts and digests in place of the texts and ids that the operators produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from lakeload.llm.corpus import read_documents, read_table
from lakeload.llm.decontamination import find_contamination
from lakeload.llm.near_duplicates import find_similar_groups
from lakeload.llm.packing import pack_documents
from lakeload.llm.pii import PiiModel
from lakeload.llm.pii_labelers import BASE_KINDS
from lakeload.llm.quality import assess_quality
from lakeload.llm.repeated_passages import remove_repeated_passages
from lakeload.llm.secret_examples import generate_synthetic_findings
from lakeload.llm.secret_scan import SecretScanner
from lakeload.llm.sharding import assign_shards
from lakeload.llm.token_files import read_tokens, write_tokens
from lakeload.llm.tokens import Vocabulary
from lakeload.llm.toxicity import ToxicityModel
from lakeload.session import new_working_path

SHARDS = 16
FOLDS = 5


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    assignments_df = assign_shards(read_documents(spark, data_dir), SHARDS)
    balance_strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments_df.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` fold (a fifth of the labels)."""
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "log_ratio"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and a digest of each document's well-formed PII spans, plus a list of all its spans."""
    docs = read_documents(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pii_df = PiiModel.fit(docs).find(docs)
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and Jaccard similarity >= 0.75."""
    return find_similar_groups(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's candidate and secret counts, secret spans, and a digest of the redacted text."""
    scanned_df = SecretScanner.fit(generate_synthetic_findings(spark)).scan(
        read_documents(spark, data_dir), path="source"
    )
    secrets = F.filter("candidates", lambda candidate: candidate["is_secret"])
    spans = transform(
        secrets, lambda secret: concat_ws(":", secret["start"], secret["end"])
    )
    return scanned_df.select(
        "doc_id",
        size("candidates").cast("long").alias("n_candidates"),
        size(secrets).cast("long").alias("n_secrets"),
        array_join(spans, ",").alias("spans"),
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and report each document's offset, token count and checksum."""
    output_dir = new_working_path(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary.load(spark), output_dir
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and filter result, followed by counts of removed lines and characters."""
    quality_df = assess_quality(read_documents(spark, data_dir)).drop("clean_text")
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(
        *leading_columns, *quality_df.drop(*leading_columns).columns
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contaminated document and matching benchmark item, with their edit distance."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50+ byte passages of an earlier one, and a digest of the rest."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece after packing into 1,024-token sequences."""
    return pack_documents(
        read_documents(spark, data_dir), Vocabulary.load(spark)
    ).layout()
