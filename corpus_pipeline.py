"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. Null text is treated as empty, extra columns are passed
through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.llm.corpus import read_documents, read_table
from lakeload.llm.decontamination import drop_contaminated
from lakeload.llm.near_duplicates import drop_near_duplicates
from lakeload.llm.packing import pack_documents
from lakeload.llm.quality import clean_documents
from lakeload.llm.secret_examples import generate_synthetic_findings
from lakeload.llm.secret_scan import SecretScanner
from lakeload.llm.tokens import Vocabulary
from lakeload.session import new_working_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are too short, too repetitive or too heavily filtered."""
    return clean_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ID per group. Rows with a null ID are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, keeping all documents. The optional ``source`` column is the file path."""
    return SecretScanner.fit(generate_synthetic_findings(spark)).redact(
        docs, "source" if "source" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 1,024-token sequence."""
    return pack_documents(docs, Vocabulary.load(spark)).pieces()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output in the shared working directory."""
    working_dir = new_working_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{working_dir}/{name}")
        docs = spark.read.parquet(f"{working_dir}/{name}")
    return docs
