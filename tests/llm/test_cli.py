import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeload.llm.cli import main
from lakeload.llm.token_files import read_tokens
from tests.compare import assert_rows
from tests.llm.corpora import generate_prose

DUPLICATED_TEXT = generate_prose(random.Random(1), 60)
# The email address and token are fake test values.
SENSITIVE_TEXT = (
    'Write to ann@example.org today. token = "3f9a1c7e5b2d8046a9c3e1f7b5d20864c7a9e3f1"'
)
TEXTS = {1: DUPLICATED_TEXT, 2: DUPLICATED_TEXT + " More.", 3: SENSITIVE_TEXT, 4: None}


@pytest.fixture
def table(tmp_path):
    def write_table(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, table, tmp_path):
    """Return a function that runs a CLI command on ``TEXTS`` and returns its output directory."""
    input_path = table("documents", doc_id=list(TEXTS), text=list(TEXTS.values()))
    output_dir = str(tmp_path / "output")

    def run_command(name, *options):
        main([name, input_path, output_dir, *options], spark)
        return output_dir

    return run_command


@pytest.mark.parametrize(
    "command, condition, doc_ids",
    [
        ("clean --min-words 5", "true", [1, 2, 3]),
        ("dedup", "true", [1, 3, 4]),
        ("strip-repeats", "length(kept) < n_bytes", [2]),
        ("redact-secrets", "contains(text, '[SECRET]')", [3]),
        ("find-pii", "contains(redacted, '[EMAIL]')", [3]),
    ],
)
def test_single_input_commands(spark, run, command, condition, doc_ids):
    assert_rows(
        spark.read.parquet(run(*command.split())).where(condition).select("doc_id"),
        zip(doc_ids),
    )


def test_pairs_command_writes_pairs_and_membership(spark, run):
    output_dir = run("pairs", "--words", "4")
    assert_rows(spark.read.parquet(f"{output_dir}/pairs"), [(1, 2, 57, 58)])
    assert_rows(spark.read.parquet(f"{output_dir}/membership"), zip(TEXTS, TEXTS))


def test_decontaminate_drops_documents_matching_benchmark(spark, run, table):
    output_dir = run(
        "decontaminate",
        "--benchmark",
        table("benchmark", item_id=[1], text=[DUPLICATED_TEXT[20:90]]),
    )
    assert_rows(spark.read.parquet(output_dir), [(3, SENSITIVE_TEXT), (4, None)])


def test_score_toxicity_includes_unlabeled_documents(spark, run, table):
    output_dir = run(
        "score-toxicity", "--labels", table("labels", doc_id=[1], toxic=[0])
    )
    assert_rows(
        spark.read.parquet(output_dir).where("score < 0.5").select("doc_id"), zip(TEXTS)
    )


def test_token_files_round_trip(spark, run, ids_of):
    expected = [(doc_id, len(ids_of(text))) for doc_id, text in TEXTS.items()]
    assert_rows(
        read_tokens(spark, run("tokenize")).select("doc_id", "n_tokens"), expected
    )


def test_packed_sequences_match_window_size(spark, run):
    assert_rows(
        spark.read.parquet(run("pack", "--window", "32"))
        .selectExpr("length(ids)")
        .distinct(),
        [(128,)],
    )


def test_refuses_to_overwrite_existing_output(spark, run):
    output_dir = run("shard", "--shards", "2")
    with pytest.raises(SystemExit, match="2"):
        run("clean")
    assert_rows(spark.read.parquet(output_dir).select("doc_id", "text"), TEXTS.items())
