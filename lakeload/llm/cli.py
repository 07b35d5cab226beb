"""Run one step of preparing training data, from a Parquet table of documents into a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeload.llm.decontamination import MatchTolerance, drop_contaminated
from lakeload.llm.near_duplicates import drop_near_duplicates, find_similar_pairs
from lakeload.llm.packing import pack_documents
from lakeload.llm.pii import PiiModel
from lakeload.llm.quality import QualityRules, clean_documents
from lakeload.llm.repeated_passages import remove_repeated_passages
from lakeload.llm.secret_examples import generate_synthetic_findings
from lakeload.llm.secret_scan import SecretScanner
from lakeload.llm.sharding import write_shards
from lakeload.llm.shingles import ShingleSimilarity
from lakeload.llm.token_files import write_tokens
from lakeload.llm.tokens import Vocabulary
from lakeload.llm.toxicity import ToxicityModel
from lakeload.session import build_session
from lakeload.storage import folders


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand. Exit with status 2 before processing any data if the output folder already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if folders.exists(spark, args.output):
        parser.error(f"{args.output} exists already.")
    args.run(spark.read.parquet(args.documents), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m lakeload.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[DataFrame, Namespace], None], summary: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument("documents", help="Parquet table with doc_id and text")
        command.add_argument("output", help="folder to create")
        command.set_defaults(run=handler)
        return command

    command = add_command(
        "clean", _clean, "Remove bad lines, and the documents that lose too much."
    )
    command.add_argument("--min-words", type=int, default=QualityRules.min_words)
    command.add_argument(
        "--max-lost-percent", type=int, default=QualityRules.max_lost_percent
    )

    for command in (
        add_command(
            "dedup", _dedup, "Keep one document of each group of exact and near copies."
        ),
        add_command(
            "pairs",
            _find_similar_pairs,
            "Write the tables pairs, of similar texts, and membership, of their copies.",
        ),
    ):
        command.add_argument(
            "--words",
            type=int,
            default=ShingleSimilarity.words,
            help="words per shingle",
        )
        command.add_argument(
            "--percent",
            type=int,
            default=ShingleSimilarity.percent,
            help="least Jaccard index",
        )

    command = add_command(
        "strip-repeats",
        _strip_repeats,
        "Remove the passages that an earlier document has.",
    )
    command.add_argument("--min-bytes", type=int, default=50)

    command = add_command(
        "decontaminate",
        _decontaminate,
        "Drop the documents that contain a benchmark item.",
    )
    command.add_argument(
        "--benchmark", required=True, help="Parquet table with item_id and text"
    )
    command.add_argument(
        "--edit-percent", type=int, default=MatchTolerance.edit_percent
    )

    command = add_command(
        "redact-secrets",
        _redact_secrets,
        "Put a marker in the place of each credential.",
    )
    command.add_argument(
        "--findings",
        help="Parquet table of labelled findings (default: the starter set)",
    )
    command.add_argument(
        "--path-column", help="column that says where a text came from"
    )

    add_command(
        "find-pii",
        _find_pii,
        "List each document's personal data, with its redacted text.",
    )

    command = add_command(
        "score-toxicity",
        _score_toxicity,
        "Learn from the labelled documents, and score all.",
    )
    command.add_argument(
        "--labels", required=True, help="Parquet table with doc_id and toxic"
    )

    add_command("shard", _shard, "Write shards of near-equal size.").add_argument(
        "--shards", type=int, required=True
    )

    pack_command = add_command(
        "pack", _pack, "Write training sequences of equal length."
    )
    pack_command.add_argument(
        "--window", type=int, default=1024, help="tokens per sequence"
    )
    for command in (
        pack_command,
        add_command("tokenize", _tokenize, "Write binary files of token ids."),
    ):
        command.add_argument(
            "--tokenizer",
            help="the tokenizer's JSON file (default: from TOKENIZER_DIR)",
        )
        command.add_argument(
            "--end-id", type=int, default=0, help="id that closes each document"
        )
    return parser


def _clean(docs: DataFrame, args: Namespace) -> None:
    rules = QualityRules(
        min_words=args.min_words, max_lost_percent=args.max_lost_percent
    )
    clean_documents(docs, rules).write.parquet(args.output)


def _dedup(docs: DataFrame, args: Namespace) -> None:
    drop_near_duplicates(
        docs, ShingleSimilarity(args.words, args.percent)
    ).write.parquet(args.output)


def _find_similar_pairs(docs: DataFrame, args: Namespace) -> None:
    for name, df in (
        find_similar_pairs(docs, ShingleSimilarity(args.words, args.percent))
        ._asdict()
        .items()
    ):
        df.write.parquet(f"{args.output}/{name}")


def _strip_repeats(docs: DataFrame, args: Namespace) -> None:
    remove_repeated_passages(docs, args.min_bytes).write.parquet(args.output)


def _decontaminate(docs: DataFrame, args: Namespace) -> None:
    benchmark_df = docs.sparkSession.read.parquet(args.benchmark)
    drop_contaminated(
        docs, benchmark_df, MatchTolerance(args.edit_percent)
    ).write.parquet(args.output)


def _redact_secrets(docs: DataFrame, args: Namespace) -> None:
    spark = docs.sparkSession
    findings_df = (
        spark.read.parquet(args.findings)
        if args.findings
        else generate_synthetic_findings(spark)
    )
    SecretScanner.fit(findings_df).redact(docs, args.path_column).write.parquet(
        args.output
    )


def _find_pii(docs: DataFrame, args: Namespace) -> None:
    PiiModel.fit(docs).find(docs).write.parquet(args.output)


def _score_toxicity(docs: DataFrame, args: Namespace) -> None:
    ToxicityModel.fit(docs, docs.sparkSession.read.parquet(args.labels)).score(
        docs
    ).write.parquet(args.output)


def _shard(docs: DataFrame, args: Namespace) -> None:
    write_shards(docs, args.shards, args.output)


def _tokenize(docs: DataFrame, args: Namespace) -> None:
    write_tokens(
        docs,
        Vocabulary.load(docs.sparkSession, args.tokenizer, args.end_id),
        args.output,
    )


def _pack(docs: DataFrame, args: Namespace) -> None:
    vocabulary = Vocabulary.load(docs.sparkSession, args.tokenizer, args.end_id)
    pack_documents(docs, vocabulary, args.window).sequences().write.parquet(args.output)
