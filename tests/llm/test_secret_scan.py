"""All credentials here are made up for the tests."""

import random
import re
import string

import pytest
from pyspark.sql.functions import col, lit

from lakeload.llm.secret_examples import generate_synthetic_findings
from lakeload.llm.secret_scan import REDACTION_MARKER, SecretScanner
from tests.compare import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose
from tests.support import get_explain_output

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
SECRET_TEMPLATES = [
    'token = "<{hex}>" is set',
    "export STRIPE_KEY=<sk_live_{mixed}>\n",
    "log in with <ghp_{mixed}> please",
    "the id <AKIA{upper}> leaked",
    "mysql://root:<{short}>@localhost/db",
    "password: <Tr0ub4dor-{digits}>\n",
    "<-----BEGIN RSA PRIVATE KEY-----\n{mixed}{mixed}\n{mixed}{mixed}==\n-----END RSA PRIVATE KEY----->",
]
NON_SECRET_TEMPLATES = [
    "fixed in commit {hex} today",
    "sha256: {hex}",
    'api_key = "YOUR_API_KEY_HERE"',
    "password = ${{DATABASE_PASSWORD}}",
    "token: xxxxxxxxxxxxxxxxxxxxxxxx",
    "extend DefaultHttpRequestHandlerFactory here",
    "open src/main/java/application/config now",
    "secret = settings.default_secret_value",
]


def filled(rng, template):
    placeholder_specs = {
        "hex": ("0123456789abcdef", 40),
        "mixed": (string.ascii_letters + string.digits, 32),
        "short": (string.ascii_letters + string.digits, 14),
        "upper": (string.ascii_uppercase + "234567", 16),
        "digits": (string.digits, 3),
    }
    return template.format(
        **{
            name: "".join(rng.choices(alphabet, k=length))
            for name, (alphabet, length) in placeholder_specs.items()
        }
    )


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(generate_synthetic_findings(spark))


def test_redacts_unseen_secrets_and_preserves_non_secrets(spark, scanner):
    rng = random.Random(1)
    templates = (SECRET_TEMPLATES + NON_SECRET_TEMPLATES) * 20
    annotated = [
        f"😀 {generate_prose(rng, 10)} {filled(rng, template)} {generate_prose(rng, 10)}"
        for template in templates
    ]
    scanned = scanner.scan(
        documents(spark, enumerate(re.sub("[<>]", "", text) for text in annotated))
    ).collect()
    assert all(row.candidates for row in scanned)
    mismatches = [
        templates[row.doc_id]
        for row in scanned
        if row.redacted != re.sub("(?s)<.*>", REDACTION_MARKER, annotated[row.doc_id])
    ]
    assert len(mismatches) <= 0.02 * len(templates), mismatches


def test_locates_all_candidates_in_long_text(spark, scanner):
    rng = random.Random(2)
    text = "".join(
        filled(rng, "{mixed} é😀 " + generate_prose(rng, n % 9) + ' token = "{hex}" ')
        for n in range(1500)
    )
    (row,) = scanner.scan(documents(spark, [(1, text)])).collect()
    assert len(row.candidates) == 3000 and row.candidates[-1].is_secret
    assert all(
        text[candidate.start : candidate.end] == candidate.value
        for candidate in row.candidates
    )


def test_fits_on_custom_labelled_findings(spark, frame):
    rng = random.Random(3)
    paths = ["deploy/.env", "tests/fixture.json"] * 100
    findings = [
        (filled(rng, "{hex}"), 'token = "', None, path, "deploy" in path)
        for path in paths
    ]
    custom_scanner = SecretScanner.fit(
        frame(
            FINDING_SCHEMA,
            [*findings[:150], (None, None, None, None, True), ("x", "", "", "", None)],
        )
    )
    assert all(
        (row.score > 0.5) == row.is_secret
        for row in custom_scanner.score(frame(FINDING_SCHEMA, findings[150:])).collect()
    )

    text = filled(rng, 'token = "{hex}"')
    docs = frame(
        "doc_id bigint, text string, file string, n_chars int",
        [(1, text, path, 0) for path in paths[:2]],
    )
    assert_rows(
        custom_scanner.redact(docs, "file"),
        [(1, 'token = "[SECRET]"', paths[0], 18), (1, text, paths[1], 0)],
    )
    with pytest.raises(ValueError, match="no labelled finding"):
        SecretScanner.fit(frame(FINDING_SCHEMA))


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_rows_without_secrets_are_unchanged(spark, scanner, rows):
    docs = documents(spark, rows).withColumn("source", lit(None).cast("string"))
    assert_rows(scanner.redact(docs, "source"), docs.collect())
    assert_rows(
        scanner.scan(docs).drop("candidates"),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_scan_plan_has_no_shuffle_or_udf(spark, scanner):
    docs = spark.range(3).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    assert not re.search(
        "Exchange|Python|Arrow|UDF", get_explain_output(scanner.scan(docs), "simple")
    )
