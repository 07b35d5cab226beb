"""Synthetic labelled findings to bootstrap training until a team has triaged its own.

No value is real: each is derived from a row id and formatted as a credential or a typical false positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    format_string,
    get,
    initcap,
    inline,
    left,
    lit,
    pmod,
    regexp_replace,
    repeat,
    replace,
    sequence,
    sha2,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from lakeload.llm.secret_features import DICTIONARY, ISSUER_PREFIXES

# Text that immediately precedes a value.
_CREDENTIAL_CONTEXTS = (
    'token = "',
    "api_key: ",
    "SECRET_KEY=",
    '"password": "',
    "Authorization: Bearer ",
    "client_secret='",
    "the access token is ",
    "?apikey=",
    "db_pass = ",
    "AUTH_TOKEN=",
)
_IDENTIFIER_CONTEXTS = (
    "commit ",
    'sha256 = "',
    "checksum: ",
    '"id": "',
    "request_id=",
    "etag: ",
    "revision ",
    "md5: ",
    "public_key = ",
    "the file hash is ",
)
_ENCODED_CONTEXTS = (
    '"integrity": "',
    "data:image/png;base64,",
    "digest=",
    "public_key: ",
)
_SETTING_CONTEXTS = (
    "name = ",
    'title: "',
    "Note: ",
    "class=",
    '"type": "',
    "path: ",
    "date: ",
)
_PROSE_CONTEXTS = ("see the ", "and then ", "", "\n", "use ", "la de ", "(")
_URL_CONTEXTS = ("postgres://app:", "https://deploy:", "amqp://guest:")

_TRAILING_CONTEXTS = ('"\n', " and the", "\n", ". ", "")
_PATHS = ("", "src/main.py", "web/page", "notes.txt")
_SECRET_PATHS = (
    *_PATHS,
    *_PATHS,
    ".env",
    "config/settings.yaml",
    "deploy/run.sh",
    "tests/data.json",
)
_BENIGN_PATHS = (
    *_PATHS,
    *_PATHS,
    "package-lock.json",
    "docs/readme.md",
    "tests/data.json",
    "config/settings.yaml",
)
_SYLLABLES = "an ar ble de eau ein en er es ge ha in ing keit la lich ment nd on ou que re sch st th tion ung".split()


def generate_synthetic_findings(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate ``num_rows`` deterministic findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    random_hex = concat(
        *[sha2(concat_ws("/", "id", lit(salt)), 512) for salt in range(3)]
    )
    length = _random_choice("size", (20, 24, 32, 40, 48, 64)).cast("int")
    random_df = spark.range(num_rows, numPartitions=1).withColumns(
        {"hex": random_hex, "size": length}
    )
    random_df = random_df.withColumn(
        "base64", regexp_replace(base64(unhex("hex")), r"\s", "")
    ).withColumns(
        {
            "base62": translate("base64", "+/", ""),
            "words": _random_choices(DICTIONARY, 3, 5),
            "syllables": array_join(_random_choices(_SYLLABLES, 5, 9), ""),
        }
    )
    templates = [(True, *template) for template in _secret_templates()] + [
        (False, *template) for template in _false_positive_templates()
    ]
    findings = [
        struct(
            value.alias("value"),
            _random_choice("before", contexts).alias("before"),
            lit(is_secret).alias("is_secret"),
        )
        for is_secret, value, contexts in templates
    ]
    sampled_df = random_df.select(
        "id",
        inline(F.slice(array(*findings), _random_index("case", len(templates)) + 1, 1)),
    )
    after = when(col("before").isin(*_URL_CONTEXTS), "@db.example/app").otherwise(
        _random_choice("after", _TRAILING_CONTEXTS)
    )
    path = when(col("is_secret"), _random_choice("path", _SECRET_PATHS)).otherwise(
        _random_choice("path", _BENIGN_PATHS)
    )
    return sampled_df.select(
        "value", "before", after.alias("after"), path.alias("path"), "is_secret"
    )


def _secret_templates() -> list[tuple[Column, Sequence[str]]]:
    """Return credential value expressions, each paired with the contexts in which it is labelled a secret."""
    prefix = _random_choice("prefix", ISSUER_PREFIXES)
    jwt = regexp_replace(
        _random_string("base62", 110), "(.{17})(.{50})(.{43})", "eyJ$1.eyJ$2.$3"
    )
    pem_key = format_string(
        "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----", "base64"
    )
    password = concat(
        initcap(_random_string("syllables", 6)),
        _random_choice("sign", "!#$%*-_"),
        _random_index("year", 10_000),
    )
    return [
        (
            concat(prefix, _random_string("base62")),
            _CREDENTIAL_CONTEXTS + _SETTING_CONTEXTS,
        ),
        (
            concat(prefix, _random_string("base62")),
            _PROSE_CONTEXTS + _IDENTIFIER_CONTEXTS,
        ),
        (
            concat(lit("AKIA"), upper(_random_string("base62", 16))),
            _CREDENTIAL_CONTEXTS + _PROSE_CONTEXTS + _IDENTIFIER_CONTEXTS,
        ),
        (jwt, _CREDENTIAL_CONTEXTS + _PROSE_CONTEXTS),
        (pem_key, _PROSE_CONTEXTS),
        (_random_string("hex"), _CREDENTIAL_CONTEXTS),
        (_random_string("hex", 40), _CREDENTIAL_CONTEXTS),
        (_random_string("base64"), _CREDENTIAL_CONTEXTS),
        (_random_uuid(), _CREDENTIAL_CONTEXTS),
        (_random_string("base62", 12), _CREDENTIAL_CONTEXTS + _URL_CONTEXTS),
        (password, _CREDENTIAL_CONTEXTS + _URL_CONTEXTS),
    ]


def _false_positive_templates() -> list[tuple[Column, Sequence[str]]]:
    """Return expressions for typical regex false positives, each paired with the contexts in which it is benign."""
    camel_case = array_join(transform("words", lambda word: initcap(word)), "")
    delimited_words = regexp_replace(
        array_join("words", " "), " ", _random_choice("joint", "_-./")
    )
    variable_format = _random_choice(
        "form", ("${#}", "<#>", "os.environ[#]", "#", "YOUR_#", "get(#)")
    )
    variable = replace(variable_format, lit("#"), upper(array_join("words", "_")))
    compound_word = concat(
        _random_choice("start", ("", "Mc", "re-")),
        "syllables",
        _random_choice("tail", ("", "", "-2", "19")),
    )
    timestamp = concat_ws(
        "T",
        date_from_unix_date(_random_index("day", 30_000)),
        _random_index("time", 140_000) + 100_000,
    )
    masked_value = repeat(_random_choice("filler", "xX0*."), col("size"))
    common_contexts = _CREDENTIAL_CONTEXTS + _SETTING_CONTEXTS + _PROSE_CONTEXTS
    return [
        (_random_string("hex"), _IDENTIFIER_CONTEXTS),
        (_random_string("hex"), _PROSE_CONTEXTS + _SETTING_CONTEXTS),
        (_random_uuid(), _IDENTIFIER_CONTEXTS + _PROSE_CONTEXTS + _SETTING_CONTEXTS),
        (_random_string("base64"), _ENCODED_CONTEXTS),
        (camel_case, common_contexts),
        (
            concat(
                delimited_words, _random_choice("tail", ("", "", "2", "-v1", "_64"))
            ),
            common_contexts,
        ),
        (variable, _CREDENTIAL_CONTEXTS + _URL_CONTEXTS),
        (masked_value, _CREDENTIAL_CONTEXTS + _URL_CONTEXTS),
        (
            concat(
                _random_choice("prefix", ISSUER_PREFIXES),
                when(col("id") % 2 == 0, masked_value).otherwise(delimited_words),
            ),
            common_contexts,
        ),
        (
            concat(col("words")[0], col("words")[1]),
            _CREDENTIAL_CONTEXTS + _URL_CONTEXTS + _SETTING_CONTEXTS,
        ),
        (compound_word, _PROSE_CONTEXTS + _SETTING_CONTEXTS),
        (upper("syllables"), _PROSE_CONTEXTS + _SETTING_CONTEXTS),
        (timestamp, _PROSE_CONTEXTS + _SETTING_CONTEXTS + _IDENTIFIER_CONTEXTS),
    ]


def _random_index(salt: str | Column, num_choices: int) -> Column:
    return pmod(xxhash64("id", lit(salt)), num_choices).cast("int")


def _random_choice(salt: str | Column, options: Sequence) -> Column:
    return get(
        split(lit("\t".join(map(str, options))), "\t"),
        _random_index(salt, len(options)),
    )


def _random_choices(options: Sequence, min_count: int, max_count: int) -> Column:
    positions = sequence(
        lit(1), _random_index("count", max_count - min_count + 1) + min_count
    )
    return transform(positions, lambda position: _random_choice(position, options))


def _random_string(source_col: str, length: int | None = None) -> Column:
    return left(source_col, col("size") if length is None else lit(length))


def _random_uuid() -> Column:
    return regexp_replace(
        _random_string("hex", 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
