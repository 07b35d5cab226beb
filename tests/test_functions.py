import hashlib
import hmac
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lakeload.functions import casts, clock, crypto
from lakeload.functions.text import NULL_SENTINELS, clean_strings, clean_text
from lakeload.plans.schedule import (
    DAILY_SCHEDULE,
    Schedule,
    date_range,
    parse_run_label,
)
from tests import openssl
from tests.compare import records
from tests.support import at

UNICODE_WHITESPACE = "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NO-BREAK SPACE}"
TEXT_FRAGMENTS = [
    *"\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85 \taé🙂",
    *UNICODE_WHITESPACE,
    "\r\n",
    "None",
    "NaT",
    "nan",
    "NaN",
]


@pytest.fixture(scope="module")
def apply(frame):
    """Return a helper that evaluates a column function on values of a given type."""

    def evaluate(function, values, data_type="string"):
        df = frame(f"x {data_type}", zip(values))
        return [row["y"] for row in records(df.select(function(col("x")).alias("y")))]

    return evaluate


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=4).map("".join),
        min_size=200,
        max_size=300,
    )
)
def test_clean_text_matches_splitlines(apply, texts):
    flattened = [" ".join(text.splitlines()) for text in texts]
    assert apply(clean_text, texts) == [
        None if text in NULL_SENTINELS else text for text in flattened
    ]


def test_clean_text_normalizes_line_breaks_and_null_sentinels(apply):
    cases = {
        "a\r\nb": "a b",
        "a\n\nb": "a  b",
        "a\n\r": "a ",
        "None\n": None,
        "\r\n": None,
    }
    cases |= {" None": " None", None: None}
    assert apply(clean_text, cases) == list(cases.values())


def test_clean_strings_ignores_array_columns(frame):
    cleaned_df = clean_strings(
        frame("text string, tags array<string>", [("nan", ["nan", "a\nb"])])
    )
    assert records(cleaned_df) == [{"text": None, "tags": ["nan", "a\nb"]}]


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    ("lake_type", "valid", "invalid"),
    [
        (
            "INT64",
            {
                "+31": 31,
                "1.0": 1,
                "2.5": 3,
                "-2.5": -3,
                "2.4" + "9" * 50: 2,
                "9223372036854775807.4": 2**63 - 1,
            },
            ["3e1", " 30", "30\n", "٣٠", "1.2.3", "9223372036854775807.5", "9" * 50],
        ),
        (
            "FLOAT64",
            {"1.28e2": 128.0, "-1": -1.0, ".5": 0.5},
            ["inf", "NaN", "1e999", "12,5", "1d", "0x10"],
        ),
        (
            "NUMERIC",
            {"10026884645950343051.5": Decimal("10026884645950343051.5")},
            ["1e40", "x"],
        ),
        ("BOOL", {"TRUE": True, "fAlse": False}, ["yes", "0", "t", "falſe"]),
        (
            "DATE",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-5", "0000-01-01", "2024-01-05T"],
        ),
        (
            "TIMESTAMP",
            {"2024-01-05 23:59:59.5": at(5, 23, 59, 59, 500000)},
            [
                "2024-01-05",
                "2024-01-05 24:00:00",
                "2024-01-05 23:59:60",
                "2024-01-05 01:02:03.1234567",
            ],
        ),
    ],
)
def test_text_is_parsed_strictly(apply, lake_type, valid, invalid):
    parsed = apply(
        lambda text: casts.parse_text(text, lake_type), [*valid, *invalid, None]
    )
    assert parsed == [*valid.values(), *[None] * (len(invalid) + 1)]


@pytest.mark.parametrize(
    ("source_type", "value", "lake_type", "expected"),
    [
        ("double", -2.5, "INT64", -3),
        ("double", float("nan"), "INT64", None),
        ("decimal(20,0)", Decimal(10**19), "INT64", None),
        ("float", 0.1, "FLOAT64", 0.1),
        ("binary", b"\x0a\xff", "STRING", "0AFF"),
        ("array<string>", ['a"\n', None, "é🙂"], "STRING", '["a\\"\\n",null,"é🙂"]'),
        ("timestamp", at(5, 1), "DATE", date(2024, 1, 5)),
        ("timestamp", at(5, 1), "STRING", "2024-01-05 01:00:00"),
        ("timestamp", at(5, 1, 2, 3), "TIME", "01:02:03"),
        ("timestamp_ntz", datetime(2024, 1, 5, 1), "TIMESTAMP", at(5, 1)),
        ("date", date(2024, 1, 5), "TIMESTAMP", at(5)),
        ("int", 1, "BOOL", None),
    ],
)
def test_converts_source_types_to_lake_types(
    frame, apply, source_type, value, lake_type, expected
):
    data_type = frame(f"x {source_type}").schema["x"].dataType
    assert apply(
        lambda x: casts.convert(x, data_type, lake_type), [value, None], source_type
    ) == [expected, None]
    assert expected is not None or not casts.is_always_convertible(data_type, lake_type)


def test_infers_lake_type_from_text(apply):
    cases = {
        "-7": "INT64",
        "1" * 19: "FLOAT64",
        "1e5": "FLOAT64",
        "True": "BOOL",
        "0000-99-99": "DATE",
        "7 ": "STRING",
    }
    assert apply(casts.infer_lake_type, cases) == list(cases.values())


def test_utc_functions_handle_pre_epoch_and_dst_timestamps(apply):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        datetime(2023, 11, 5, 4, 45, tzinfo=UTC),
        at(15),
    ]
    assert apply(clock.utc_day, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert apply(clock.utc_hour_start, timestamps, "timestamp") == [
        ts.replace(minute=0) for ts in timestamps
    ]
    assert (
        apply(
            lambda x: clock.from_utc_ntz(clock.to_utc_ntz(x)), timestamps, "timestamp"
        )
        == timestamps
    )


def test_rejects_naive_datetimes(spark):
    with pytest.raises(ValueError, match="no time zone"):
        clock.timestamp_literal(datetime(2024, 1, 1))


def test_formats_and_parses_run_labels(apply):
    assert apply(DAILY_SCHEDULE.label, [at(15, 3, 5), at(15, 17)], "timestamp") == [
        "2024-01-15/10:00",
        "2024-01-16/00:00",
    ]
    assert parse_run_label("2024-01-15/22:00") == at(15, 22)


def test_window_respects_dst_in_source_time_zone():
    window = Schedule(source_zone=ZoneInfo("Europe/Berlin")).window(date(2024, 3, 31))
    assert window.end.astimezone(UTC) - window.start.astimezone(UTC) == timedelta(
        hours=47
    )
    with pytest.raises(ValueError, match="before the first"):
        date_range(date(2024, 1, 2), date(2024, 1, 1))


def test_random_keys_are_unique_across_rows_and_runs(spark):
    def generate_keys():
        return {
            row[0] for row in spark.range(2000).select(crypto.random_key()).collect()
        }

    keys = generate_keys() | generate_keys()
    assert len(keys) == 4000
    assert {len(key) for key in keys} == {32}


def test_key_ids_encode_load_time(apply):
    assert apply(lambda x: crypto.key_id(x, lit(at(16, 3, 5))), ["4339"]) == [
        "4339#1705374300000000"
    ]
    assert apply(crypto.parse_key_load_time, ["a#b#1705374300000000", "junk"]) == [
        at(16, 3, 5),
        None,
    ]


def test_ciphertext_is_standard_gcm_with_fresh_nonce(apply):
    key = bytes(range(32))
    plaintexts = ["héllo", "héllo", "", None]
    ciphertexts = apply(
        lambda text: crypto.encrypt(text, lit(key), lit(None).cast("string")),
        plaintexts,
    )
    assert [openssl.decrypt(value, key, "") for value in ciphertexts] == plaintexts
    assert ciphertexts[0] != ciphertexts[1]
    wrong_aad_results = apply(
        lambda x: crypto.try_decrypt(x, lit(key), lit("other")),
        [ciphertexts[0], b""],
        "binary",
    )
    assert wrong_aad_results == [None, None]


# These are dummy secrets used only for testing.
@pytest.mark.parametrize("secret", ["short", "lông" * 40])
def test_tokens_are_hmac_sha256(apply, secret):
    expected = hmac.new(secret.encode(), "0é1".encode(), hashlib.sha256).hexdigest()
    assert apply(lambda text: crypto.hmac_token(text, secret), ["0é1", None]) == [
        expected,
        None,
    ]


def test_mask_counts_unicode_characters(apply):
    assert apply(crypto.mask, ["🙂23456🙂", "123", "", None]) == [
        "***456🙂",
        "123",
        "",
        None,
    ]
