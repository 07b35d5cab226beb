"""Candidate patterns and feature extraction for secret detection, using only column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_replace,
)

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
# Match 16 or more token characters, plus dot-separated segments and padding. Exclude plain words and numbers.
_LONG_TOKEN = (
    rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{16}})(?!(?:[A-Z]?[a-z]++|[0-9]++)(?!{_TOKEN_CHAR}))"
    rf"{_TOKEN_CHAR}++(?:\.{_TOKEN_CHAR}{{8,}}+){{0,4}}+={{0,2}}+"
)
_URL_PASSWORD = r"(?<=:)[^\s\"'@/:]{6,128}+(?=@)"
_ASSIGNED_VALUE = r"(?<=[\x20\"'=:])(?<=[=:]\x20?[\"']?)(?!//)[^\s\"',;&=]{8,}+={0,2}+"
CANDIDATE_PATTERN = "|".join(
    [_PRIVATE_KEY, _URL_PASSWORD, _ASSIGNED_VALUE, _LONG_TOKEN]
)

# Common words in identifiers, paths and placeholders.
DICTIONARY = """
    access account action admin api app application auth base bucket build cache change class client code common
    config connection content context controller core create data database default delete dev document dummy
    element enter env environ error event example factory fake field file format from get handler header here home
    http image index input insert install item java json key length lib license list load local log main manager max
    message model module name new none null number object option output package page param password path
    placeholder private process project provider public read redacted release replace request required resource
    response result sample secret server service session set settings source src static status store string system
    table test text this time todo token type update url user usr util value var version view with your
""".split()
# Access token prefixes used by well-known services.
ISSUER_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Context keywords that suggest a secret or a false positive, respectively.
SECRET_CUES = "auth|bearer|credential|key|pass|pwd|secret|token"
BENIGN_CUES = r"base64|checksum|commit|digest|etag|hash|\bid\b|_id|integrity|md5|public|revision|sha\d|uuid|version"
# Path fragments typical of false positives and real secrets, respectively.
SAMPLE_PATHS = "doc|example|fixture|lock|readme|sample|test|vendor"
CONFIG_PATHS = r"\.env|\.pem|conf|credential|deploy|secret|setting"

_DICTIONARY_WORD = "|".join(sorted(DICTIONARY, key=len, reverse=True))
_CLASS_RUN = "[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"


def features(finding: Column) -> dict[str, Column]:
    """Extract numeric features from a struct of a candidate's ``value``, ``before`` and ``after`` context, and ``path``."""
    value = finding["value"]
    before, after, path = (
        lower(coalesce(finding[name], lit(""))) for name in ("before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    feature_cols = {
        "length": length,
        "class_transitions": (regexp_count(value, lit(_CLASS_RUN)) - 1) / length,
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "syllable_transitions": match_ratio(
            "[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])", lower(value)
        ),
        "digit_share": match_ratio("[0-9]+"),
        "upper_share": match_ratio("[A-Z]+"),
        "hex_share": match_ratio("[0-9a-f-]+"),
        "symbol_share": match_ratio("[^A-Za-z0-9]+"),
        "dictionary_coverage": match_ratio(_DICTIONARY_WORD, lower(value)),
        "issuer_prefix": value.rlike(f"^(?:{'|'.join(ISSUER_PREFIXES)})"),
        "sample_path": path.rlike(SAMPLE_PATHS),
        "setting_path": path.rlike(CONFIG_PATHS),
        "secret_cue": before.rlike(rf"(?:{SECRET_CUES})\w*+(?: is)?\W*+\z"),
        "harmless_cue": before.rlike(rf"(?:{BENIGN_CUES})\w*+(?: is)?\W*+\z"),
        "assigned": before.rlike(r"[=:]\s*+[\"']?\z"),
        "in_url": before.rlike(r"://[^\s/]*:\z") & after.startswith("@"),
        "called_or_mailed": after.rlike(r"\A(?:[(\[]|[\w.]*+@)"),
    }
    return {name: feature.cast("double") for name, feature in feature_cols.items()}
