"""PII candidate span extraction, and the cheap, noisy labeling functions that vote on the candidates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Well-formed spans of these kinds always count as PII, regardless of the labelers' votes.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "birthdate", "address", "name")

_EMAIL_LOCAL_CHARS = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[\[(]at[\])] ?[A-Za-z0-9-]+((\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)+"
)
_BASE_NUMBER_PATTERNS = {
    # Anchoring at the first digit of a run gives the same matches and keeps matching linear-time on long runs.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOOSE_NUMBER_PATTERNS = {
    "phone": re.compile(
        r"(?<![\w.+-])((\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d{1,4}([ /-]\d{2,8}){1,4})\b"
    ),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}( ?[A-Z0-9]{4}){2,7}( ?[A-Z0-9]{1,3})?\b"),
    "ssn": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "birthdate": re.compile(
        r"\b((19|20)\d\d-\d\d-\d\d|\d\d?[./]\d\d?[./](19|20)\d\d)\b"
    ),
    "address": re.compile(r"\b\d{1,5}( [A-Z][a-z]{1,20}){2,4}\b"),
}
# Every loose pattern matches within this many characters of a digit.
_NUMBER_CONTEXT_CHARS = 100
_NUMERIC_REGION = re.compile(
    rf"[0-9](?:[^0-9]{{0,{2 * _NUMBER_CONTEXT_CHARS}}}+[0-9])*+"
)
_NAME = re.compile(
    r"[A-Z](?<!\w.)[a-zà-ÿ]{1,20}+(?: [A-Z]\.)?(?: [A-Z][a-zà-ÿ]{1,20}+\b)+"
)
_TOKEN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 4


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Gazetteers: common given and family names, street types, mail hosts, and words in organization names and titles.
GIVEN_NAMES = _word_set("""
    alice ana andrea anna antonio carlos carmen charles claire daniel david elena elizabeth emma fatima francisco hans
    james jane jean jennifer john jose josé juan julia klaus laura linda lucas luis maria marie maría mark mary michael
    mohammed olivia patricia paul peter pierre richard robert sarah sophie stefan susan thomas ursula william
""")
FAMILY_NAMES = _word_set("""
    anderson becker bernard brown chen davis dubois durand fernandez fischer garcia garcía gonzalez johnson jones khan
    kim lee lopez martin martinez meyer miller moreau müller nguyen patel perez petit rodriguez sanchez schmidt
    schneider singh smith taylor wagner wang weber williams wilson
""")
STREET_TYPES = _word_set(
    "avenue ave boulevard blvd court drive lane place road rd square street st terrace way"
)
MAIL_HOSTS = _word_set(
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
)
ORGANIZATION_WORDS = _word_set("""
    agreement association company corporation department edition foundation general inc institute international
    license limited national noreply policy public republic school states united university version
""")
# The leading digits of the major card networks.
CARD_PREFIXES = (
    "4",
    "34",
    "35",
    "37",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# Context words that signal each kind of PII, and words that signal a non-PII value.
CUES = {
    "email": _word_set("contact correo courriel email mail reach write"),
    "ip": _word_set("address client connected host ip login visitor"),
    "card": _word_set(
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
    ),
    "phone": _word_set(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
    ),
    "iban": _word_set("account bank compte cuenta iban konto transfer"),
    "ssn": _word_set("social ssn taxpayer"),
    "birthdate": _word_set("birth birthday born dob geboren nacimiento naissance née"),
    "address": _word_set("address deliver lives living resides ship"),
    "name": _word_set(
        "dear dr frau herr madame miss monsieur mr mrs ms name patient prof señor señora signed sincerely"
    ),
}
NEGATIVE_CUES = _word_set(
    "build chapter invoice isbn item model order published release serial ticket tracking version"
)


class Candidate(NamedTuple):
    """A candidate span (code point offsets, end exclusive) with the lowercased words in and around it."""

    kind: str
    start: int
    end: int
    is_base: bool
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def candidates(text: str) -> list[Candidate]:
    """Extract the base spans and all other potential PII spans for the labelers to vote on."""
    spans = []
    for kind, start, end, is_base_match in _iter_matches(text):
        value = text[start:end]
        before = _TOKEN.findall(text[max(start - _CONTEXT_CHARS, 0) : start].lower())[
            -_CONTEXT_WORDS:
        ]
        after = _TOKEN.findall(text[end : end + _CONTEXT_CHARS].lower())[:1]
        is_base = is_base_match and is_well_formed(kind, value)
        spans.append(
            Candidate(
                kind,
                start,
                end,
                is_base,
                value,
                _TOKEN.findall(value.lower()),
                before,
                after,
            )
        )
    return spans


def _iter_matches(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield the kind, start and end of each match, and whether it came from a base pattern."""
    yield from (
        ("email", *span, True) for span in _find_email_spans(text, _EMAIL_DOMAIN)
    )
    if "at]" in text or "at)" in text:
        yield from (
            ("email", *span, False)
            for span in _find_email_spans(text, _OBFUSCATED_DOMAIN)
        )
    if numeric_regions := [match.span() for match in _NUMERIC_REGION.finditer(text)]:
        for kind, pattern in _BASE_NUMBER_PATTERNS.items():
            for match in pattern.finditer(text):
                if kind != "card" or 13 <= len(_extract_digits(match[0])) <= 19:
                    yield kind, *match.span(), True
    for (start, end), (kind, pattern) in product(
        numeric_regions, _LOOSE_NUMBER_PATTERNS.items()
    ):
        for match in pattern.finditer(
            text, max(start - _NUMBER_CONTEXT_CHARS, 0), end + _NUMBER_CONTEXT_CHARS
        ):
            yield kind, *match.span(), False
    yield from (
        ("name", _find_name_start(match), match.end(), False)
        for match in _NAME.finditer(text)
    )


def _find_name_start(match: re.Match) -> int:
    """Find where a name starts in a run of capitalised words: after a title, at a given name, or at the match start."""
    start, follows_title = match.start(), False
    for word in match[0].lower().split(" "):
        is_title = word in CUES["name"]
        if word in GIVEN_NAMES or follows_title and not is_title:
            return start
        start = start + len(word) + 1
        follows_title = is_title
    return match.start()


def _find_email_spans(
    text: str, domain_pattern: re.Pattern
) -> Iterator[tuple[int, int]]:
    """Yield leftmost, non-overlapping email spans. Scanning back from the @ takes linear time on long letter runs."""
    last_end = 0
    for match in domain_pattern.finditer(text):
        start = match.start()
        while start > last_end and text[start - 1] in _EMAIL_LOCAL_CHARS:
            start -= 1
        if start < match.start():
            last_end = match.end()
            yield start, last_end


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def is_well_formed(kind: str, value: str) -> bool | None:
    """Return whether a value passes the checksum or range check for its kind, or None if there is no check."""
    match kind:
        case "email":
            return True
        case "ip":
            return all(
                len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
                for octet in value.split(".")
            )
        case "card":
            weighted = [
                int(digit) * (1 + index % 2)
                for index, digit in enumerate(reversed(_extract_digits(value)))
            ]
            return sum(number // 10 + number % 10 for number in weighted) % 10 == 0
        case "phone":
            return 9 <= len(_extract_digits(value)) <= 15
        case "iban":
            return (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in value[4:] + value[:4]
                        if char != " "
                    )
                )
                % 97
                == 1
            )
        case "ssn":
            area, group, serial = map(int, value.split("-"))
            return 0 < area < 900 and area != 666 and group > 0 and serial > 0
    return None


def format_vote(span: Candidate) -> int:
    """Regex labeler: vote for a value that passes format validation and against one that fails it."""
    return (
        0
        if placeholder_vote(span)
        else {True: 1, False: -1, None: 0}[is_well_formed(span.kind, span.value)]
    )


def placeholder_vote(span: Candidate) -> int:
    """Regex labeler: vote against placeholder numbers such as 000-000-0000 and 123-45-6789."""
    digits = _extract_digits(span.value)
    return -(
        len(digits) >= 7 and (len(set(digits)) == 1 or digits in "01234567890123456789")
    )


def gazetteer_vote(span: Candidate) -> int:
    """Gazetteer labeler: vote on whether the span has a known given name, street type, mail host or card prefix."""
    match span.kind:
        case "name":
            return (
                -1
                if GIVEN_NAMES.isdisjoint(span.words)
                and CUES["name"].isdisjoint(span.before[-1:])
                else 1
            )
        case "address":
            return -1 if STREET_TYPES.isdisjoint(span.words[1:]) else 1
        case "card":
            return 0 if _extract_digits(span.value).startswith(CARD_PREFIXES) else -1
        case "email":
            return int(not MAIL_HOSTS.isdisjoint(span.words))
    return 0


def vocabulary_vote(span: Candidate) -> int:
    """Gazetteer labeler: vote against organization words, otherwise for known family names."""
    return (
        int(not FAMILY_NAMES.isdisjoint(span.words))
        if ORGANIZATION_WORDS.isdisjoint(span.words)
        else -1
    )


def cue_vote(span: Candidate) -> int:
    """Context labeler: vote for a value after a cue word. A date without a cue is unlikely to be a birthdate."""
    return (
        1
        if not CUES[span.kind].isdisjoint(span.before)
        else -(span.kind == "birthdate")
    )


def negative_cue_vote(span: Candidate) -> int:
    """Context labeler: vote against order numbers, versions and similar non-PII values."""
    return -(not NEGATIVE_CUES.isdisjoint(span.before[-2:]))


# Each labeler returns 1 for PII, -1 for non-PII, or 0 to abstain.
LABELERS = (
    format_vote,
    placeholder_vote,
    gazetteer_vote,
    vocabulary_vote,
    cue_vote,
    negative_cue_vote,
)
