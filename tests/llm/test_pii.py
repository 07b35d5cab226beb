"""All names, addresses and numbers here are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeload.llm.label_model import LabelModel
from lakeload.llm.pii import PiiModel
from lakeload.llm.pii_labelers import candidates
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (
        sum(digits(value)[::-2])
        + sum(doubled[digit] for digit in digits(value)[-2::-2])
    ) % 10 == 0


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}

PII_TEMPLATES = [
    ("phone", "Please call {} today.", "(415) 555-0###"),
    ("ssn", "The SSN is {} here.", "53#-2#-1###"),
    ("birthdate", "They were born on {} in town.", "1#/03/198#"),
    ("address", "Deliver it to {} soon.", "2# Maple Street"),
    ("name", "We met {} there.", "Maria Garcia"),
    ("name", "Ask Dr {} about it.", "Okonkwo Adeyemi"),
    ("iban", "Pay into {} now.", "DE89 3704 0044 0532 0130 00"),
    ("email", "Write to {} instead.", "kim## [at] example [dot] org"),
    ("email", "See {} too.", "pat##@example.com"),
]
NON_PII_TEMPLATES = [
    "It was published 201#-03-1# at noon.",
    "See the General Public License for more.",
    "Use 000-000-0000 as a filler.",
    "There are 1# Great Reasons to stay.",
    "The order 9876543210987654 is late.",
    "Take version 1.2.3.99# instead.",
]


def filled(rng, template):
    return re.sub("#", lambda _: str(rng.randrange(10)), template)


def generate_pii_examples(seed, count):
    """Yield (text, kind, value) tuples, where each text contains exactly one PII value."""
    rng = random.Random(seed)
    for _ in range(count):
        kind, sentence, value_template = rng.choice(PII_TEMPLATES)
        value = filled(rng, value_template)
        hard_negative = filled(rng, rng.choice(NON_PII_TEMPLATES))
        yield f"😀 {generate_prose(rng, 9)} {sentence.format(value)} {generate_prose(rng, 9)} {hard_negative}", kind, value


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, text)
        for doc_id, (text, *_) in enumerate(generate_pii_examples(1, 400))
    ]
    return PiiModel.fit(
        documents(spark, rows + make_edge_case_rows()), max_training_spans=600
    )


def test_base_spans_match_baseline_detectors():
    rng = random.Random(2)
    fragments = [
        *"0123456789..  --+()@a_é٣",
        "255.",
        "1.2.",
        "4111 1111",
        "x@y.z",
        "+1 ",
        "b" * 150,
        " " * 150,
    ]
    kind_counts = Counter()
    for _ in range(6000):
        text = "".join(
            rng.choices(rng.sample(fragments, rng.randint(3, 12)), k=rng.randint(0, 40))
        )
        matches = [
            (kind, match)
            for kind, (pattern, _) in BASELINE_DETECTORS.items()
            for match in re.finditer(pattern, text)
        ]
        expected = [
            (kind, *match.span())
            for kind, match in matches
            if BASELINE_DETECTORS[kind][1](match[0])
        ]
        assert sorted(span[:3] for span in candidates(text) if span.is_base) == sorted(
            expected
        )
        kind_counts.update(kind for kind, *_ in expected)
    assert all(kind_counts[kind] > 20 for kind in BASELINE_DETECTORS)


def test_label_model_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(3)
    y_true = rng.choice([1, -1], (50_000, 1))
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    votes = np.where(rng.random((50_000, 4)) < reliabilities, y_true, -y_true) * (
        rng.random((50_000, 4)) < 0.7
    )
    fitted = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert np.abs(fitted.reliabilities - reliabilities).max() < 0.04
    assert ((fitted.probabilities(votes) > 0.5) == (y_true.T > 0)).mean() > (
        (votes.sum(1) > 0) == (y_true.T > 0)
    ).mean()


def test_redacts_only_pii_in_held_out_texts(spark, model):
    held_out = list(generate_pii_examples(4, 200))
    for row in model.find(
        documents(spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(held_out)])
    ).collect():
        text, kind, value = held_out[row.doc_id]
        assert [(span.kind, text[span.start : span.end]) for span in row.spans] == [
            (kind, value)
        ]
        assert row.redacted == text.replace(value, f"[{kind.upper()}]")


def test_base_spans_are_kept_regardless_of_votes_and_may_overlap(spark, model):
    (row,) = model.find(
        documents(spark, [(1, "version 1.1.1.1 and +4222222222222!")])
    ).collect()
    assert [span[:4] for span in row.spans] == [
        ("ip", 8, 15, True),
        ("card", 21, 34, True),
        ("phone", 20, 34, True),
    ]
    assert row.redacted == "version [IP] and [PHONE]!"


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_corpus_without_pii_is_unchanged(spark, rows):
    docs = documents(spark, rows)
    actual = PiiModel.fit(docs).find(docs).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((doc_id, [], text or "") for doc_id, text in rows), key=str
    )
