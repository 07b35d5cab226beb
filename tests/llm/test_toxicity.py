import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from lakeload.llm.kneser_ney import DISCOUNT, MIN_RATE_RATIO, train_log_ratios
from lakeload.llm.toxicity import LikelihoodRatio, ToxicityModel
from tests.compare import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose, words

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults.
INSULTS = ("grumbl", "snark", "blorp")


def generate_labelled_texts(count):
    rng = random.Random(1)
    for doc_id in range(count):
        is_toxic = rng.random() < 0.2
        insults = [rng.choice(INSULTS) + suffix for suffix in words(rng, 3 * is_toxic)]
        yield doc_id, " ".join([*words(rng, rng.randint(20, 120)), *insults]), int(
            is_toxic
        )


def ngrams(input_words):
    padded_words = [b" %s " % word.encode() for word in input_words]
    return [
        word[max(end - 8, 0) : end]
        for word in padded_words
        for end in range(2, len(word) + 1)
    ]


def fit_reference_models(examples, min_g_statistic):
    """Return a function that computes an n-gram's probability under a class model directly from the formulas."""
    raw_counts = [Counter(), Counter()]
    for text, label in examples:
        raw_counts[label].update(ngrams(set(text.split())))
    pooled = raw_counts[0] + raw_counts[1]
    priors = [counts.total() / pooled.total() for counts in raw_counts]
    bigram_counts = Counter(gram[-2:] for gram in pooled)
    unigram_counts = Counter(bigram[-1:] for bigram in bigram_counts)

    def is_discriminative(gram):
        min_rate, max_rate = sorted(
            counts[gram] / prior for counts, prior in zip(raw_counts, priors)
        )
        terms = [
            (counts[gram], pooled[gram] * prior)
            for counts, prior in zip(raw_counts, priors)
            if counts[gram]
        ]
        g_statistic = 2 * sum(
            observed * math.log(observed / expected) for observed, expected in terms
        )
        return max_rate >= MIN_RATE_RATIO * min_rate and g_statistic > min_g_statistic

    discriminative_ngrams = set(filter(is_discriminative, pooled))
    class_counts = [Counter(), Counter()]
    for text, label in examples:
        for word_ngrams in (ngrams([word]) for word in set(text.split())):
            weights = (
                {label: 1 / priors[label]}
                if discriminative_ngrams.intersection(word_ngrams)
                else {0: 1, 1: 1}
            )
            for gram, (target_label, weight) in product(word_ngrams, weights.items()):
                class_counts[target_label][gram] += weight

    def interpolate(get_count, gram, lower_order_prob):
        counts = [get_count(gram[:-1] + bytes([byte])) for byte in range(256)]
        discounted_mass = sum(min(count, DISCOUNT) for count in counts)
        return (
            (max(get_count(gram) - DISCOUNT, 0) + discounted_mass * lower_order_prob)
            / sum(counts)
            if any(counts)
            else lower_order_prob
        )

    def probability(gram, label):
        backoff = interpolate(
            bigram_counts.__getitem__,
            gram[-2:],
            interpolate(unigram_counts.__getitem__, gram[-1:], 1 / 256),
        )
        siblings = [gram[:-1] + bytes([byte]) for byte in range(256)]
        use_other_class = not any(
            class_counts[label][sibling] or sibling in discriminative_ngrams
            for sibling in siblings
        )
        return interpolate(
            class_counts[1 - label if use_other_class else label].__getitem__,
            gram,
            backoff,
        )

    return probability


@pytest.mark.parametrize("max_broadcast", [10**6, 0])
def test_log_ratios_match_normalized_reference_models(frame, max_broadcast):
    examples = [(text, label) for _, text, label in generate_labelled_texts(200)]
    probability = fit_reference_models(examples, 10)
    for context in (b" ", b" sn", b" qqq"):
        assert sum(
            probability(context + bytes([byte]), 1) for byte in range(256)
        ) == pytest.approx(1)

    texts = ["snarkish snow grumble", "zzz ba ba", "", examples[0][0]]
    scorer = LikelihoodRatio(
        train_log_ratios(frame("text string, label int", examples), 10), max_broadcast
    )
    scores = dict(
        scorer.per_word(frame("number int, text string", enumerate(texts))).collect()
    )
    for index, text in enumerate(texts):
        log_ratio = sum(
            math.log(probability(gram, 1) / probability(gram, 0))
            for gram in ngrams(text.split())
        )
        assert scores[index] == pytest.approx(log_ratio / (len(text.split()) + 10))


def test_word_sharing_prefix_with_insult_stays_neutral(frame):
    examples = [
        (f"{text} snare", label) for _, text, label in generate_labelled_texts(400)
    ]
    scorer = LikelihoodRatio(
        train_log_ratios(frame("text string, label int", examples), 100)
    )
    scores = dict(
        scorer.per_word(
            frame("word string, text string", [("snare",) * 2, ("snarkba",) * 2])
        ).collect()
    )
    assert abs(scores["snare"]) < scores["snarkba"] / 50


def test_classifies_held_out_texts_and_scores_edge_cases(spark, frame):
    examples = list(generate_labelled_texts(800))
    long_toxic_text = " ".join(
        generate_prose(random.Random(seed), 150) + " Snarkxx, BLORPyy and grumblzz!"
        for seed in range(100)
    )
    rows = (
        [(doc_id, text) for doc_id, text, _ in examples]
        + [(800, long_toxic_text)]
        + make_edge_case_rows()
    )
    labels = [(doc_id, label) for doc_id, _, label in examples[:600] * 2] + [
        (None, 1),
        (9001, 0),
        (9002, None),
    ]
    docs = documents(spark, rows)
    scored = ToxicityModel.fit(docs, frame(LABEL_SCHEMA, labels)).score(docs).collect()

    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    scores = {row.doc_id: row.score for row in scored}
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == label for doc_id, _, label in examples[600:]]
        )
        >= 0.99
    )
    assert scores[800] > 0.5 > scores[9001] == scores[9002]
    assert all(0 <= row.score <= 1 for row in scored)


def test_handles_missing_labels_single_class_and_empty_input(spark, frame):
    docs = documents(spark, [(1, "some words"), (2, None)])
    for labels in ([], [(1, 0)]):
        model = ToxicityModel.fit(docs, frame(LABEL_SCHEMA, labels))
        assert_rows(
            model.score(docs).select("doc_id", col("score") < 0.5),
            [(1, True), (2, True)],
        )
    empty_df = documents(spark, [])
    assert (
        ToxicityModel.fit(empty_df, frame(LABEL_SCHEMA, [(1, 1)]))
        .score(empty_df)
        .isEmpty()
    )
