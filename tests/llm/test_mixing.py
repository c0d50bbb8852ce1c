"""Test that sampling rates meet each domain's token target in expectation, without Python UDFs."""

import re
from itertools import chain

import numpy as np
import pytest

from ratingloom.llm.mixing import DomainClassifier, fit_mixture
from ratingloom.llm.queries import TARGET_SHARES, mixing_rates
from ratingloom.sources.tables import literal_table
from tests.helpers import assert_same_rows
from tests.llm.helpers import read_column_by_id, table

SINGLE_TOPIC_DOCS = [
    (0, "sun " * 40),
    (1, "sun " * 30),
    (2, "rain " * 70),
    (3, "snow " * 70),
]
MIXED_TOPIC_DOCS = [(4, "sun rain " * 50), (5, "sun rain " * 50), (6, "rain snow " * 9)]
EDGE_CASE_DOCS = [
    (7, "sun " * 50_000),
    (8, None),
    (9, " \n"),
    (10, "SUN"),
    (10, "SUN"),
    (None, "sun"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return table(
        spark, "documents", SINGLE_TOPIC_DOCS + MIXED_TOPIC_DOCS + EDGE_CASE_DOCS
    )


@pytest.fixture(scope="module")
def classifier(spark, documents) -> DomainClassifier:
    labels = [
        (0, "dry"),
        (1, "dry"),
        (2, "wet"),
        (3, "cold"),
        (3, "cold"),
        (4, None),
        (99, "gone"),
    ]
    labels_df = literal_table(spark, labels, "doc_id int, domain string")
    return DomainClassifier.fit(documents, labels_df)


def test_mixture_meets_targets_with_soft_assignments(documents, classifier):
    shares = {"cold": 1, "dry": 2, "wet": 1, "unknown": 5}
    mixture = fit_mixture(documents, classifier, shares, budget=1000, max_rate=10)
    rows = mixture.draw().toPandas().set_index("doc_id").sort_index()
    assert mixture.n_steps > 1 and mixture.targets == {
        "cold": 250,
        "dry": 500,
        "wet": 250,
    }
    expected_tokens = (rows.rate * rows.n_tokens) @ np.stack(rows.posterior)
    assert expected_tokens == pytest.approx([250, 500, 250], rel=0.01)
    assert expected_tokens == pytest.approx(list(mixture.expected.values()))
    assert rows.n_tokens.tolist() == [40, 30, 70, 70, 100, 100, 18, 50_000, 0, 0, 2]
    assert list(rows.posterior[8]) == pytest.approx([0.25, 0.5, 0.25])
    assert 0.3 < rows.posterior[4][1] < 0.7 and rows.rate[4] == rows.rate[5]
    assert rows.rate.between(0, 10).all() and (abs(rows.copies - rows.rate) < 1).all()

    sampled_df = mixture.sample(documents)
    assert sampled_df.schema == documents.schema
    assert sampled_df.count() == rows.copies.sum() + rows.copies[10]


def test_infeasible_target_reports_shortfall(documents, classifier):
    mixture = fit_mixture(
        documents, classifier, {"cold": 1}, budget=500, tolerance=0.01
    )
    rates = dict(mixture.rates.select("doc_id", "rate").collect())
    assert rates[3] == 1 and rates[7] == pytest.approx(0, abs=1e-3)
    assert mixture.expected["cold"] < 100 < mixture.targets["cold"]


def test_rejects_shares_with_no_weight_on_known_domains(documents, classifier):
    with pytest.raises(ValueError, match="name none of the domains"):
        fit_mixture(documents, classifier, {"Dry": 1, "wet": 0})


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus_dir"])
def test_mixing_rates_match_reference_naive_bayes_and_gradient_descent(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    texts, languages = (
        read_column_by_id(data_dir, "documents", name) for name in ("text", "lang")
    )
    doc_words = [
        re.findall(r"\S+", (text or "").lower(), re.ASCII) for text in texts.values()
    ]
    vocabulary = literal_table(
        spark, [[word] for word in set(chain(*doc_words))], "word string"
    )
    buckets = dict(vocabulary.selectExpr("word", "pmod(hash(word), 65536)").collect())
    counts = np.array(
        [
            np.bincount([buckets[w] for w in words], minlength=65536)
            for words in doc_words
        ]
    )

    labelled = read_column_by_id(data_dir, "labels", "toxic")
    train_labels = [
        languages[doc_id] if doc_id in labelled else None for doc_id in texts
    ]
    domains = sorted(set(train_labels) - {None})
    membership = np.array(
        [[label == domain for label in train_labels] for domain in domains], float
    )
    domain_counts = membership @ counts
    weights = np.log(
        (domain_counts + 0.1) / (domain_counts + 0.1).sum(axis=1, keepdims=True)
    ) * domain_counts.any(axis=0)
    n_tokens = counts.sum(axis=1)
    scores = (
        np.log(membership.sum(axis=1))
        + counts @ weights.T / np.sqrt(n_tokens.clip(1))[:, None]
    )
    posterior = np.exp(scores - scores.max(axis=1, keepdims=True))
    posterior /= posterior.sum(axis=1, keepdims=True)

    available_tokens = n_tokens @ posterior
    shares = np.array([TARGET_SHARES[domain] for domain in domains])
    targets = 0.95 * min(available_tokens / shares) * shares
    rates = np.ones(len(texts))
    max_delta = np.inf
    while max_delta > 1e-4 * targets.sum():
        prev_tokens = rates * n_tokens @ posterior
        rates = (rates - posterior @ ((prev_tokens - targets) / available_tokens)).clip(
            0, 1
        )
        max_delta = np.abs(rates * n_tokens @ posterior - prev_tokens).max()
    expected = zip(
        texts, n_tokens.tolist(), posterior.max(axis=1).tolist(), rates.tolist()
    )
    actual = mixing_rates(spark, data_dir).select(
        "doc_id", "n_tokens", "confidence", "rate"
    )
    assert_same_rows(actual, expected, 1e-6)


def test_query_plan_has_no_python_udfs(documents, classifier, capsys):
    classifier.posteriors(documents).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow")
    )


def test_corpus_mixture_matches_target_shares(spark, medium_dir):
    rows = mixing_rates(spark, medium_dir).toPandas()
    ground_truth = rows.doc_id.map(read_column_by_id(medium_dir, "documents", "lang"))
    unlabelled = ~rows.doc_id.isin(read_column_by_id(medium_dir, "labels", "toxic"))
    assert (rows.domain == ground_truth)[unlabelled].mean() > 0.93
    tokens = (rows.rate * rows.n_tokens).groupby(ground_truth).sum()
    assert (tokens / tokens.sum()).to_dict() == pytest.approx(TARGET_SHARES, abs=0.02)
    assert set(rows.copies) == {0, 1}
