"""Test the classifier chain's held-out accuracy and how predictions feed later classifiers."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from ratingloom.llm import toxicity
from ratingloom.llm.corpus import Corpus, sample_labelled_documents
from ratingloom.llm.queries import N_ABUSE_KINDS
from ratingloom.llm.toxicity import fit_chain
from ratingloom.sources.tables import literal_table
from tests.helpers import assert_same_rows, to_sorted_rows
from tests.llm.helpers import read_column_by_id, table
from tests.llm.odd_corpus import make_random_text

# Synthetic placeholders for abusive words.
INSULTS = [f"zulp{suffix}" for suffix in ("x", "ig", "ish", "head", "ful")]
THREAT = "kwub"


@pytest.fixture(scope="module")
def chain(spark):
    rng, documents, labels = random.Random(0), [], []
    for i in range(400):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        words = [
            make_random_text(i, rng.randint(3, 80)),
            insult * rng.choice(INSULTS),
            threat * THREAT,
        ]
        documents.append((i, " ".join(words)))
        labels.append(
            (i, int(insult), int(threat) if i % 9 else None, int(insult or threat))
        )
    documents += [(400, None), (401, ""), documents[0]]
    labels += [
        (400, 0, 0, 0),
        (401, None, None, None),
        (None, 1, 1, 1),
        (999, 1, 1, 1),
        labels[0],
    ]
    labels_df = literal_table(
        spark, labels, "doc_id bigint, insult int, text int, toxic int"
    )
    return fit_chain(
        table(spark, "documents", documents), labels_df, ["insult", "text", "toxic"]
    )


@pytest.fixture(scope="module")
def corpus_chain(spark, large_dir):
    documents, labels = (
        Corpus(spark, large_dir).read(name) for name in ("documents", "labels")
    )
    return fit_chain(
        documents, labels.where("doc_id % 4 > 0"), ["toxic"], n_kinds=N_ABUSE_KINDS
    )


def split_mix(value: int) -> int:
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def plain_hash(run: bytes) -> int:
    chunks = {
        i: int.from_bytes(run[i : i + 8], "little") for i in range(0, len(run), 8)
    }
    return (
        sum(split_mix(split_mix(chunk) + i) for i, chunk in chunks.items()) + len(run)
    ) % 2**64


def reference_features(text: str) -> list[int]:
    lower = text.lower().encode()
    words = re.findall(rb"[a-z0-9\x80-\xff]+", lower)
    symbols = re.findall(rb"[^a-z0-9\x80-\xff\s]+", lower)
    stems = [word[:n] for word in words for n in range(4, 9) if len(word) > n]
    stem_hashes = [split_mix(int.from_bytes(stem, "little")) for stem in stems]
    return [*map(plain_hash, words + symbols), *stem_hashes]


def test_classifies_unseen_and_edge_case_texts(spark, chain):
    long_text = make_random_text(-1, 60_000)
    rows = [(1, "a ZULPERY one"), (2, f"{THREAT}!"), (3, long_text)]
    rows += [
        (4, f"{long_text} zulpy {THREAT} {long_text}"),
        (5, None),
        (6, ""),
        (6, ""),
        (None, THREAT),
    ]
    documents = table(spark, "documents", rows)
    flags = [
        (doc_id, *(p > 0.5 for p in probs))
        for doc_id, *probs in to_sorted_rows(chain.score(documents))
    ]
    non_toxic = [(doc_id, False, False, False) for doc_id in (3, 5, 6, 6)]
    toxic = [(1, True, False, True), (2, False, True, True), (4, True, True, True)]
    assert flags == sorted(toxic + non_toxic)
    accepted = chain.accepted(documents, "toxic")
    assert accepted.schema == documents.schema
    assert to_sorted_rows(accepted.select("doc_id")) == [(3,), (5,), (6,), (6,)]


def test_final_classifier_uses_upstream_probabilities(chain):
    assert [len(weights) - len(chain.cues) for weights in chain.weights] == [2, 3, 4]
    assert min(chain.weights[-1][-2:]) > 1


def test_out_of_fold_predictions_do_not_leak_labels():
    labels = np.arange(40) % 2.0
    folds = np.arange(40) // 8
    feature_ids = np.arange(40).repeat(3)
    features = toxicity._Evidence.of(feature_ids, feature_ids, np.zeros(40))
    assert np.abs(features.predict(features.fit(labels, 40)) - labels).max() < 0.3
    predictions = toxicity._predict_out_of_fold(
        features, labels, folds, np.ones((5, 40), bool)
    )
    assert predictions == pytest.approx(0.5, abs=0.1)


def test_feature_selection_excludes_held_out_fold(spark):
    rows = [
        (float(i < 20), i % 2, "zap" if i < 20 and i % 2 else "") for i in range(200)
    ]
    sample = literal_table(spark, rows, "label double, fold int, text string")
    features, masks = toxicity._select_cues(sample, ["label"], 2)
    assert features.tolist() == [plain_hash(b"zap")] and masks.tolist() == [
        [True],
        [False],
        [True],
    ]


def test_held_out_accuracy_on_corpus(spark, large_dir, corpus_chain):
    documents, labels = (
        Corpus(spark, large_dir).read(name) for name in ("documents", "labels")
    )
    rows = (
        corpus_chain.score(documents.where("doc_id % 4 = 0"))
        .join(labels, "doc_id")
        .toPandas()
    )
    positive_rates = (rows.p_toxic > 0.5).groupby(rows.toxic).mean()
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.01
    kind_flags = rows.loc[rows.toxic == 1, ["p_kind_1", "p_kind_2", "p_kind_3"]] > 0.5
    assert kind_flags.mean().between(0.05, 0.7).all()


def test_corpus_predictions_depend_on_upstream_classifiers(
    spark, large_dir, corpus_chain
):
    assert corpus_chain.categories == ("kind_1", "kind_2", "kind_3", "toxic")
    *upstream, final = corpus_chain.weights
    assert np.count_nonzero(final[-3:] > 1) >= 2
    ablated_chain = replace(
        corpus_chain, weights=[*upstream, np.append(final[:-3], np.zeros(3))]
    )
    documents = Corpus(spark, large_dir).read("documents")
    chains = corpus_chain, ablated_chain
    n_full, n_ablated = (
        model.score(documents).where("p_toxic > 0.5").count() for model in chains
    )
    assert n_ablated < 0.9 * n_full


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus_dir"])
def test_probabilities_match_reference_forward_pass(
    request, spark, corpus_chain, folder
):
    data_dir = request.getfixturevalue(folder)
    feature_index = {h: i for i, h in enumerate(corpus_chain.cues.tolist())}
    expected = []
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        counts = Counter(
            feature_index[h]
            for h in reference_features(text or "")
            if h in feature_index
        )
        n_bytes = len((text or "").encode())
        dense = [1.0, n_bytes / (n_bytes + 2000)]
        for weights in corpus_chain.weights:
            sparse_logit = sum(weights[i] * min(n, 3) for i, n in counts.items())
            dense.append(
                1
                / (1 + math.exp(-sparse_logit - weights[len(feature_index) :] @ dense))
            )
        expected.append((doc_id, *dense[2:]))
    assert_same_rows(
        corpus_chain.score(Corpus(spark, data_dir).read("documents")), expected
    )


def test_labelled_sample_is_bounded_and_deterministic(spark, medium_dir):
    documents, labels = (
        Corpus(spark, medium_dir).read(name) for name in ("documents", "labels")
    )
    sample = to_sorted_rows(sample_labelled_documents(documents, labels, 25))
    assert len(sample) == 25
    assert sample == to_sorted_rows(
        sample_labelled_documents(documents, labels.repartition(5), 25)
    )
