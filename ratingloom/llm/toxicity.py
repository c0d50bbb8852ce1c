"""Toxicity scoring with a chain of linear classifiers (Read et al., 2011).

Each category has a sparse logistic model whose inputs are a text's cues, its length, and the
probabilities of the preceding categories. Later models are trained on out-of-fold predictions from
earlier ones, so their weights reflect how accurate those predictions are on unseen text.

Cues are the selected features: words, word stems and runs of symbols. They use raw counts rather
than relative frequencies, so a few insults are not diluted by a long text.

When only a binary toxicity label is available, subcategories are derived from it: cues that
co-occur in toxic texts are clustered into kinds of abuse, and each kind gets a model in the chain.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from ratingloom.functions.hashing import splitmix64
from ratingloom.llm.batches import (
    CHUNK_MASKS,
    TextBuffer,
    build_byte_table,
    concat_ranges,
    run_offsets,
    sorted_distinct,
    rebatch_by_text_bytes,
)
from ratingloom.llm.corpus import (
    MAX_LABELLED,
    sample_labelled_documents,
    null_to_empty,
    select_texts,
)
from ratingloom.llm.descent import minimize
from ratingloom.llm.spread import random_group
from ratingloom.operators.sizing import materialize
from ratingloom.sources.files import scratch_scope

LETTERS = build_byte_table(lambda byte: byte.isalnum() or not byte.isascii())
SYMBOLS = build_byte_table(
    lambda byte: byte.isascii() and not (byte.isalnum() or byte.isspace())
)
STEM_BYTES = (4, 5, 6, 7, 8)
# Number of leading hash bits used to prefilter features before the binary search over the cues.
PREFILTER_BITS = 18
# Maximum number of occurrences of a cue counted per text.
SATURATION = 3
# Scales length to [0, 1), so it cannot dominate for texts longer than any training example.
REFERENCE_TEXT_BYTES = 2000
# Minimum G statistic for a feature to be selected as a cue (p = 0.001).
G_TEST_THRESHOLD = 10.83
L1_PENALTY = 0.5
L2_PENALTY = 0.01
N_STEPS = 200
KMEANS_ITERATIONS = 20


class _Evidence(NamedTuple):
    """Model inputs: sparse features (text `rows[i]` contains cue `cues[i]`) and `dense` ones."""

    rows: np.ndarray
    cues: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, cues: np.ndarray, n_bytes: np.ndarray) -> "_Evidence":
        scaled_length = n_bytes / (n_bytes + REFERENCE_TEXT_BYTES)
        return cls(rows, cues, np.column_stack([np.ones(len(n_bytes)), scaled_length]))

    def fed(self, probabilities: np.ndarray) -> "_Evidence":
        """Append `probabilities` as a dense feature for the next model in the chain."""
        return self._replace(dense=np.column_stack([self.dense, probabilities]))

    def among(self, cue_mask: np.ndarray) -> "_Evidence":
        """Keep only the cues selected by `cue_mask`."""
        is_selected = cue_mask[self.cues]
        return self._replace(rows=self.rows[is_selected], cues=self.cues[is_selected])

    def predict(self, weights: np.ndarray) -> np.ndarray:
        """Predict probabilities. `weights` holds the cue weights, then the dense weights."""
        logits = self.dense @ weights[-self.dense.shape[1] :]
        logits += np.bincount(self.rows, weights[self.cues], len(logits))
        return 0.5 + 0.5 * np.tanh(logits / 2)

    def fit(self, labels: np.ndarray, n_cues: int) -> np.ndarray:
        """Fit an elastic-net logistic regression on the rows whose label is not NaN."""
        is_labelled = ~np.isnan(labels)
        n_dense = self.dense.shape[1]

        def gradient(weights: np.ndarray) -> np.ndarray:
            errors = np.where(is_labelled, self.predict(weights) - labels, 0.0)
            cue_gradient = np.bincount(self.cues, errors[self.rows], n_cues)
            return (
                np.concatenate([cue_gradient, errors @ self.dense])
                + L2_PENALTY * weights
            )

        penalties = np.repeat([L1_PENALTY, 0.0, L1_PENALTY], [n_cues, 1, n_dense - 1])
        return minimize(gradient, np.zeros(n_cues + n_dense), N_STEPS, penalties)


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: the sorted hashes of all `cues` and each category's `weights`, in order.

    Each text is scored independently and in full. A null or empty text has no cues and gets the low
    baseline probabilities. A category with no training labels has probability 0.5. Identical texts
    get identical scores, other columns are ignored, and empty input produces empty output.
    """

    categories: tuple[str, ...]
    cues: np.ndarray
    weights: list[np.ndarray]

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `p_<category>` for each row with an id, including duplicates."""
        scored = select_texts(documents).select(
            "doc_id", self.probabilities().alias("chain")
        )
        columns = [
            F.col("chain")[i].alias(f"p_{name}")
            for i, name in enumerate(self.categories)
        ]
        return scored.select("doc_id", *columns)

    def accepted(
        self, documents: DataFrame, category: str, threshold: float = 0.5
    ) -> DataFrame:
        """Keep rows whose `category` probability is at most `threshold`, with all their columns."""
        return documents.filter(
            self.probabilities()[self.categories.index(category)] <= threshold
        )

    def probabilities(self, text_col: str = "text") -> Column:
        """Return an array column of per-category probabilities for `text_col`."""

        @F.arrow_udf("array<double>")
        def predict(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_text_bytes([pa.record_batch({"text": texts})])
            values = np.concatenate(
                [[], *(self._predict(b["text"]).ravel() for b in batches)]
            )
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.categories)
            return pa.ListArray.from_arrays(offsets, values)

        return predict(null_to_empty(text_col))

    def _predict(self, texts: pa.Array) -> np.ndarray:
        n_bytes = pc.binary_length(texts).to_numpy()
        features = _Evidence.of(*_find_cues(texts, self.cues), n_bytes)
        for weights in self.weights:
            features = features.fed(features.predict(weights))
        return features.dense[:, -len(self.weights) :]


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_labelled: int = MAX_LABELLED,
    n_folds: int = 5,
    n_kinds: int = 0,
) -> ClassifierChain:
    """Fit a classifier chain on the 0/1 columns of `labels` named in `categories`, in that order.

    `n_kinds` derived subcategories (`kind_1`, ...) are inserted before the last category. A text
    that is positive for the last category is also positive for each kind it contains a cue of.

    At most `max_labelled` labelled documents are used. Feature counting and cue selection run in
    Spark; each document's cues, not its text, are collected to the driver. Cues for an out-of-fold
    prediction are selected without that fold. A null label excludes its row for that category only.
    Identical texts are assigned to the same fold.
    """
    label_cols = [f"label_{i}" for i in range(len(categories))]
    label_exprs = [
        labels[c].cast("double").alias(name) for c, name in zip(categories, label_cols)
    ]
    valid_labels = labels.select("doc_id", *label_exprs).dropna(
        "all", subset=label_cols
    )
    with scratch_scope(documents.sparkSession):
        # Deduplicate, or incidental words in a repeated toxic text would look significant.
        deduped = (
            sample_labelled_documents(documents, valid_labels, max_labelled)
            .drop("doc_id")
            .distinct()
        )
        with_folds = deduped.withColumn("fold", random_group("text", n_folds))
        sample = materialize(with_folds.sortWithinPartitions("fold")).df
        cues, cue_masks = _select_cues(sample, label_cols, n_folds)
        table = _collect_sample_cues(sample, cues)

    cue_lists = table["cues"].combine_chunks()
    rows = pc.list_parent_indices(cue_lists).to_numpy()
    cue_indices = cue_lists.flatten().to_numpy()
    features = _Evidence.of(rows, cue_indices, table["n_bytes"].to_numpy())
    *targets, last_target = (table[name].to_numpy() for name in label_cols)
    targets += _derive_kinds(
        features.among(cue_masks[-1]), last_target, len(cues), n_kinds
    )
    folds, weights = table["fold"].to_numpy(), []
    for target in targets:
        weights.append(features.among(cue_masks[-1]).fit(target, len(cues)))
        features = features.fed(
            _predict_out_of_fold(features, target, folds, cue_masks)
        )
    weights.append(features.among(cue_masks[-1]).fit(last_target, len(cues)))
    kind_names = [f"kind_{i}" for i in range(1, n_kinds + 1)]
    return ClassifierChain(
        (*categories[:-1], *kind_names, categories[-1]), cues, weights
    )


def _derive_kinds(
    features: _Evidence, labels: np.ndarray, n_cues: int, n_kinds: int
) -> list[np.ndarray]:
    """Derive subcategory labels by running spherical k-means on the cues of positive texts."""
    is_positive = labels[features.rows] == 1
    rows = features.rows[is_positive]
    cues = features.cues[is_positive]
    if not n_kinds or not len(rows):
        return [labels * 0] * n_kinds
    # Weight each cue by the fraction of its occurrences that are in positive texts.
    weights = (
        np.bincount(cues, minlength=n_cues)[cues] / np.bincount(features.cues)[cues]
    )
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    clusters = np.cumsum(labels == 1) % n_kinds
    for _ in range(KMEANS_ITERATIONS):
        centroids = np.bincount(
            clusters[rows] * n_cues + cues, weights, n_kinds * n_cues
        )
        centroids = centroids.reshape(n_kinds, n_cues)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        similarities = [
            np.bincount(rows, c[cues] * weights, len(labels)) for c in centroids
        ]
        clusters = np.argmax(similarities, axis=0)
    has_kind = np.zeros((n_kinds, len(labels)))
    has_kind[centroids.argmax(axis=0)[cues], rows] = 1
    return list(has_kind * labels)


def _predict_out_of_fold(
    features: _Evidence, labels: np.ndarray, folds: np.ndarray, cue_masks: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with its fold held out of cue selection and training."""
    predictions = np.zeros(len(labels))
    for fold in np.unique(folds):
        fold_features = features.among(cue_masks[fold])
        weights = fold_features.fit(
            np.where(folds == fold, np.nan, labels), cue_masks.shape[1]
        )
        predictions[folds == fold] = fold_features.predict(weights)[folds == fold]
    return predictions


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, stem and run of symbols in `texts`."""
    buffer = TextBuffer(pc.utf8_lower(texts))
    words = buffer.runs(LETTERS)
    symbols = buffer.runs(SYMBOLS)
    word_rows = words.owners()
    prefixes = buffer.chunks(words.starts, words.lengths)
    rows = [word_rows, symbols.owners()]
    hashes = [buffer.hashes(words), buffer.hashes(symbols)]
    for n_bytes in STEM_BYTES:
        longer_words = np.flatnonzero(words.lengths > n_bytes)
        rows.append(word_rows[longer_words])
        hashes.append(splitmix64(prefixes[longer_words] & CHUNK_MASKS[n_bytes]))
    return np.concatenate(rows), np.concatenate(hashes)


def _find_cues(texts: pa.Array, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted row and cue indices of cue occurrences, at most `SATURATION` per pair."""
    rows, hashes = _extract_features(texts)
    prefilter = np.zeros(1 << PREFILTER_BITS, bool)
    prefilter[cues >> (64 - PREFILTER_BITS)] = True
    candidates = np.flatnonzero(
        prefilter[(hashes >> (64 - PREFILTER_BITS)).view(np.int64)]
    )
    cue_indices = np.searchsorted(cues[:-1], hashes[candidates])
    pairs = np.sort(
        (rows[candidates] << 32 | cue_indices)[cues[cue_indices] == hashes[candidates]]
    )
    return np.divmod(
        pairs[concat_ranges(0, np.diff(run_offsets(pairs))) < SATURATION], 1 << 32
    )


def _select_cues(
    sample: DataFrame, label_cols: Sequence[str], n_folds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features that a G-test finds positively associated with any category.

    Return their sorted hashes and boolean masks over them. Mask `f` selects the cues that are
    significant with fold `f` held out; the last mask selects those significant on the full sample.
    """
    cells = {
        f"{name}_is_{value}": (name, value) for name in label_cols for value in (0, 1)
    }

    def count_by_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            for start, end in pairwise(run_offsets(batch["fold"].to_numpy())):
                yield _count_features(batch.slice(start, end - start), cells)

    def sum_out_of_fold(grouped: GroupedData) -> DataFrame:
        totals = [
            F.expr(
                f"coalesce(sum({cell}) FILTER (WHERE fold <> {fold}), 0) AS {cell}_{fold}"
            )
            for cell in cells
            for fold in range(n_folds + 1)
        ]
        return grouped.agg(*totals)

    indicators = [
        f"int({name} = {value}) AS {cell}" for cell, (name, value) in cells.items()
    ]
    class_counts = sum_out_of_fold(
        sample.selectExpr("fold", *indicators).groupBy()
    ).first()
    schema = ", ".join(
        ["feature bigint", "fold int", *(f"{cell} int" for cell in cells)]
    )
    by_feature = (
        sample.mapInArrow(count_by_fold, schema)
        .repartition("feature")
        .groupBy("feature")
    )
    masks = [
        " OR ".join(
            _is_significant_sql(f"{c}_is_1_{fold}", f"{c}_is_0_{fold}", class_counts)
            for c in label_cols
        )
        for fold in range(n_folds + 1)
    ]
    tested = sum_out_of_fold(by_feature).selectExpr(
        "feature", f"array({', '.join(masks)}) masks"
    )
    selected = tested.filter(F.array_contains("masks", True)).toArrow()
    cue_masks = np.array(pc.list_flatten(selected["masks"]), bool).reshape(
        -1, n_folds + 1
    )
    cues = selected["feature"].to_numpy().view(np.uint64)
    return np.sort(cues), cue_masks[np.argsort(cues)].T


def _count_features(
    batch: pa.RecordBatch, cells: Mapping[str, tuple[str, int]]
) -> pa.RecordBatch:
    """Compute each feature's document frequency per label and value for a single-fold batch."""
    rows, hashes = _extract_features(batch["text"])
    features, indices = np.unique(hashes, return_inverse=True)
    indices, rows = np.divmod(sorted_distinct(indices << 32 | rows), 1 << 32)
    folds = pa.repeat(batch["fold"][0], len(features))
    columns = {"feature": features.view(np.int64), "fold": folds}
    for cell, (name, value) in cells.items():
        is_in_cell = batch[name].to_numpy(zero_copy_only=False) == value
        columns[cell] = np.add.reduceat(
            is_in_cell[rows], run_offsets(indices)[:-1], dtype=np.int32
        )
    return pa.record_batch(columns)


def _is_significant_sql(pos_col: str, neg_col: str, totals: Row) -> str:
    """Build a SQL G-test predicate for a positive association between a feature and a label."""

    def log_lik(a: object, b: object) -> str:
        return " + ".join(
            f"if({n} > 0, {n} * ln({n} / ({a} + {b})), 0)" for n in (a, b)
        )

    if not totals[pos_col] or not totals[neg_col]:
        return "false"
    absent_log_lik = log_lik(
        f"({totals[pos_col]} - {pos_col})", f"({totals[neg_col]} - {neg_col})"
    )
    g_statistic = f"2 * ({log_lik(pos_col, neg_col)} + {absent_log_lik} - ({log_lik(totals[pos_col], totals[neg_col])}))"
    is_positive = f"{pos_col} > 1 AND {pos_col} * {totals[neg_col]} > {neg_col} * {totals[pos_col]}"
    return f"({is_positive} AND {g_statistic} >= {G_TEST_THRESHOLD})"


def _collect_sample_cues(sample: DataFrame, cues: np.ndarray) -> pa.Table:
    """Collect the sample in deterministic order, replacing each text with `cues` and `n_bytes`."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            rows, cue_indices = _find_cues(batch["text"], cues)
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            cue_lists = pa.ListArray.from_arrays(offsets, cue_indices.astype(np.int32))
            yield batch.drop_columns("text").append_column("cues", cue_lists)

    df = sample.withColumns(
        {"n_bytes": F.octet_length("text"), "order": F.xxhash64("*")}
    )
    schema = f"{df.drop('text').schema.toDDL()}, cues array<int>"
    return df.mapInArrow(encode_batches, schema).toArrow().sort_by("order")
