"""A linear-chain conditional random field (CRF) that tags text spans using word shape features.

Each line is one sequence. A token is a run of letters and digits or a single symbol, and has a
BIO label: the beginning or inside of a span of some kind, or 'outside' (Lafferty et al., 2001).

Long lines are split into chunks that are decoded in parallel. Viterbi scores quickly become
independent of a chunk's initial state, so chunks are decoded again with their neighbours' results
until all boundaries converge. The labels then match those of the whole line (Maleki et al., 2014).
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from ratingloom.llm.batches import (
    TextBuffer,
    build_byte_table,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from ratingloom.llm.descent import minimize

LOWER, UPPER, DIGIT, SYMBOL = 1, 2, 4, 8
MAX_NUMBER_DIGITS = 20
# Minimum length at which a mix of letters and digits gets the shape of a key or checksum.
LONG_CODE_BYTES = 16
# Groups of words that spell out a symbol or describe a nearby value. Matched on the first 8 bytes.
CUE_WORDS = {
    "at": ("at",),
    "dot": ("dot",),
    "card": ("amex", "card", "mastercard", "visa"),
    "filler": ("id", "is", "no", "nr", "number"),
    "identity": ("insurance", "passport", "security", "ssn", "taxpayer"),
    "ip": ("ip",),
    "name": ("name", "named", "signed", "surname"),
    "phone": ("call", "fax", "mobile", "phone", "tel", "telephone"),
    "secret": (
        "apikey",
        "bearer",
        "credential",
        "key",
        "passwd",
        "password",
        "secret",
        "token",
    ),
    "street": (
        "ave",
        "avenue",
        "blvd",
        "boulevard",
        "drive",
        "lane",
        "rd",
        "road",
        "street",
    ),
    "thing": (
        "checksum",
        "commit",
        "digest",
        "hash",
        "invoice",
        "isbn",
        "order",
        "parcel",
        "reference",
        "serial",
        "sha256",
        "ticket",
        "tracking",
    ),
    "title": ("dr", "frau", "herr", "miss", "mme", "mr", "mrs", "ms", "mx", "prof"),
    "version": ("version",),
}
# Shape 0 is padding, 1 to 7 are combinations of LOWER, UPPER and DIGIT, and 8 is a long code.
# Then comes one shape per number length, symbol and cue word group. Each shape has a variant with
# and without leading whitespace.
LONG_CODE_SHAPE = 8
FIRST_NUMBER_SHAPE = 9
FIRST_SYMBOL_SHAPE = FIRST_NUMBER_SHAPE + MAX_NUMBER_DIGITS
FIRST_CUE_SHAPE = FIRST_SYMBOL_SHAPE + len(string.punctuation) + 1
N_SHAPES = 2 * (FIRST_CUE_SHAPE + len(CUE_WORDS))
# A token's features are the shapes within this radius and the two shape bigrams that include it.
CONTEXT_RADIUS = 4
N_FEATURES = (2 * CONTEXT_RADIUS + 1) * N_SHAPES + 2 * N_SHAPES**2

OUTSIDE_LABEL = 0
FORBIDDEN_WEIGHT = -1e4
L2_PENALTY = 0.3
N_STEPS = 320
BATCH_TEXTS = 200
# Weights are quantized to this step, so their sums are exact and equal scores compare equal.
WEIGHT_STEP = 1 / 256
# Initial chunk size for decoding. It is increased if boundaries do not converge in MAX_SWEEPS.
CHUNK_TOKENS = 512
MAX_SWEEPS = 3
# Tokens per scoring batch, small enough for the scores to fit in the CPU cache.
SCORING_BATCH_TOKENS = 4096


def _byte_class(byte: bytes) -> int:
    if byte.isspace():
        return 0
    if byte.isupper() or byte.isdigit():
        return UPPER if byte.isupper() else DIGIT
    return LOWER if byte.islower() or not byte.isascii() else SYMBOL


BYTE_CLASSES = build_byte_table(_byte_class)
SYMBOL_SHAPES = build_byte_table(
    lambda byte: FIRST_SYMBOL_SHAPE + 1 + string.punctuation.encode().find(byte)
)
STARTS_CODE_POINT = build_byte_table(lambda byte: byte[0] >> 6 != 0b10)
# Setting these bits lowercases eight ASCII letters at once.
CASE_BITS = np.uint64(0x2020202020202020)
CUE_HEADS, CUE_SHAPES = np.array(
    sorted(
        (CASE_BITS | int.from_bytes(word.encode()[:8], "little"), shape)
        for shape, words in enumerate(CUE_WORDS.values(), FIRST_CUE_SHAPE)
        for word in words
    ),
    np.uint64,
).T.copy()


class Span(NamedTuple):
    """A labelled text span in code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


class PackedSequences:
    """Tokenized texts in time-major order, so one NumPy operation advances all lines at once.

    Lines are sorted by descending length. The first tokens of all lines come first, then the second
    ones, and so on: step `t` is `steps[t]` to `steps[t + 1]`, and `tokens` maps back to text order.

    Lines longer than `chunk_tokens` are split into chunks, each packed as its own sequence.
    Continuation chunks have full length and sort first; `joints` indexes the token before each.
    """

    def __init__(self, texts: pa.Array, chunk_tokens: int = 1 << 40):
        self.buffer = TextBuffer(texts)
        classes = self.buffer.classes(BYTE_CLASSES)
        in_word = (classes & (SYMBOL - 1)) > 0
        is_symbol = classes == SYMBOL
        self.starts = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, 1))
        self.ends = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, -1)) + 1

        newlines = np.flatnonzero(
            np.frombuffer(self.buffer.data, np.uint8) == ord("\n")
        )
        lengths = np.diff(np.searchsorted(self.starts, newlines), prepend=0)
        n_chunks = -(-lengths // chunk_tokens)
        line_ids = np.repeat(np.arange(len(lengths)), n_chunks)
        chunk_numbers = concat_ranges(0, n_chunks)
        chunk_ends = (
            lengths[line_ids] - (n_chunks[line_ids] - 1 - chunk_numbers) * chunk_tokens
        )
        chunk_sizes = np.minimum(chunk_ends, chunk_tokens)
        sort_order = np.lexsort((chunk_numbers == 0, -chunk_sizes))
        n_active = len(chunk_sizes) - np.cumsum(np.bincount(chunk_sizes))[:-1]
        chunk_ids = sort_order[concat_ranges(0, n_active)]
        steps = lengths_to_offsets(n_active)
        self.steps = steps.tolist()
        first_tokens = lengths_to_offsets(lengths)[line_ids] + chunk_ends - chunk_sizes
        self.tokens = first_tokens[chunk_ids] + np.repeat(
            np.arange(len(n_active)), n_active
        )
        self.lasts = steps[chunk_sizes - 1] + np.argsort(sort_order)
        self.joints = self.lasts[np.flatnonzero(chunk_numbers) - 1]

        # Pad between lines so that context windows never cross a line boundary.
        padded_starts = lengths_to_offsets(lengths + CONTEXT_RADIUS) + CONTEXT_RADIUS
        self._padded = np.zeros(padded_starts[-1], np.uint8)
        self._padded[concat_ranges(padded_starts[:-1], lengths)] = self._shapes(classes)
        self._places = self.tokens + CONTEXT_RADIUS * (line_ids[chunk_ids] + 1)

    def features(self, batch: slice = slice(None)) -> Iterator[np.ndarray]:
        """Yield the active feature index of each token, one array per feature template."""
        window = [
            self._padded[self._places[batch] + offset]
            for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
        ]
        for slot, shapes in enumerate(window):
            yield shapes.astype(np.intp) + slot * N_SHAPES
        for slot, (left, right) in enumerate(
            pairwise(window[CONTEXT_RADIUS - 1 : CONTEXT_RADIUS + 2])
        ):
            yield (
                left.astype(np.intp) + len(window) + slot * N_SHAPES
            ) * N_SHAPES + right

    def moves(self, n_lines: int | None = None) -> list[tuple[slice, slice]]:
        """Return (previous, current) slices of the first `n_lines` lines for consecutive steps."""
        counts = np.minimum(
            np.diff(self.steps[1:]), n_lines or len(self.lasts)
        ).tolist()
        starts = pairwise(self.steps)
        return [(slice(a, a + n), slice(b, b + n)) for (a, b), n in zip(starts, counts)]

    def first_step(self) -> slice:
        """Return the slice containing the first token of every line."""
        return slice(*self.steps[:2])

    def code_points(self) -> np.ndarray:
        """Map each byte offset in the buffer to the number of code points before it."""
        return lengths_to_offsets(self.buffer.classes(STARTS_CODE_POINT))

    def _shapes(self, classes: np.ndarray) -> np.ndarray:
        starts = self.starts
        lengths = self.ends - self.starts
        class_masks = np.bitwise_or.reduceat(classes, starts)
        number_shapes = (
            FIRST_NUMBER_SHAPE
            - 1
            + np.minimum(lengths, MAX_NUMBER_DIGITS).astype(np.uint8)
        )
        shapes = np.where(class_masks == DIGIT, number_shapes, class_masks)
        shapes = np.where(
            class_masks == SYMBOL, self.buffer.classes(SYMBOL_SHAPES)[starts], shapes
        )
        shapes[(class_masks > DIGIT) & (lengths >= LONG_CODE_BYTES)] = LONG_CODE_SHAPE
        prefixes = self.buffer.chunks(starts, lengths) | CASE_BITS
        cue_indices = np.searchsorted(CUE_HEADS[:-1], prefixes)
        is_cue = CUE_HEADS[cue_indices] == prefixes
        shapes[is_cue] = CUE_SHAPES[cue_indices[is_cue]]
        return 2 * shapes + (classes[starts - 1] == 0)


class _Examples(NamedTuple):
    """A training batch: sequences, features by template, one-hot labels and transition counts."""

    chains: PackedSequences
    features: np.ndarray
    truth: np.ndarray
    true_moves: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> Self:
        sequences = PackedSequences(texts)
        identity = np.eye(2 * len(kinds) + 1)
        labels = _spans_to_labels(sequences, spans, kinds)[sequences.tokens]
        prev_labels = np.zeros_like(labels)
        for prev, curr in sequences.moves():
            prev_labels[curr] = labels[prev]
        targets = identity[labels]
        return cls(
            sequences,
            np.array(list(sequences.features())),
            targets,
            identity[prev_labels].T @ targets,
        )


@dataclass(frozen=True)
class ShapeTagger:
    """A CRF tagger with emission (feature by label) and transition (label by label) weights.

    Label `2k + 1` begins a span of `kinds[k]`, and `2k + 2` continues it. The initial state of
    each line is 'outside'.
    """

    kinds: tuple[str, ...]
    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, spans: Sequence[Sequence[Span]]) -> "ShapeTagger":
        """Train in mini-batches, maximizing the spans' L2-regularized conditional likelihood."""
        kinds = tuple(
            sorted({span.kind for text_spans in spans for span in text_spans})
        )
        n_labels = 2 * len(kinds) + 1
        n_batches = len(texts) // BATCH_TEXTS + 1
        batches = [
            _Examples.of(texts[i::n_batches], spans[i::n_batches], kinds)
            for i in range(n_batches)
        ]
        seen_features = np.unique(np.hstack([batch.features for batch in batches]))
        batch_iter = cycle(
            [
                b._replace(features=np.searchsorted(seen_features, b.features))
                for b in batches
            ]
        )
        constraints = _transition_constraints(n_labels)

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            sequences, features, targets, observed_counts = next(batch_iter)
            scores = sum(weights.take(feature_ids, axis=0) for feature_ids in features)
            marginals, expected_counts = _forward_backward(
                sequences, scores, weights[len(seen_features) :] + constraints
            )
            errors = np.tile((marginals - targets).T, len(features))
            emission_grad = [
                np.bincount(features.ravel(), label_errors, len(seen_features))
                for label_errors in errors
            ]
            grad = np.vstack(
                [np.transpose(emission_grad), expected_counts - observed_counts]
            )
            return n_batches * grad + L2_PENALTY * weights

        weights = minimize(
            compute_gradient,
            np.zeros((len(seen_features) + n_labels, n_labels)),
            N_STEPS,
        )
        weights = np.rint(weights / WEIGHT_STEP) * WEIGHT_STEP
        emissions = np.zeros((N_FEATURES, n_labels), np.float32)
        emissions[seen_features] = weights[: len(seen_features)]
        return cls(
            kinds,
            emissions,
            (weights[len(seen_features) :] + constraints).astype(np.float32),
        )

    def scores(self, sequences: PackedSequences) -> np.ndarray:
        """Compute emission scores, with one row per label and one column per token."""
        scores = np.empty((len(self.transitions), len(sequences.tokens)), np.float32)
        for start in range(0, len(sequences.tokens), SCORING_BATCH_TOKENS):
            batch = slice(start, start + SCORING_BATCH_TOKENS)
            scores[:, batch] = sum(
                self.emissions.take(feature_ids, 0)
                for feature_ids in sequences.features(batch)
            ).T
        return scores

    def decode(self, sequences: PackedSequences) -> np.ndarray | None:
        """Return the most likely labels of all lines in text order, using Viterbi decoding.

        Returns None if any chunk boundary fails to converge within `MAX_SWEEPS`.
        """
        emission_scores = self.scores(sequences)
        # Scores relative to the all-'outside' path stay small, preserving precision on long lines.
        emission_scores -= emission_scores[OUTSIDE_LABEL].copy()
        transitions = self.transitions - self.transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
        path_scores = _viterbi_scores(
            sequences, emission_scores, transitions.astype(np.float32)
        )
        return (
            None
            if path_scores is None
            else _viterbi_backtrack(sequences, path_scores, transitions)
        )

    def tag(
        self, texts: pa.Array, chunk_tokens: int = CHUNK_TOKENS
    ) -> list[list[Span]]:
        """Return each text's spans from left to right. `chunk_tokens` only affects performance."""
        sequences = PackedSequences(texts, chunk_tokens)
        labels = self.decode(sequences)
        if labels is None:
            return self.tag(texts, 16 * chunk_tokens)
        span_tokens = np.flatnonzero(labels)
        bounds = run_offsets(np.cumsum(labels[span_tokens] % 2))
        first = span_tokens[bounds[:-1]]
        last = span_tokens[bounds[1:] - 1]
        rows = (
            np.searchsorted(sequences.buffer.offsets, sequences.starts[first], "right")
            - 1
        )
        offsets = sequences.code_points()
        text_starts = offsets[sequences.buffer.offsets[rows]]
        starts = offsets[sequences.starts[first]] - text_starts
        ends = offsets[sequences.ends[last]] - text_starts
        spans = [[] for _ in range(len(texts))]
        for row, label, start, end in zip(
            rows, labels[first], starts.tolist(), ends.tolist()
        ):
            spans[row].append(Span(self.kinds[label // 2], start, end))
        return spans


def _viterbi_scores(
    sequences: PackedSequences, emission_scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray | None:
    """Compute the best path score per label and token, relative to 'outside' at that token."""
    path_scores = np.empty_like(emission_scores)
    transition_scores = transitions[:, :, None]
    n_boundaries = len(sequences.joints)
    initial_scores = np.full(
        (len(emission_scores), len(sequences.lasts)), -np.inf, np.float32
    )
    initial_scores[OUTSIDE_LABEL] = 0
    for _ in range(MAX_SWEEPS):
        n_chunks = initial_scores.shape[1]
        path_scores[:, :n_chunks] = emission_scores[:, :n_chunks] + (
            initial_scores[:, None] + transition_scores
        ).max(axis=0)
        for prev, curr in sequences.moves(n_chunks):
            scores = emission_scores[:, curr] + (
                path_scores[:, None, prev] + transition_scores
            ).max(axis=0)
            scores -= scores[OUTSIDE_LABEL].copy()
            # Stop early once scores match the previous sweep, as the remaining steps would too.
            if n_chunks == n_boundaries and np.array_equal(
                scores, path_scores[:, curr]
            ):
                break
            path_scores[:, curr] = scores
        boundary_scores = (
            path_scores[:, sequences.joints]
            - path_scores[OUTSIDE_LABEL, sequences.joints]
        )
        if np.array_equal(boundary_scores, initial_scores[:, :n_boundaries]):
            return path_scores
        initial_scores = boundary_scores
    return None


def _viterbi_backtrack(
    sequences: PackedSequences, path_scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray | None:
    """Backtrack along the best paths and return their labels in text order."""

    def find_predecessors(
        positions: slice | np.ndarray, next_labels: np.ndarray
    ) -> np.ndarray:
        return (
            path_scores[:, positions] + transitions.take(next_labels, axis=1)
        ).argmax(axis=0)

    labels, text_order_labels = np.zeros((2, path_scores.shape[1]), np.intp)
    labels[sequences.lasts] = path_scores[:, sequences.lasts].argmax(axis=0)
    for _ in range(MAX_SWEEPS):
        for prev, curr in reversed(sequences.moves()):
            labels[prev] = find_predecessors(prev, labels[curr])
        boundary_labels = find_predecessors(
            sequences.joints, labels[: len(sequences.joints)]
        )
        if np.array_equal(boundary_labels, labels[sequences.joints]):
            text_order_labels[sequences.tokens] = labels
            return text_order_labels
        labels[sequences.joints] = boundary_labels
    return None


def _transition_constraints(n_labels: int) -> np.ndarray:
    """Build weights that enforce the BIO constraint: I-X may only follow B-X or I-X."""
    from_label, to_label = np.indices((n_labels, n_labels))
    is_inside = (to_label != OUTSIDE_LABEL) & (to_label % 2 == 0)
    return FORBIDDEN_WEIGHT * (
        is_inside & (from_label != to_label) & (from_label != to_label - 1)
    )


def _spans_to_labels(
    sequences: PackedSequences, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    """Convert spans to BIO labels in text order. A token belongs to the span in which it starts."""
    offsets = sequences.code_points()
    token_offsets = offsets[sequences.starts]
    labels = np.zeros(len(sequences.starts), np.intp)
    for (text_start, text_end), text_spans in zip(
        pairwise(offsets[sequences.buffer.offsets]), spans
    ):
        for span in text_spans:
            bounds = np.clip(
                [text_start + span.start, text_start + span.end], text_start, text_end
            )
            span_labels = labels[slice(*np.searchsorted(token_offsets, bounds))]
            span_labels[:] = 2 * kinds.index(span.kind) + 2
            span_labels[:1] -= 1
    # A span that crosses a line break restarts with a B label on the next line.
    first_tokens = sequences.tokens[sequences.first_step()]
    labels[first_tokens] -= (labels[first_tokens] > 0) & (labels[first_tokens] % 2 == 0)
    return labels


def _forward_backward(
    sequences: PackedSequences, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each token's marginal label probabilities and the expected transition counts."""
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    step_pairs = sequences.moves()
    forward[sequences.first_step()] *= exp_transitions[OUTSIDE_LABEL]
    for prev, curr in step_pairs:
        forward[curr] = _normalize_probabilities(
            forward[curr] * (forward[prev] @ exp_transitions)
        )
    expected_counts = np.zeros_like(exp_transitions)
    for prev, curr in reversed(step_pairs):
        weighted_backward = _normalize_probabilities(
            exp_emissions[curr] * backward[curr]
        )
        backward[prev] = weighted_backward @ exp_transitions.T
        normalizer = (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
        expected_counts += (forward[prev] / normalizer).T @ weighted_backward
    marginals = _normalize_probabilities(forward * backward)
    expected_counts = expected_counts * exp_transitions
    expected_counts[OUTSIDE_LABEL] += marginals[sequences.first_step()].sum(axis=0)
    return marginals, expected_counts


def _normalize_probabilities(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
