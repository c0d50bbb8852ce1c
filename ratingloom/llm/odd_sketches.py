"""MinHash samples, cut into bands and folded into odd sketches (Mitzenmacher, Pagh and Pham, 2014).

Each sample flips one bit of a bitmap. Samples on which two sets agree cancel in the XOR of their
bitmaps, so its population count depends only on the few that differ. High similarities are thus
estimated about as well as from the samples themselves, at one bit per sample.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingloom.functions.hashing import splitmix64
from ratingloom.llm.batches import lengths_to_offsets

N_SAMPLES = 512
N_BITS = 512
WORD_BITS = 64
# The chance that a pair exactly at the threshold is overlooked. It falls steeply above it.
FALSE_NEGATIVE_RATE = 1e-9


@dataclass(frozen=True)
class OddSketcher:
    """How sets are sampled, banded and folded, and how many odd bits a similar pair may show."""

    n_samples: int
    n_bits: int
    n_bands: int
    band_rows: int
    most_odd_bits: int

    @classmethod
    def tuned(
        cls,
        similarity: float,
        miss_chance: float = FALSE_NEGATIVE_RATE,
        n_samples: int = N_SAMPLES,
        n_bits: int = N_BITS,
    ) -> "OddSketcher":
        """The longest bands and the strictest screen that each spend half of `miss_chance`."""
        if n_bits < 1 or n_bits % WORD_BITS or not 0 < miss_chance < 1:
            raise ValueError(
                f"need a multiple of {WORD_BITS} bits and a chance between 0 and 1"
            )
        rows = np.arange(1, n_samples + 1)
        missed = np.maximum(1 - similarity**rows, miss_chance / 2)
        fitting = rows[missed ** (n_samples // rows) <= miss_chance / 2]
        if not len(fitting):
            raise ValueError(
                f"{n_samples} samples cannot keep misses below {miss_chance}"
            )
        band_rows = int(fitting.max())
        n_bands = math.ceil(math.log(miss_chance / 2) / math.log(missed[band_rows - 1]))
        at_least = np.cumsum(hamming_distance_pmf(similarity, n_samples, n_bits)[::-1])
        most_odd_bits = int(np.count_nonzero(at_least > miss_chance / 2)) - 1
        return cls(n_samples, n_bits, n_bands, band_rows, most_odd_bits)

    def samples(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Row `i` holds the least hash of every set under ordering `i`. No set may be empty."""
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        keys = (np.concatenate(sets) >> 32).astype(np.uint32) | 1
        factors = (
            splitmix64(np.arange(self.n_samples, dtype=np.uint64)).astype(np.uint32) | 1
        )
        starts = lengths_to_offsets([len(own) for own in sets])[:-1]
        return np.array(
            [np.minimum.reduceat(keys * factor, starts) for factor in factors]
        )

    def summarize(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Per set, a row with the words of its odd sketch and a row with the keys of its bands."""
        numbers = np.arange(self.n_samples, dtype=np.uint64)[:, None]
        hashes = splitmix64(numbers << 32 | self.samples(sets))
        bits = (hashes % self.n_bits).astype(np.intp) + self.n_bits * np.arange(
            len(sets)
        )
        is_odd = np.bincount(bits.ravel(), minlength=self.n_bits * len(sets)) & 1
        sketches = np.packbits(is_odd).view(np.int64).reshape(len(sets), -1)
        banded = hashes[: self.n_bands * self.band_rows].reshape(
            self.n_bands, self.band_rows, -1
        )
        return sketches, banded.sum(axis=1).view(np.int64).T

    def estimate(self, odd_bits: np.ndarray) -> np.ndarray:
        """The Jaccard similarity that population counts suggest; 0 once half the bits are odd."""
        unflipped = np.maximum(1 - 2 * odd_bits / self.n_bits, np.finfo(float).tiny)
        return np.maximum(
            1 + self.n_bits / (4 * self.n_samples) * np.log(unflipped), 0.0
        )

    def passes(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Which other sketches are close enough to one for their sets to be worth comparing."""
        return hamming_distances(sketch, others) <= self.most_odd_bits

    def columns_pass(self, left: str, right: str) -> Column:
        """Like `passes`, for two columns of sketches."""
        words = range(self.n_bits // WORD_BITS)
        counts = " + ".join(f"bit_count({left}[{at}] ^ {right}[{at}])" for at in words)
        return F.expr(counts) <= self.most_odd_bits


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The population count of the XOR of one sketch with each of some others."""
    return np.bitwise_count((others ^ sketch).view(np.uint64)).sum(axis=-1)


def hamming_distance_pmf(similarity: float, n_samples: int, n_bits: int) -> np.ndarray:
    """The chance of each population count. A sample that differs flips two random bits."""
    share_odd = np.arange(n_bits + 1) / n_bits

    def flipped(chances: np.ndarray) -> np.ndarray:
        return np.roll(chances * share_odd, -1) + np.roll(chances * (1 - share_odd), 1)

    chances = np.eye(1, n_bits + 1)[0]
    for _ in range(n_samples):
        chances = similarity * chances + (1 - similarity) * flipped(flipped(chances))
    return chances
