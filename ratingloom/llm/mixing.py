"""Resample a corpus to target domain proportions, using only built-in Spark functions.

Sources, and even single documents, can span several domains. A classifier therefore assigns each
document a posterior over the domains, and its tokens count towards each domain in that proportion.
Each document then gets a sampling rate such that the expected tokens per domain meet the targets.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.llm.corpus import (
    MAX_LABELLED,
    sample_labelled_documents,
    select_texts,
    uniform,
    nest_rows,
)
from ratingloom.llm.shares import softmax, sums, double_array
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import Sized, materialize

WORD_BUCKETS = 1 << 16
SMOOTHING = 0.1
# The default budget is this fraction of what the scarcest domain could support, because some of
# that domain's tokens are in documents that mostly belong to other domains.
HEADROOM = 0.95
STEPS_PER_TABLE = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words. `weights` holds the log likelihoods of each `bucket`."""

    domains: list[str]
    log_priors: list[float]
    weights: Sized

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
    ) -> "DomainClassifier":
        """Train on at most `max_labelled` non-null `labels` (`doc_id`, `domain`)."""
        valid_labels = labels.select("doc_id", F.col("domain").cast("string")).dropna()
        words = _explode_words(
            sample_labelled_documents(documents, valid_labels, max_labelled)
        )
        doc_count = F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("n_documents")
        aggregated = words.groupBy("domain", "bucket").agg(
            F.count("bucket").alias("n"), doc_count
        )
        counts = materialize(aggregated).df
        totals = sorted(
            counts.groupBy("domain").agg(F.sum("n_documents"), F.sum("n")).collect()
        )
        log_likelihoods = [
            F.log(
                F.sum(F.when(F.col("domain") == domain, F.col("n")).otherwise(0))
                + SMOOTHING
            )
            - math.log(n_words + SMOOTHING * WORD_BUCKETS)
            for domain, _, n_words in totals
        ]
        weights = double_array(log_likelihoods).alias("weights")
        return cls(
            [domain for domain, _, _ in totals],
            [math.log(n_documents) for _, n_documents, _ in totals],
            materialize(counts.dropna().groupBy("bucket").agg(weights)),
        )

    def posteriors(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens` (the word count) and the `posterior` over `domains`.

        Words are far from independent, so the log likelihood is divided by sqrt(`n_tokens`).
        """
        with_weights = lookup(
            _explode_words(select_texts(documents)), self.weights, "bucket"
        )
        totals = with_weights.groupBy("doc_id").agg(
            F.count("bucket").alias("n_tokens"),
            sums("weights", len(self.domains)).alias("fit"),
        )
        damping = F.sqrt(F.greatest("n_tokens", F.lit(1)))
        scores = F.zip_with(
            "fit",
            double_array(self.log_priors),
            lambda log_lik, log_prior: log_prior + log_lik / damping,
        )
        return softmax(totals, scores, "posterior").drop("fit")


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling `rates`, with the target and expected token counts per domain.

    `rates` has `doc_id`, `n_tokens`, `posterior` and `rate`. Gradient descent took `n_steps` to
    converge; infeasible targets leave a residual even after convergence.
    """

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    n_steps: int

    def draw(self, seed: int = 0) -> DataFrame:
        """Add `copies`: the rate, stochastically rounded to preserve its expected value."""
        return self.rates.withColumn(
            "copies", F.floor(F.col("rate") + uniform("mixing", seed))
        )

    def sample(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row of `documents`, with all its columns, once per sampled copy."""
        nested = nest_rows(documents)
        draws = (
            nested.select("doc_id").distinct().join(self.draw(seed), "doc_id", "left")
        )
        copies = draws.selectExpr("doc_id", "coalesce(copies, 0) AS copies")
        # Look up only the documents not sampled exactly once, so texts rarely need a shuffle.
        with_copies = lookup(
            nested, materialize(copies.filter("copies <> 1")), "doc_id"
        )
        repeats = F.array_repeat(F.lit(0), F.expr("int(coalesce(copies, 1))"))
        return with_copies.select("row", F.explode(repeats)).select("row.*")


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    shares: Mapping[str, float] | None = None,
    budget: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-4,
) -> Mixture:
    """Fit rates in [0, `max_rate`] whose expected tokens per domain are `budget` times `shares`.

    Projected gradient descent minimizes the squared residuals, each divided by its domain's token
    count. Each step is one aggregation over all documents, and only per-domain totals reach the
    driver. Iteration stops when no total changes by more than `tolerance` times the budget.

    Shares are normalized to sum to 1 over the classifier's domains, and are uniform by default.
    The default budget is close to the maximum that `max_rate` allows. Raises ValueError if the
    shares of all known domains are zero. Without known domains or without tokens, there is
    nothing to balance and every rate is 1, or `max_rate` if that is lower.

    A null or wordless text has no tokens, the prior as its posterior, and the corresponding rate.
    Long texts are not truncated. Rows with the same id are one document with one rate, and equal
    posteriors get equal rates. Rows with a null id are dropped; empty input gives empty output.
    Other columns are ignored.
    """
    if min(max_rate, budget or 0, *(shares or {}).values()) < 0 or tolerance <= 0:
        raise ValueError(
            "shares, budget and max_rate cannot be negative, nor the tolerance zero"
        )
    domains = classifier.domains
    target_shares = [shares.get(domain, 0.0) if shares else 1.0 for domain in domains]
    if domains and not any(target_shares):
        raise ValueError(
            f"the shares {dict(shares)} name none of the domains {domains}"
        )
    domain_tokens = sums("posterior", len(domains), F.col("n_tokens") * F.col("rate"))
    rates = materialize(
        classifier.posteriors(documents).withColumn("rate", F.lit(1.0))
    ).df
    available = rates.agg(domain_tokens, F.count("*")).first()[0]
    initial_rate = min(1.0, max_rate)
    rates, expected = rates.withColumn("rate", F.lit(initial_rate)), [
        initial_rate * n for n in available
    ]
    targets = _target_tokens(target_shares, available, budget, max_rate) or expected

    converged, step = targets == expected, 0
    while not converged:
        step += 1
        # Scaled by document and domain token counts, the gradient has a Lipschitz constant of 1.
        residuals = [
            (e - t) / n if n else 0.0 for e, t, n in zip(expected, targets, available)
        ]
        gradient = sum(
            F.col("posterior")[k] * residual for k, residual in enumerate(residuals)
        )
        projected = F.least(
            F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(float(max_rate))
        )
        rates = rates.withColumn("rate", projected)
        if step % STEPS_PER_TABLE == 0:
            rates = materialize(rates).df
        previous, expected = expected, rates.agg(domain_tokens).first()[0]
        max_delta = max(abs(curr - prev) for curr, prev in zip(expected, previous))
        converged = max_delta <= tolerance * max(sum(targets), 1.0)
    return Mixture(
        rates, dict(zip(domains, targets)), dict(zip(domains, expected)), step
    )


def _target_tokens(
    shares: Sequence[float],
    available: Sequence[float],
    budget: float | None,
    max_rate: float,
) -> list[float] | None:
    """Return target token counts per domain, or None if no domain has both a share and tokens."""
    shares = [share if n else 0.0 for share, n in zip(shares, available)]
    if not any(shares):
        return None
    shares = [share / sum(shares) for share in shares]
    if budget is None:
        budget = (
            HEADROOM
            * max_rate
            * min(n / share for share, n in zip(shares, available) if share)
        )
    return [budget * share for share in shares]


def _explode_words(df: DataFrame) -> DataFrame:
    """Return a row per word with position `at` and hash `bucket`; both null for a wordless text."""
    words = F.array_remove(F.split(F.lower("text"), r"\s+"), "")
    exploded = df.select("*", F.posexplode_outer(words).alias("at", "word"))
    bucket = F.when(
        F.col("word").isNotNull(), F.pmod(F.hash("word"), F.lit(WORD_BUCKETS))
    )
    return exploded.withColumn("bucket", bucket).drop("text", "word")
