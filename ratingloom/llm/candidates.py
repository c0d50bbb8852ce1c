"""Candidate generation by prefix filtering, guaranteeing that similar shingle sets share a hub.

A signature is a two-shingle subset of a small set's prefix, or one indexed shingle of a large set.
Its hub is the set with the highest `typicality`. Assigning a set to a hub shuffles all of its
shingles, so sharing a short posting list is not enough to assign a large set. Instead, short lists
are scanned using compact per-set metadata, hits are counted per pair, and only pairs that pass the
length, positional and parity filters are assigned. This makes the cost of spurious matches
independent of document length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.llm.shingles import PARITY_WORDS, Threshold
from ratingloom.llm.spread import salted_join

# Sets whose `flavour` fingerprints are within this Hamming distance are likely near duplicates.
HUB_RESEMBLANCE_BITS = 9


def assign_candidates_to_hubs(
    sets: DataFrame, threshold: Threshold, max_small_size: int
) -> DataFrame:
    """Return (`hub`, `doc_id`) pairs. Any two similar sets are hub and member, or share a hub."""
    signatures = _signatures(sets, threshold, max_small_size)
    aggregates = [
        F.max(F.struct("own.typicality", "own.doc_id", "own.flavour")).alias("hub"),
        F.min("own.size").alias("least_size"),
    ]
    by_signature = signatures.filter("is_short").groupBy("signature")
    posting_lists = by_signature.agg(
        *aggregates, F.collect_list("own").alias("postings")
    )
    short_postings = posting_lists.filter("size(postings) > 1").selectExpr(
        "*", "posexplode(postings) AS (at, own)"
    )

    long_postings = signatures.filter("NOT is_short")
    bounds = F.struct("own.doc_id", "own.size", "own.band", "own.most_overlap").alias(
        "own"
    )
    long_with_hubs = salted_join(
        long_postings.select("signature", "own.doc_id", bounds),
        long_postings.groupBy("signature").agg(*aggregates),
        ["signature"],
        by="doc_id",
    )
    direct_assignments = [
        short_postings.filter(_skips_partner_check("own", threshold)),
        long_with_hubs.filter(_passes_positional_filter("own", threshold)),
    ]
    members = _scan_posting_lists(short_postings, threshold)
    for df in direct_assignments:
        members = members.union(df.select("hub.doc_id", "own.doc_id"))
    return members.filter("hub <> doc_id").distinct()


def _size_band(size: Column) -> Column:
    """Return the size band, defined as the number of base-4 digits in `size`.

    Sets are only matched within a band, which keeps hubs close in size to their members.
    """
    return F.length(F.conv(size.cast("string"), 10, 4))


def _signatures(
    sets: DataFrame, threshold: Threshold, max_small_size: int
) -> DataFrame:
    """Return one row per set and signature.

    Similar sets share a signature in the smaller set's size band.
    """
    size, position = F.col("size"), F.col("at")
    min_match_size = F.ceil(size * threshold.above / threshold.below)
    bands = F.explode(F.sequence(_size_band(min_match_size), _size_band(size)))
    banded = sets.withColumn("band", bands)
    shingles = F.posexplode("prefix").alias("at", "shingle")

    small_sets = banded.filter(size <= max_small_size).select("*", shingles)
    subsets = small_sets.withColumn(
        "second", F.explode(F.slice("prefix", position + 2, F.size("prefix")))
    )
    # Small sets that could match a large set must be indexed as well.
    large_sets = banded.filter(
        size * threshold.below >= (max_small_size + 1) * threshold.above
    )
    indexed = large_sets.select("*", shingles).filter(position < F.col("n_listed"))

    def build_postings(df: DataFrame, *shingle_cols: str) -> DataFrame:
        posting = F.struct(
            *("doc_id", "size", "typicality", "band", "flavour", "parity"),
            (F.col("n_shared") - position).alias("most_overlap"),
            F.expr("n_shared - least(n_short, n_listed) AS n_unscanned"),
            F.lit(len(shingle_cols) == 1).alias("is_listed"),
        )
        signature = F.xxhash64("band", *shingle_cols).alias("signature")
        return df.select(
            signature, F.expr("at < n_short AS is_short"), posting.alias("own")
        )

    return build_postings(subsets, "shingle", "second").union(
        build_postings(indexed, "shingle")
    )


def _passes_positional_filter(posting_col: str, threshold: Threshold) -> Column:
    """Check whether a set could have a match for which this is the rarest shared signature.

    In that case only later shingles can add to the overlap, and the band is the smaller set's.
    """
    posting = F.col(posting_col)
    min_size = F.col("least_size")
    in_band = min_size < F.pow(4, posting["band"])
    return in_band & threshold.is_met(
        posting["most_overlap"], posting["size"], min_size
    )


def _skips_partner_check(posting_col: str, threshold: Threshold) -> Column:
    """Check whether a set on a short posting list is assigned to the hub without pairwise checks.

    This applies to small sets, which are cheap to shuffle, and to sets that resemble the hub,
    which avoids counting hits for every pair in a group of near duplicates.
    """
    resembles_hub = F.expr(
        f"bit_count({posting_col}.flavour ^ hub.flavour) <= {HUB_RESEMBLANCE_BITS}"
    )
    return _passes_positional_filter(posting_col, threshold) & (
        resembles_hub | ~F.col(posting_col)["is_listed"]
    )


def _scan_posting_lists(short_postings: DataFrame, threshold: Threshold) -> DataFrame:
    """Assign each pair that could meet the threshold to the `hub` of its rarest posting list."""
    left, right = F.col("own"), F.col("other")
    later_postings = F.explode(F.slice("postings", F.col("at") + 2, F.size("postings")))
    # Each shingle in the symmetric difference flips one bit in the XOR of the parity bitmaps.
    bit_diffs = (
        f"bit_count(own.parity[{i}] ^ other.parity[{i}])" for i in range(PARITY_WORDS)
    )
    min_size = F.least(left["size"], right["size"])
    parity_bound = F.least(
        min_size, F.expr(f"(own.size + other.size - {' - '.join(bit_diffs)}) DIV 2")
    )
    hits = (
        short_postings.filter(left["is_listed"])
        .withColumn("other", later_postings)
        .filter(threshold.is_met(parity_bound, left["size"], right["size"]))
        .filter(min_size < F.pow(4, left["band"]))
        # Pairs already assigned directly to this hub do not need a complete hit count.
        .filter(
            ~(
                _skips_partner_check("own", threshold)
                & _skips_partner_check("other", threshold)
            )
        )
    )
    ids = left["doc_id"], right["doc_id"]
    positional_bound = F.least(left["most_overlap"], right["most_overlap"])
    pairs = hits.groupBy(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).agg(
        F.count("*").alias("n_hits"),
        F.max(left["size"] + right["size"]).alias("sizes"),
        # Any other shared shingles come after the last hit and past one set's scanned prefix.
        F.min(positional_bound - 1).alias("n_behind"),
        F.max(F.greatest(left["n_unscanned"], right["n_unscanned"])).alias(
            "n_unscanned"
        ),
        F.max_by("hub.doc_id", positional_bound).alias("hub"),
    )
    max_overlap = F.expr("n_hits + least(n_behind, n_unscanned)")
    candidates = pairs.filter(threshold.is_met(max_overlap, F.col("sizes"), 0))
    return candidates.selectExpr("hub", "explode(array(a, b)) AS doc_id")
