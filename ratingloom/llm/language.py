"""Language identification for web pages, combining four signals with Bayes' rule.

    P(language | page) ~ P(text | language) P(declared | language) P(language | URL)

The text likelihood comes from byte trigrams. The other two terms are estimated from the input
pages by summing their text posteriors: the accuracy of the markup's `lang`, and the language
distribution of each domain suffix, site and host. Each of these three levels is smoothed towards
its parent, so a host with few pages backs off to its site, and a new site to its suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.llm.batches import TextBuffer, build_byte_table, rebatch_by_text_bytes
from ratingloom.llm.corpus import MAX_LABELLED, sample_labelled_documents, null_to_empty
from ratingloom.llm.markup import (
    extract_domain_levels,
    extract_declared_language,
    extract_visible_text,
)
from ratingloom.llm.shares import (
    argmax_class,
    l1_normalize,
    softmax,
    sums,
    double_array,
)
from ratingloom.llm.spread import salted_join, tidy
from ratingloom.operators.sizing import materialize
from ratingloom.session import BROADCAST_BYTES, get_broadcast_limit

TRIGRAM_BITS = 16
LANGUAGE_BYTES = 4 << TRIGRAM_BITS
LETTERS_ONLY = build_byte_table(
    lambda byte: byte[0] if byte.isalpha() or not byte.isascii() else 0
)
TRIGRAM_SMOOTHING = 0.1
# Trigrams overlap and repeat, so their log likelihood is scaled down to avoid overconfidence.
TEXT_WEIGHT = 0.2
# Priors for the accuracy of markup and for the main language's share of a country-code TLD.
MARKUP_ACCURACY = 0.8
COUNTRY_SHARE = 0.7
# Main language by country-code TLD.
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}
UNDETERMINED = "und"


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of hashed byte trigrams for each of the sorted `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, max_labelled: int = MAX_LABELLED
    ) -> "TrigramModel":
        """Train on at most `max_labelled` documents with a non-null `lang`.

        Without labelled documents, the model has the single language 'und'. The whole model is
        broadcast (256 KiB per language), so exceeding the session's limit raises ValueError.
        """
        labels = documents.select("doc_id", F.lower("lang").alias("lang")).dropna()
        sample = sample_labelled_documents(documents, labels, max_labelled)
        partial_df = sample.mapInArrow(
            _count_trigrams, "lang string, trigram int, n bigint"
        )
        counts_df = materialize(
            partial_df.groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
        ).df
        languages = sorted(
            row.lang for row in counts_df.select("lang").distinct().collect()
        )
        n_bytes = len(languages) * LANGUAGE_BYTES
        if n_bytes > get_broadcast_limit(documents.sparkSession):
            raise ValueError(
                f"{len(languages)} languages need {BROADCAST_BYTES} to be {n_bytes}"
            )
        counts = np.full((len(languages) or 1, 1 << TRIGRAM_BITS), TRIGRAM_SMOOTHING)
        table = counts_df.toArrow()
        lang_indices = pc.index_in(
            table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[lang_indices, table["trigram"].to_numpy()] += table["n"].to_numpy()
        probs = counts / counts.sum(axis=1, keepdims=True)
        # Trigrams never seen in training must not favour any language.
        is_seen = counts.max(axis=0) > TRIGRAM_SMOOTHING
        return cls(
            languages or [UNDETERMINED], (np.log(probs) * is_seen).astype(np.float32)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `text` with `text_fit`, its weighted log likelihood under each language."""
        broadcast = df.sparkSession.sparkContext.broadcast(self.log_probabilities)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches):
                row_indices, trigrams = _hash_trigrams(batch["text"])
                scores = [
                    np.bincount(row_indices, log_probs[trigrams], len(batch))
                    for log_probs in broadcast.value
                ]
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(scores)
                score_lists = pa.ListArray.from_arrays(
                    offsets, TEXT_WEIGHT * np.array(scores).T.ravel()
                )
                yield batch.drop_columns("text").append_column("text_fit", score_lists)

        return df.mapInArrow(
            score_batches, f"{df.drop('text').schema.toDDL()}, text_fit array<double>"
        )


@tidy
def identify_languages(
    pages: DataFrame, model: TrigramModel, strength: float = 5.0
) -> DataFrame:
    """Predict the most likely language for each row of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `host`, `lang` and its posterior `confidence`, plus the prediction from each
    individual signal: `text_lang`, `declared_lang` and `address_lang`. `strength` is the weight of
    each prior, as a pseudo-count of pages.

    Missing signals have no effect: null or letterless html, a null or unparseable url, or a
    declared language unknown to the model. A page with no signal gets the corpus's most common
    language. Long pages are not truncated, ties are broken alphabetically, and every row is
    returned and counted, even with a null or duplicate id. Empty input gives empty output.
    Other columns are ignored.
    """
    languages = model.languages
    html = null_to_empty("html")
    parsed = pages.select(
        "page_id",
        F.xxhash64("page_id", "url").alias("scatter"),
        *extract_domain_levels(null_to_empty("url")),
        extract_declared_language(html).alias("declared_lang"),
        extract_visible_text(html).alias("text"),
    )
    has_text = F.array_min("text_fit") < 0
    with_posteriors = softmax(model.score(parsed), F.col("text_fit"), "vote")
    soft_counts = F.when(has_text, F.col("vote")).otherwise(
        double_array([0.0] * len(languages))
    )
    scored = materialize(with_posteriors.withColumn("vote", soft_counts)).df

    corpus_prior, markup_log_likelihood = _corpus_prior_and_likelihood(
        scored, languages, strength
    )
    hosts = _host_priors(scored, languages, corpus_prior, strength)
    joined = salted_join(scored, hosts, ["host"], by="scatter", how="left")
    url_prior = _smooth_leave_one_out("host_votes", "vote", F.col("belief"), strength)
    joined = joined.withColumn("prior", F.coalesce(url_prior, corpus_prior))
    log_likelihood = F.zip_with(
        "text_fit", markup_log_likelihood, lambda text, markup: text + markup
    )
    log_joint = F.zip_with(
        log_likelihood, "prior", lambda score, prior: score + F.log(prior)
    )
    return softmax(joined, log_joint, "posterior").select(
        "page_id",
        F.nullif("host", F.lit("")).alias("host"),
        argmax_class("posterior", languages).alias("lang"),
        F.array_max("posterior").alias("confidence"),
        F.when(has_text, argmax_class("text_fit", languages)).alias("text_lang"),
        "declared_lang",
        argmax_class("prior", languages).alias("address_lang"),
    )


def _corpus_prior_and_likelihood(
    scored: DataFrame, languages: list[str], strength: float
) -> tuple[Column, Column]:
    """Return the corpus language prior and the log likelihood of a page's declared language."""
    n = len(languages)
    # Row 0 is for pages that declare none of the model's languages.
    language_array = F.array(*map(F.lit, languages))
    declared_index = F.coalesce(
        F.array_position(language_array, F.col("declared_lang")), F.lit(0)
    ).cast("int")
    soft_counts = np.zeros((n + 1, n))
    for row, counts in scored.groupBy(declared_index).agg(sums("vote", n)).collect():
        soft_counts[row] = counts
    corpus_counts = soft_counts.sum(axis=0) + strength / n
    confusion_prior = MARKUP_ACCURACY * np.eye(n) + (1 - MARKUP_ACCURACY) / n
    confusion = soft_counts[1:] + strength * confusion_prior
    log_likelihoods = np.vstack(
        [np.zeros(n), np.log(confusion / confusion.sum(axis=0))]
    )
    return (
        F.lit(corpus_counts / corpus_counts.sum()),
        F.array(*map(F.lit, log_likelihoods))[declared_index],
    )


def _host_priors(
    scored: DataFrame, languages: list[str], corpus_prior: Column, strength: float
) -> DataFrame:
    """Return soft counts (`host_votes`) and the suffix and site prior (`belief`) per `host`."""
    n = len(languages)
    by_host = scored.filter("host <> ''").groupBy("suffix", "site", "host")
    hosts = materialize(by_host.agg(sums("vote", n).alias("host_votes"))).df
    sites = hosts.groupBy("suffix", "site").agg(
        sums("host_votes", n).alias("site_votes")
    )
    suffixes = hosts.groupBy("suffix").agg(sums("host_votes", n).alias("suffix_votes"))

    tld = F.substring_index("suffix", ".", -1)
    tld_matches = [
        tld.isin(
            [
                code
                for code, main_lang in COUNTRY_LANGUAGES.items()
                if main_lang == language
            ]
        )
        for language in languages
    ]
    tld_weights = double_array(
        [F.when(is_match, COUNTRY_SHARE).otherwise(0.0) for is_match in tld_matches]
    )
    suffix_prior = l1_normalize(
        F.zip_with(tld_weights, corpus_prior, lambda w, p: w + (1 - COUNTRY_SHARE) * p)
    )
    sites = salted_join(
        sites, suffixes.withColumn("belief", suffix_prior), ["suffix"], by="site"
    )
    site_prior = _smooth_leave_one_out(
        "suffix_votes", "site_votes", F.col("belief"), strength
    ).alias("belief")
    hosts = salted_join(
        hosts, sites.select("site", "site_votes", site_prior), ["site"], by="host"
    )
    host_prior = _smooth_leave_one_out(
        "site_votes", "host_votes", F.col("belief"), strength
    ).alias("belief")
    return hosts.select("host", "host_votes", host_prior)


def _smooth_leave_one_out(
    group_counts: str, member_counts: str, prior: Column, strength: float
) -> Column:
    """Update a prior with a group's counts, excluding the member's own to avoid double counting."""
    other_counts = F.zip_with(
        group_counts,
        member_counts,
        lambda total, own: F.greatest(total - own, F.lit(0.0)),
    )
    return l1_normalize(F.zip_with(other_counts, prior, lambda n, p: n + strength * p))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each letter byte and the hash of the trigram centred on it."""
    buffer = TextBuffer(pc.utf8_lower(texts))
    letters = buffer.classes(LETTERS_ONLY).astype(np.uint32)
    positions = np.flatnonzero(letters)
    codes = (
        letters[positions - 1] << 16 | letters[positions] << 8 | letters[positions + 1]
    )
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, buffer.offsets))
    )
    return row_indices, (codes * np.uint32(0x9E3779B1) >> (32 - TRIGRAM_BITS)).astype(
        np.intp
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        row_indices, trigrams = _hash_trigrams(batch["text"])
        languages = batch["lang"].dictionary_encode()
        lang_indices = languages.indices.to_numpy().astype(np.int64)[row_indices]
        keys, counts = np.unique(
            lang_indices << TRIGRAM_BITS | trigrams, return_counts=True
        )
        lang_indices, trigrams = np.divmod(keys, 1 << TRIGRAM_BITS)
        columns = [
            languages.dictionary.take(lang_indices),
            trigrams.astype(np.int32),
            counts,
        ]
        yield pa.record_batch(columns, ["lang", "trigram", "n"])
