"""Test that text, markup and URL can each identify a page's language without the other signals."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingloom.llm import markup
from ratingloom.llm.corpus import Corpus
from ratingloom.llm.language import COUNTRY_LANGUAGES, TrigramModel, identify_languages
from ratingloom.llm.queries import page_languages
from ratingloom.session import BROADCAST_BYTES
from ratingloom.sources.tables import literal_table
from tests.helpers import assert_same_rows, settings
from tests.llm.helpers import read_column_by_id, table
from tests.llm.odd_corpus import make_random_text

# Synthetic languages, distinguishable by their alphabets. The URLs below are also fictitious.
LETTERS = {"de": "chßtzü", "en": "thewor", "fr": "éauxèl"}


def evaluate_columns(spark, columns, inputs) -> list[tuple]:
    df = literal_table(spark, [[value] for value in inputs], "value string")
    return [tuple(row) for row in df.select(columns).collect()]


def test_extracts_domain_levels(spark):
    cases = {
        "HTTPS://me@News.Shop.co.uk:8080/a.b?c": (
            "news.shop.co.uk",
            "shop.co.uk",
            "co.uk",
        ),
        "http://a.b.example.de./": ("a.b.example.de", "example.de", "de"),
        "//taco.fr#x": ("taco.fr", "taco.fr", "fr"),
        "http://localhost": ("localhost",) * 3,
        "no address": ("",) * 3,
    }
    assert evaluate_columns(
        spark, markup.extract_domain_levels(F.col("value")), cases
    ) == list(cases.values())


def test_extracts_declared_language(spark):
    cases = {
        "<HTML dir=ltr LANG='De-AT'>": "de",
        '<html xml:lang="fr"><meta property="og:locale" content="en_US">': "fr",
        '<html><meta content="es" http-equiv="Content-Language">': "es",
        '<html lang=""><meta property="og:locale" content="en_US">': "en",
        '<html data-lang="de"><p lang="fr">': None,
    }
    actual = evaluate_columns(
        spark, markup.extract_declared_language(F.col("value")), cases
    )
    assert [row[0] for row in actual] == list(cases.values())


def test_extracts_visible_text(spark):
    cases = {
        '<script>x="</p>"</SCRIPT ><nav><a>up</a></nav><!--a>b-->1 < 2&amp;<b>so</b>': "1 < 2 so",
        "kept<style>never closed" + "<script " * 100_000: "kept",
    }
    actual = evaluate_columns(spark, markup.extract_visible_text(F.col("value")), cases)
    assert [" ".join(row[0].split()) for row in actual] == list(cases.values())


def test_combines_text_markup_and_url_signals(spark):
    samples = [
        (i, make_random_text(i, 2000, LETTERS[lang]), lang)
        for i, lang in enumerate(LETTERS)
    ]
    model = TrigramModel.fit(
        table(spark, "documents", [*samples, (8, None, "en"), (9, "x", None)])
    )

    def make_paragraph(lang: str, n_words: int = 30) -> str:
        return f"<p>{make_random_text(50, n_words, LETTERS[lang])}</p>"

    background_pages = [
        *[("http://blog.acme.example/", make_paragraph("fr"))] * 20,
        *[("http://shop.acme.example/", make_paragraph("de"))] * 8,
        *((f"http://site{i}.example/", make_paragraph("en")) for i in range(60)),
    ]
    cases = {
        "text beats markup": (
            "//blog.acme.example",
            f"<html lang=de>{make_paragraph('en')}",
            "en",
        ),
        "markup beats the corpus": (None, "<html lang=fr>42", "fr"),
        "host beats site": ("http://shop.acme.example/x", None, "de"),
        "site beats suffix": ("http://new.acme.example/", "", "fr"),
        "country suffix": ("http://unseen.de/", "<html lang=xx>", "de"),
        "nothing": (None, None, "en"),
        "the end of a long page": (
            "",
            make_paragraph("en", 5000) + make_paragraph("de", 90_000),
            "de",
        ),
    }
    rows = [(None, *page) for page in background_pages]
    rows += [
        (page_id, url, html) for page_id, (url, html, _) in enumerate(cases.values())
    ]
    actual = identify_languages(table(spark, "pages", rows), model).collect()
    assert len(actual) == len(rows) and all(
        1 / 3 <= row.confidence <= 1 for row in actual
    )
    predictions = {
        list(cases)[row.page_id]: row.lang for row in actual if row.page_id is not None
    }
    assert predictions == {name: lang for name, (_, _, lang) in cases.items()}


def test_ties_are_broken_alphabetically(spark):
    model = TrigramModel.fit(
        table(spark, "documents", [(1, "same", "nl"), (2, "same", "af")])
    )
    (row,) = identify_languages(
        table(spark, "pages", [(1, None, "same")]), model
    ).collect()
    assert (row.lang, row.confidence) == ("af", pytest.approx(0.5))


def test_accuracy_on_held_out_corpus(spark, small_dir, large_dir):
    model = TrigramModel.fit(Corpus(spark, small_dir).read("documents"))
    pages = Corpus(spark, large_dir).read("pages")
    ground_truth = pages.select(
        "page_id", markup.extract_declared_language(F.col("html")).alias("truth")
    )
    unlabelled_pages = pages.withColumn(
        "html", F.regexp_replace("html", "<html[^>]*>", "")
    )
    predictions = (
        identify_languages(unlabelled_pages, model)
        .join(ground_truth, "page_id")
        .toPandas()
    )
    assert (predictions.lang == predictions.truth).mean() > 0.97


def test_rejects_model_exceeding_broadcast_limit(spark):
    documents = table(
        spark, "documents", [(i, "abc", lang) for i, lang in enumerate(LETTERS)]
    )
    with settings(spark, {BROADCAST_BYTES: 2**19}), pytest.raises(
        ValueError, match="3 languages"
    ):
        TrigramModel.fit(documents)


def reference_trigrams(text: str | None) -> list[int]:
    letters = [
        x * (97 <= x <= 122 or x > 127) for x in f" {text or ''} ".lower().encode()
    ]
    trigrams = zip(letters, letters[1:], letters[2:])
    return [
        (a << 16 | b << 8 | c) * 0x9E3779B1 % 2**32 >> 16 for a, b, c in trigrams if b
    ]


def normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def reference_posteriors(data_dir: str, pages: list) -> tuple[list[str], np.ndarray]:
    """Compute the full model's posteriors with dense arrays, given parsed page markup and URLs."""
    texts, labels = (
        read_column_by_id(data_dir, "documents", name) for name in ("text", "lang")
    )
    languages = sorted(set(labels.values()) - {None})
    counts = np.zeros((len(languages), 2**16))
    n = len(languages)
    for doc_id in filter(labels.get, labels):
        np.add.at(
            counts[languages.index(labels[doc_id])],
            reference_trigrams(texts[doc_id]),
            1,
        )
    weights = np.log(normalize_weights(counts + 0.1)) * counts.any(axis=0)
    log_likelihoods = np.array(
        [0.2 * weights[:, reference_trigrams(page.text)].sum(axis=1) for page in pages]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    votes = normalize_weights(likelihoods) * log_likelihoods.any(axis=1, keepdims=True)

    def sum_votes(field: str, value: str) -> np.ndarray:
        return votes[[page[field] == value for page in pages]].sum(axis=0)

    corpus_prior = normalize_weights(votes.sum(axis=0) + 5 / n)
    confusion = (
        np.array([sum_votes("declared", lang) for lang in languages])
        + 4 * np.eye(n)
        + 1 / n
    )
    for page, vote, likelihood in zip(pages, votes, likelihoods):
        prior = corpus_prior
        if page.host:
            country_lang = COUNTRY_LANGUAGES.get(page.suffix.split(".")[-1])
            prior = normalize_weights(
                0.7 * np.array([lang == country_lang for lang in languages])
                + 0.3 * corpus_prior
            )
            level_votes = [
                sum_votes(field, page[field]) for field in ("suffix", "site", "host")
            ]
            for parent_votes, child_votes in zip(level_votes, [*level_votes[1:], vote]):
                prior = normalize_weights(
                    (parent_votes - child_votes).clip(0) + 5 * prior
                )
        likelihood *= prior
        if page.declared in languages:
            likelihood *= confusion[languages.index(page.declared)] / confusion.sum(
                axis=0
            )
    return languages, normalize_weights(likelihoods)


@pytest.mark.parametrize("case", ["given pages", "pages with little text", "odd pages"])
def test_posteriors_match_dense_reference(spark, small_dir, odd_corpus_dir, case):
    data_dir = odd_corpus_dir if case == "odd pages" else small_dir
    pages = Corpus(spark, data_dir).read("pages")
    if case == "pages with little text":
        # Keep the text short so that the markup and URL measurably affect the posterior.
        stub_expr = "concat(regexp_extract(html, '<html[^>]*>', 0), substr('on de', 1, page_id % 6))"
        pages = pages.withColumn("html", F.expr(stub_expr))
        model = TrigramModel.fit(Corpus(spark, data_dir).read("documents"))
        actual = identify_languages(pages, model)
    else:
        actual = page_languages(spark, data_dir)
    parsed_pages = pages.fillna("").select(
        "page_id",
        *markup.extract_domain_levels(F.col("url")),
        markup.extract_declared_language(F.col("html")).alias("declared"),
        markup.extract_visible_text(F.col("html")).alias("text"),
    )
    languages, posteriors = reference_posteriors(
        data_dir, rows := parsed_pages.collect()
    )
    expected = [
        (r[0], languages[p.argmax()], p.max().item()) for r, p in zip(rows, posteriors)
    ]
    assert_same_rows(actual.select("page_id", "lang", "confidence"), expected, 1e-4)
