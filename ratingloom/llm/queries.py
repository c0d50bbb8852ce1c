"""Queries that run each operator on a full table in a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.llm.chat import format_turns, parse_and_digest
from ratingloom.llm.compression import compress_vectors
from ratingloom.llm.corpus import Corpus
from ratingloom.llm.embeddings import INT64_INFO, quantize_embeddings
from ratingloom.llm.exact_dedup import find_copies
from ratingloom.llm.jaccard import similar_groups
from ratingloom.llm.language import TrigramModel, identify_languages
from ratingloom.llm.line_dedup import drop_common_lines
from ratingloom.llm.minhash import near_duplicates
from ratingloom.llm.mixing import DomainClassifier, fit_mixture
from ratingloom.llm.negatives import mine_hard_negatives
from ratingloom.llm.packing import pack_documents
from ratingloom.llm.pii import PII_KINDS, detect_pii, fit_tagger
from ratingloom.llm.pii_examples import generate_examples
from ratingloom.llm.shares import argmax_class
from ratingloom.llm.tokenizing import Vocabulary
from ratingloom.llm.topk import top_k
from ratingloom.llm.toxicity import ClassifierChain, fit_chain
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import materialize

# Target fraction of tokens per domain in the data mixture. Here, domains are languages.
TARGET_SHARES = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.5
N_ABUSE_KINDS = 3
# Embedding quantization steps per unit, for search and for compression.
SEARCH_QUANTIZATION_STEPS = 256
COMPRESSION_QUANTIZATION_STEPS = 1024


def train_toxicity_chain(corpus: Corpus) -> ClassifierChain:
    """Train a classifier chain on the corpus labels: each abuse category in order, then `toxic`."""
    documents = corpus.read("documents")
    labels = corpus.read("labels")
    return fit_chain(documents, labels, ["toxic"], n_kinds=N_ABUSE_KINDS)


def train_domain_classifier(corpus: Corpus) -> DomainClassifier:
    """Train a domain classifier on the corpus's labelled documents, using language as the domain."""
    documents = corpus.read("documents")
    domains = documents.select("doc_id", F.col("lang").alias("domain"))
    return DomainClassifier.fit(
        documents, domains.join(corpus.read("labels"), "doc_id", "semi")
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to reach the target domain shares."""
    corpus = Corpus(spark, data_dir)
    classifier = train_domain_classifier(corpus)
    mixture = fit_mixture(corpus.read("documents"), classifier, TARGET_SHARES)
    return mixture.draw().select(
        "doc_id",
        "n_tokens",
        argmax_class("posterior", classifier.domains).alias("domain"),
        F.array_max("posterior").alias("confidence"),
        "rate",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, and list each piece with a checksum."""
    documents = Corpus(spark, data_dir).read("documents")
    return pack_documents(documents, Vocabulary.load(TOKENIZER_FILE)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return similar_groups(
        Corpus(spark, data_dir).read("documents"), width=3, similarity=0.9
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup and URL."""
    corpus = Corpus(spark, data_dir)
    return identify_languages(
        corpus.read("pages"), TrigramModel.fit(corpus.read("documents"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product."""
    vectors = quantize_embeddings(
        Corpus(spark, data_dir).read("embeddings"), SEARCH_QUANTIZATION_STEPS
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict per-category probabilities for each document and flag those likely to be toxic."""
    corpus = Corpus(spark, data_dir)
    scores = train_toxicity_chain(corpus).score(corpus.read("documents"))
    is_toxic = (F.col("p_toxic") > TOXICITY_THRESHOLD).alias("toxic")
    return scores.select("doc_id", "p_toxic", is_toxic, *scores.columns[1:-1])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's regex PII matches by kind, and list all detected spans."""

    def serialize_spans(spans_col: str) -> Column:
        span_strings = F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_pattern_spans(kind: str) -> Column:
        matches = F.filter("pattern_spans", lambda span: span["kind"] == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    documents = Corpus(spark, data_dir).read("documents")
    return detect_pii(documents, fit_tagger(generate_examples(spark))).select(
        "doc_id",
        *map(count_pattern_spans, PII_KINDS),
        F.sha2(serialize_spans("pattern_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        F.size("spans").cast("bigint").alias("n_spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents, and hash each document's remaining text."""
    cleaned_df = drop_common_lines(
        Corpus(spark, data_dir).read("documents"), min_documents=10
    )
    return cleaned_df.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate texts, keeping the document with the largest id in each group."""
    return find_copies(Corpus(spark, data_dir).read("documents"), keep="last")


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `digest_conversations` to the corpus's conversations."""
    return digest_conversations(Corpus(spark, data_dir).read("conversations"))


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash the parsed turns and loss mask."""
    return parse_and_digest(format_turns(conversations))


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (three-word shingle similarity >= 0.85), keeping the smallest id."""
    return near_duplicates(
        Corpus(spark, data_dir).read("documents"), width=3, similarity=0.85
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each embedding to four bytes; report quantization error per vector and per label."""
    vectors = quantize_embeddings(
        Corpus(spark, data_dir).read("embeddings"), COMPRESSION_QUANTIZATION_STEPS
    )
    codebooks, codes = compress_vectors(vectors, n_parts=4, n_rounds=4, carry=["label"])
    keyed_df = codes.withColumn("key", F.expr("coalesce(string(label), '')"))
    label_error = F.expr(
        f"bigint(least(sum(error::decimal(20, 0)), {INT64_INFO.max})) AS label_error"
    )
    return lookup(
        keyed_df, materialize(keyed_df.groupBy("key").agg(label_error)), "key"
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `build_training_triples` to the corpus's embeddings."""
    return build_training_triples(Corpus(spark, data_dir).read("embeddings"))


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives for every 50th embedding, and three hard negatives per positive."""
    vectors = quantize_embeddings(embeddings, SEARCH_QUANTIZATION_STEPS)
    anchors = vectors.filter(F.col("vec_id") % 50 == 0)
    return mine_hard_negatives(
        anchors, vectors, n_positives=5, n_negatives=3, band=(0.5, 0.95)
    )
