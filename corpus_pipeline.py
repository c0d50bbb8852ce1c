"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents, removes exact and then near duplicates, samples to the target domain
proportions, and packs the result. Each stage takes the previous stage's output and the corpus
directory, whose labelled documents are used to train the two classifiers.

Every stage treats null text as empty, processes long texts without truncation, and returns empty
output for empty input. Only `doc_id` and `text` are read. All other columns pass through unchanged
until packing, regardless of their names or null values.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py CORPUS_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ratingloom.llm.corpus import Corpus, only
from ratingloom.llm.exact_dedup import find_copies
from ratingloom.llm.jaccard import similar_groups
from ratingloom.llm.mixing import fit_mixture
from ratingloom.llm.packing import assemble_sequences, pack_documents
from ratingloom.llm.queries import (
    TARGET_SHARES,
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    train_domain_classifier,
    train_toxicity_chain,
)
from ratingloom.llm.tokenizing import Vocabulary
from ratingloom.operators.sizing import materialize
from ratingloom.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the classifier chain flags as toxic.

    Rows are scored independently, with or without an id. Scores equal to the threshold are kept.
    """
    return train_toxicity_chain(Corpus(spark, sf_dir)).accepted(
        docs, "toxic", TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id in each group.

    Null and empty texts form one group. Duplicate rows are kept once; null ids are dropped.
    """
    return only(docs, find_copies(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest id in each connected component.

    Documents match if their five-word shingles have a Jaccard similarity of at least 0.8. Texts
    without words match nothing and are kept. Duplicate rows are kept once; null ids are dropped.
    """
    components = similar_groups(docs, width=5, similarity=0.8)
    return only(docs, components.filter("doc_id = component_id"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw approximately the largest sample that matches the target domain proportions.

    Samples without replacement. Rows that share an id are sampled together; null ids are dropped.
    """
    return fit_mixture(
        docs, train_domain_classifier(Corpus(spark, sf_dir)), TARGET_SHARES
    ).sample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, assigning each chunk to a sequence of at most 1024 tokens.

    Empty text yields only the end token. Duplicate rows are each packed; null ids are dropped.
    """
    return pack_documents(docs, Vocabulary.load(TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    docs = Corpus(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).df
    return docs


def main() -> None:
    """Run the pipeline and write one row of padded token ids per sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new Parquet folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus_dir)).write.parquet(
        args.out_dir
    )


if __name__ == "__main__":
    main()
