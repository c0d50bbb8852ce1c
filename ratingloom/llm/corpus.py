"""Corpus table schemas and shared helpers for reading, sampling and filtering documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Characters used to split words and trim lines.
WHITESPACE = " \t\n\v\f\r"
# Default maximum number of labelled rows used to fit a classifier.
MAX_LABELLED = 20_000


@dataclass(frozen=True)
class Corpus:
    """A folder in which each table is a Parquet file or folder called `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a raw table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping null IDs and replacing null text with empty strings."""
    valid_df = documents.filter(F.col("doc_id").isNotNull())
    return valid_df.select(F.col("doc_id").cast("bigint"), null_to_empty("text"))


def uniform(salt: str, seed: int, key: str = "doc_id") -> Column:
    """Hash the key and seed to a deterministic value in [0, 1), independently for each salt."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), key), 11) / 2.0**53


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Deterministically sample up to `max_rows` distinct rows of `labels` and join their `text`.

    Labels with no matching document are dropped. Duplicate document IDs use the maximum text.
    """
    sample_key = uniform("labelled sample", 0)
    # Pre-filter to a small multiple of `max_rows` to keep the final sort and limit cheap.
    candidates_df = labels.filter(
        sample_key < (2 * max_rows + 100) / max(labels.count(), 1)
    )
    sample_df = (
        candidates_df.distinct().orderBy(sample_key, *labels.columns).limit(max_rows)
    )
    joined_df = select_texts(documents).join(F.broadcast(sample_df), "doc_id")
    return joined_df.groupBy(*labels.columns).agg(F.max("text").alias("text"))


def nest_rows(documents: DataFrame) -> DataFrame:
    """Select each non-null `doc_id`, nesting all columns in `row` to avoid name collisions."""
    return documents.select("doc_id", F.struct("*").alias("row")).filter(
        "doc_id IS NOT NULL"
    )


def only(documents: DataFrame, keep_ids: DataFrame) -> DataFrame:
    """Filter documents to `keep_ids` and deduplicate by `doc_id`, preserving all columns.

    The lookup holds only excluded or duplicate IDs. If it fits within the broadcast limit, no
    other documents' text is shuffled.
    """
    nested_df = nest_rows(documents)
    ids_df = nested_df.selectExpr("doc_id", "1 AS n", "false AS stays")
    ids_df = ids_df.union(keep_ids.selectExpr("doc_id", "0", "true"))
    counts_df = ids_df.groupBy("doc_id").agg(
        F.sum("n").alias("n"), F.bool_or("stays").alias("stays")
    )
    flagged_ids = materialize(
        counts_df.filter("n > 1 OR NOT stays"), n_repeated=F.count_if("stays")
    )
    result_df = lookup(nested_df, flagged_ids.select("doc_id"), "doc_id", "left_anti")
    if flagged_ids.totals["n_repeated"]:
        duplicates = (
            lookup(nested_df, flagged_ids, "doc_id", "inner")
            .filter("stays")
            .groupBy("doc_id")
        )
        result_df = result_df.union(
            duplicates.agg(F.max_by("row", F.xxhash64("row.text")))
        )
    return result_df.select("row.*")
