"""Line-level deduplication to remove boilerplate shared by many documents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.llm.corpus import WHITESPACE, select_texts
from ratingloom.llm.spread import salted_join, tidy
from ratingloom.operators.sizing import materialize

LINE_HASH_BYTES = 16


def drop_common_lines(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Drop every line whose key occurs in at least `min_documents` documents.

    A line's key is the trimmed line with A-Z lowercased; lines whose key is shorter than
    `min_chars` code points are never dropped. Returns, for each row, `doc_id`, `text` with the
    remaining lines in their original order, `n_lines` before dropping, and `n_dropped`.

    A null or empty text is one empty line, and a text that loses all lines becomes empty. Rows
    with the same id count as one document, and each is returned. Rows with a null id are dropped,
    other columns are ignored, and empty input gives empty output. Lines are shuffled as hashes;
    each full text is shuffled once, regardless of length.
    """
    # The version hash distinguishes different texts with the same id.
    rows = select_texts(documents).withColumn("version", F.xxhash64("text"))
    common_positions = _common_positions(rows, min_documents, min_chars)
    joined = rows.join(common_positions, ["doc_id", "version"], "left").select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("positions", F.array().cast("array<int>")).alias("positions"),
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "positions"
    )
    return joined.select(
        "doc_id",
        F.array_join(
            F.transform(retained_positions, lambda pos: F.col("lines")[pos]), "\n"
        ).alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("positions").cast("bigint").alias("n_dropped"),
    )


def line_key(line: Column) -> Column:
    """Normalize a line by trimming whitespace and lowercasing ASCII letters only."""
    trimmed = F.btrim(line, F.lit(WHITESPACE))
    # On ASCII input, `lower` is equivalent to `translate` and far cheaper.
    is_ascii = F.octet_length(line) == F.length(line)
    return F.when(is_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    )


@tidy
def _common_positions(rows: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """Return the `positions` of common lines for each text that contains any."""
    exploded = F.posexplode(F.split("text", "\n")).alias("at", "line")
    lines = rows.select("doc_id", "version", exploded)
    line_hash = F.substring(
        F.unhex(F.sha2(line_key(F.col("line")), 256)), 1, LINE_HASH_BYTES
    )
    eligible_lines = lines.filter(
        F.length(F.btrim("line", F.lit(WHITESPACE))) >= min_chars
    )
    hashed = materialize(eligible_lines.withColumn("line", line_hash)).df
    doc_counts = hashed.groupBy("line").agg(
        F.count_distinct("doc_id").alias("n_documents")
    )
    common_lines = doc_counts.filter(F.col("n_documents") >= min_documents).select(
        "line"
    )
    matches = salted_join(hashed, common_lines, ["line"], by="doc_id")
    return matches.groupBy("doc_id", "version").agg(
        F.collect_set("at").alias("positions")
    )
