"""Parsers for the raw archive: headerless text with one rating or one movie per line.

Spark's CSV reader interprets quotes and drops extra fields, so lines are read as text and split
here. Malformed lines are flagged with a status instead of failing the job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.ratings import RATING_COLUMNS, is_valid_rating

# Line formats: `user::movie::rating::seconds` (or tab-delimited) and `movie::title::genres`.
SEPARATOR = "::"
INTEGER = " *[0-9]{1,18} *"
DECIMAL = r" *[0-9]+(?:\.[0-9]+)? *"
RATING_FIELD_PATTERNS = [INTEGER, INTEGER, DECIMAL, INTEGER]

ACCEPTED = "ok"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read text as `file_path` and `line_text`. Accepts any standard line ending by default."""
    lines_df = spark.read.schema("line_text string").text(path, lineSep=line_sep)
    return lines_df.select("_metadata.file_path", "line_text")


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse `line_text` into a `status` and four typed columns, which are null unless it is 'ok'.

    The error statuses are 'fields' (not exactly four), 'number' (a field is not a plain number)
    and 'range' (the rating is out of range).
    """
    tab_delimited = F.replace("line_text", F.lit(SEPARATOR), F.lit("\t"))
    fields_df = lines_df.select(
        "*",
        F.split(tab_delimited, "\t").alias("fields"),
        _matches(tab_delimited, "\t".join(RATING_FIELD_PATTERNS)).alias("numeric"),
    )
    is_numeric = F.col("numeric")
    fields = F.col("fields")
    fields_df = fields_df.withColumn(
        "rating", F.when(is_numeric, fields[2].cast("double"))
    )
    status = (
        F.when(F.size(fields) != len(RATING_FIELD_PATTERNS), "fields")
        .when(~is_numeric, "number")
        .when(~is_valid_rating(), "range")
        .otherwise(ACCEPTED)
    )
    # Catalyst would inline the whole parse expression into any filter on a plain `status` column.
    # It does not push down filters on a generator's output, so each line is parsed once.
    validated_df = fields_df.select("*", F.explode(F.array(status)).alias("status"))
    user_id, movie_id, ts = (fields[i].cast("long") for i in (0, 1, 3))
    values = [user_id, movie_id, F.col("rating"), ts]
    typed_columns = [
        F.when(F.col("status") == ACCEPTED, value).alias(name)
        for name, value in zip(RATING_COLUMNS, values, strict=True)
    ]
    return validated_df.select(*lines_df.columns, "status", *typed_columns)


def filter_accepted_ratings(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rating lines as typed rows."""
    return parsed_df.filter(F.col("status") == ACCEPTED).drop("line_text", "status")


def filter_rejected_ratings(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid rating lines with their raw text and error status."""
    return parsed_df.filter(F.col("status") != ACCEPTED).drop(*RATING_COLUMNS)


def parse_movies(lines_df: DataFrame) -> DataFrame:
    """Add `movie_id`, `title` and `genres` columns parsed from `line_text`.

    Extra separators stay in `genres`, missing fields become empty strings, and an id that is not a
    plain integer becomes null.
    """
    fields = F.split("line_text", SEPARATOR, 3)
    return lines_df.select(
        "*",
        F.when(_matches(fields[0], INTEGER), fields[0].try_cast("long")).alias(
            "movie_id"
        ),
        F.coalesce(F.get(fields, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(fields, 2), F.lit("")).alias("genres"),
    )


def filter_rejected_movies(parsed_df: DataFrame) -> DataFrame:
    """Return the catalogue lines without a valid id, with `status` set to 'id'."""
    rejected_df = parsed_df.filter("movie_id IS NULL").drop(
        "movie_id", "title", "genres"
    )
    return rejected_df.withColumn("status", F.lit("id"))


def deduplicate_movies(parsed_df: DataFrame) -> DataFrame:
    """Keep the minimum (title, genres) per movie id, with the source line count in `n_lines`."""
    return (
        parsed_df.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            F.min(F.struct("title", "genres")).alias("first"),
            F.count("*").alias("n_lines"),
        )
        .select("movie_id", "first.*", "n_lines")
    )
