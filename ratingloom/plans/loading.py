"""Ingestion jobs that parse raw text into typed tables, then validate and join them."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.operators import profiling
from ratingloom.operators.lookup import with_catalogue
from ratingloom.session import run_concurrently
from ratingloom.sources import archive
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.replay import LINE_END, write_text_files
from ratingloom.sources.tables import Tables


class ArchiveFiles(NamedTuple):
    """Paths to an archive's text files and their line separator, if known."""

    ratings_path: str
    movies_path: str
    line_end: str | None = None

    @property
    def paths(self) -> list[str]:
        """The ratings and movies paths."""
        return [self.ratings_path, self.movies_path]


class Archive(NamedTuple):
    """A loaded archive: its accepted ratings and its catalogue."""

    ratings: DataFrame
    movies: DataFrame


def read_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the stored rating lines, add a validation status and quarantine invalid lines."""
    tables = Tables(spark, data_dir)
    outputs = JobOutputs(spark, "read_ratings", out_dir, tables.paths("rating_lines"))
    parsed = archive.parse_ratings(tables.read("rating_lines"))
    outputs.stage("quarantine", lambda: archive.filter_rejected_ratings(parsed))
    return parsed.drop("file_name", "line_text")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored catalogue lines into id, title and genres without normalizing the text."""
    return archive.parse_movies(Tables(spark, data_dir).read("movie_lines")).drop(
        "line_text"
    )


def load_rating_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the archive from its stored lines and load it into one typed, joined table."""
    files = restore_archive(spark, data_dir, out_dir)
    return stage_archive(
        JobOutputs(spark, "load_archive", out_dir, files.paths), files
    ).ratings


def validate_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count failures per data quality check and quarantine ratings that models cannot use."""
    tables = Tables(spark, data_dir)
    outputs = JobOutputs(spark, "validate_ratings", out_dir, tables.paths("ratings"))
    ratings = tables.read("ratings")
    outputs.stage("quarantine", lambda: profiling.invalid_rows(ratings))
    return profiling.count_check_failures(ratings, tables.read("movies"))


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ratings with the movie's title, genres and a `listed` flag for catalogue matches."""
    tables = Tables(spark, data_dir)
    movies = tables.read("movies").withColumn("listed", F.lit(True))
    return with_catalogue(tables.read("ratings"), movies).fillna(False, ["listed"])


def load_archive_files(
    spark: SparkSession, ratings_path: str, movies_path: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw rating and catalogue text files into one typed, joined table."""
    files = ArchiveFiles(ratings_path, movies_path)
    return stage_archive(
        JobOutputs(spark, "load_archive", out_dir, files.paths), files
    ).ratings


def stage_archive(
    outputs: JobOutputs, files: ArchiveFiles, titled: bool = True
) -> Archive:
    """Write the ratings, the deduplicated catalogue, duplicate movie ids and all rejected lines.

    Rating lines are parsed once and partitioned by validation status. The returned ratings are
    the `status=ok` partition, and include titles and genres if `titled` is true.
    """
    spark = outputs.spark
    rating_text, movie_text = (
        archive.read_lines(spark, path, files.line_end) for path in files.paths
    )
    parsed_movies = archive.parse_movies(movie_text)
    catalogue = outputs.stage(
        "movies", lambda: archive.deduplicate_movies(parsed_movies)
    )
    movies = catalogue.drop("n_lines")

    def parse_rating_lines() -> DataFrame:
        is_rejected = F.col("status") != archive.ACCEPTED
        source_cols = {
            name: F.when(is_rejected, F.col(name)) for name in rating_text.columns
        }
        parsed = archive.parse_ratings(rating_text).withColumns(source_cols)
        return with_catalogue(parsed, movies) if titled else parsed

    def get_rejected_lines() -> DataFrame:
        rejected_movies = archive.filter_rejected_movies(parsed_movies).withColumn(
            "source", F.lit("movies")
        )
        rejected_ratings = archive.filter_rejected_ratings(parsed_ratings).withColumn(
            "source", F.lit("ratings")
        )
        return rejected_ratings.select(*rejected_movies.columns).union(rejected_movies)

    parsed_ratings, _ = run_concurrently(
        spark,
        lambda: outputs.stage("ratings", parse_rating_lines, partition_by=["status"]),
        lambda: outputs.stage(
            "repeated_movie_ids", lambda: catalogue.filter("n_lines > 1")
        ),
    )
    outputs.stage("quarantine", get_rejected_lines)
    return Archive(
        archive.filter_accepted_ratings(parsed_ratings).drop("file_path"), movies
    )


def restore_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> ArchiveFiles:
    """Write the stored rating and catalogue lines back as text files."""
    tables = Tables(spark, data_dir)
    outputs = JobOutputs(
        spark, "archive", out_dir, tables.paths("rating_lines", "movie_lines")
    )

    def restore(name: str) -> str:
        folder, _ = write_text_files(
            outputs, name, tables.read(name).select("line_text")
        )
        return folder

    paths = run_concurrently(
        spark, lambda: restore("rating_lines"), lambda: restore("movie_lines")
    )
    return ArchiveFiles(*paths, LINE_END)
