"""Views of the user-by-movie rating matrix, which is far too large to pivot as a whole.

Where a cell has several ratings, the views show the highest and report the duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.ratings import USER_MOVIE_KEY, RATING_COLUMNS
from ratingloom.functions.text import short_title
from ratingloom.operators.ranking import top_rows, top_rows_with_ties
from ratingloom.operators.sampling import SEED, sample_keys
from ratingloom.operators.sizing import materialize

# Default views: ten rows, users 13 to 20 by the five most-rated movies, and a random grid.
PREVIEW_ROWS = 10
SLICE_USERS = range(13, 21)
TOP_MOVIES = 5
GRID_SIZE = 100
MISSING_HEADING = "<NA>"


def preview(ratings: DataFrame, movies: DataFrame, k: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `k` ratings by user and movie, with their `place`, title and genres."""
    preview_df = top_rows(ratings, RATING_COLUMNS, k).join(movies, "movie_id", "left")
    return preview_df.select("place", *RATING_COLUMNS, "title", "genres")


def most_rated(
    movie_counts: DataFrame, movies: DataFrame, k: int = TOP_MOVIES
) -> DataFrame:
    """Return the top `k` movies by rating count `n`, including ties, with their titles."""
    top_df = top_rows_with_ties(materialize(movie_counts).df, "n", k)
    return top_df.join(movies, "movie_id", "left").select(
        "movie_id", "title", "n", "place"
    )


def _cell_aggregates() -> list[Column]:
    return [F.max("rating").alias("rating"), F.count("*").alias("n")]


def slice_cells(
    ratings: DataFrame, movie_titles: DataFrame, user_ids: Sequence[int] = SLICE_USERS
) -> DataFrame:
    """Return a matrix slice with one row per user and `heading`, including empty cells.

    Movies with the same shortened title share a heading. Users and headings with no ratings in
    the slice are omitted.
    """
    heading = F.coalesce(short_title(F.col("title")), F.lit(MISSING_HEADING))
    rated_cells = materialize(
        ratings.filter(F.col("user_id").isin(*user_ids))
        .groupBy(*USER_MOVIE_KEY)
        .agg(*_cell_aggregates())
        .join(movie_titles.select("movie_id", heading.alias("heading")), "movie_id"),
        users=F.concat_ws(",", F.collect_set(F.col("user_id").cast("string"))),
    )
    rater_ids = [
        int(user_id) for user_id in rated_cells.totals["users"].split(",") if user_id
    ]
    all_users = F.explode(F.lit(rater_ids).cast("array<bigint>"))
    zeros_df = rated_cells.df.select(
        all_users.alias("user_id"), "heading", F.lit(0).alias("n")
    )
    return (
        rated_cells.df.unionByName(zeros_df, allowMissingColumns=True)
        .groupBy("user_id", "heading")
        .agg(F.max("rating").alias("rating"), F.sum("n").alias("n"))
    )


def pivot_slice(cells_df: DataFrame) -> DataFrame:
    """Pivot `slice_cells` to a row per user and a column per heading, in sorted order.

    A heading that is empty or collides case-insensitively with another column name is suffixed
    with underscores until it is unique, so the result can be written.
    """
    # Hex-encoding the pivot values preserves their order and escapes dots and backticks for Spark.
    encoded_df = cells_df.withColumn("code", F.concat(F.lit("x"), F.hex("heading")))
    codes = sorted(row.code for row in encoded_df.select("code").distinct().collect())
    pivoted_df = encoded_df.groupBy("user_id").pivot("code", codes).agg(F.max("rating"))
    names, used_names = ["user_id"], {"user_id", ""}
    for code in pivoted_df.columns[1:]:
        name = bytes.fromhex(code[1:]).decode(errors="replace")
        while name.lower() in used_names:
            name += "_"
        names.append(name)
        used_names.add(name.lower())
    return pivoted_df.toDF(*names)


def pivot_movies(ratings: DataFrame, columns: dict[str, int | None]) -> DataFrame:
    """Pivot to one row per user who rated any movie in `columns`, a map of name to movie id."""
    movie, rating = F.col("movie_id"), F.col("rating")
    cells = {
        name: F.when(movie == movie_id, rating) for name, movie_id in columns.items()
    }
    n_duplicated = sum((F.count(cell) > 1).cast("int") for cell in cells.values())
    return (
        ratings.filter(
            movie.isin(
                [movie_id for movie_id in columns.values() if movie_id is not None]
            )
        )
        .groupBy("user_id")
        .agg(
            *(F.max(cell).alias(name) for name, cell in cells.items()),
            n_duplicated.alias("n_clashes"),
        )
    )


def sparse_user_rows(ratings: DataFrame) -> DataFrame:
    """Return the full matrix as one sparse row per user: ascending `movie_ids` and their `cells`.

    Ratings are deduplicated first, so even the most active user has at most one cell per movie.
    """
    return (
        ratings.groupBy(*USER_MOVIE_KEY)
        .agg(*_cell_aggregates())
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("row"),
            F.count_if(F.col("n") > 1).alias("n_clashes"),
        )
        .selectExpr(
            "user_id", "row.movie_id AS movie_ids", "row.rating AS cells", "n_clashes"
        )
    )


def sample_ids(
    df: DataFrame, key: str, k: int = GRID_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample `k` rows from a table with one row per id, ranked by ascending id in `place`."""
    return top_rows(sample_keys(df, key, k, seed), [key], k)


def rated_grid(
    ratings: DataFrame,
    sampled_users: DataFrame,
    n_movies: int = GRID_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Cross the users from `sample_ids` with a sample of their movies and flag the rated pairs."""
    user_ids = sorted(row.user_id for row in sampled_users.collect())
    raters_df = (
        ratings.filter(F.col("user_id").isin(user_ids))
        .groupBy("movie_id")
        .agg(F.collect_set("user_id").alias("audience"))
    )
    all_users = F.posexplode(F.lit(user_ids).cast("array<bigint>")).alias(
        "position", "user_id"
    )
    return (
        sample_ids(raters_df, "movie_id", n_movies, seed)
        .select("*", all_users)
        .selectExpr(
            "position + 1 AS user_place",
            "place AS movie_place",
            *USER_MOVIE_KEY,
            "array_contains(audience, user_id) AS rated",
        )
    )
