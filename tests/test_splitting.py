"""Tests that splits keep every rating and only hold out users and movies seen in training."""

import pandas as pd
import pytest

from ratingloom.functions.ratings import RATING_COLUMNS
from ratingloom.operators.splitting import (
    require_known_ids,
    split_three_ways,
    split_two_ways,
)
from ratingloom.plans import splitting
from ratingloom.sources.tables import Tables, literal_table
from tests.helpers import (
    assert_same_rows,
    make_ratings_df,
    to_sorted_rows,
    read_output_table,
)
from tests.test_sampling import assert_ten_percent_per_stratum


def assert_holdout_is_sampled_and_known(
    pdf: pd.DataFrame, is_sampled: pd.Series, split_name: str
) -> None:
    assert_ten_percent_per_stratum(pdf.rating.to_numpy(), is_sampled.to_numpy())
    has_known_ids = pdf.user_id.isin(pdf.user_id[~is_sampled]) & pdf.movie_id.isin(
        pdf.movie_id[~is_sampled]
    )
    assert ((pdf.split == split_name) == (is_sampled & has_known_ids)).all()


def test_holdout_split(spark, medium_dir):
    split_df = splitting.holdout_split(spark, medium_dir)
    assert split_df.columns == [*RATING_COLUMNS, "drawn", "split"]
    assert_same_rows(
        split_df.select(*RATING_COLUMNS), Tables(spark, medium_dir).ratings()
    )
    pdf = split_df.toPandas()
    assert set(pdf.split[pdf.drawn]) == {"train", "holdout"}
    assert_holdout_is_sampled_and_known(pdf, pdf.drawn, "holdout")


def test_rows_returned_to_train_do_not_make_others_eligible_for_holdout(spark):
    ratings_df = make_ratings_df(
        spark, [(1, 1, 3.0), (1, 1, 3.0), (1, 2, 3.0), (2, 2, 3.0)]
    )
    fully_sampled_df = split_two_ways(ratings_df, share=1.0)
    assert set(to_sorted_rows(fully_sampled_df.select("drawn", "split"))) == {
        (True, "train")
    }


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_three_way_split(spark, request, folder, tmp_path, either_route):
    tables = Tables(spark, request.getfixturevalue(folder))
    split_df = splitting.three_way_split(spark, tables.folder, str(tmp_path))
    enriched_columns = [*RATING_COLUMNS, "title", "genres"]
    assert split_df.columns == [
        *enriched_columns,
        "drawn_first",
        "drawn_second",
        "split",
    ]
    expected_df = tables.ratings().join(tables.read("movies"), "movie_id", "left")
    assert_same_rows(
        split_df.select(*enriched_columns), expected_df.select(*enriched_columns)
    )

    pdf = split_df.toPandas()
    assert_holdout_is_sampled_and_known(pdf, pdf.drawn_first, "validation")
    train_test_pdf = pdf[pdf.split != "validation"]
    assert_holdout_is_sampled_and_known(
        train_test_pdf, train_test_pdf.drawn_second, "test"
    )
    assert pdf.drawn_second.sum() == train_test_pdf.drawn_second.sum()

    quarantine_df = read_output_table(spark, tmp_path, "quarantine")
    assert quarantine_df.count() + len(pdf) == tables.read("ratings").count()
    (test_partition_dir,) = tmp_path.glob("splits/*/split=test")
    assert (
        spark.read.parquet(str(test_partition_dir)).count()
        == (pdf.split == "test").sum()
    )


def test_splits_do_not_depend_on_partitioning(spark, odd_dir):
    ratings_df = Tables(spark, odd_dir).ratings()
    assert to_sorted_rows(split_three_ways(ratings_df)) == to_sorted_rows(
        split_three_ways(ratings_df.repartition(7))
    )


def test_rejects_holdout_with_unseen_ids(spark):
    rows = [(1, 1, "train"), (1, 2, "test"), (2, 1, "validation"), (3, 1, "test")]
    split_df = literal_table(
        spark, rows, "user_id bigint, movie_id bigint, split string"
    )
    with pytest.raises(ValueError, match="2 held-out users and 1 held-out movies"):
        require_known_ids(split_df)


@pytest.mark.parametrize("job", [splitting.holdout_split, splitting.three_way_split])
def test_empty_input_returns_empty_splits(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
