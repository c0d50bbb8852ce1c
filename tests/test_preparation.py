"""Test k-core filtering against a serial reference, and the user store against source tables."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ratingloom.models.effects import fit_effects
from ratingloom.models.user_store import UserStore
from ratingloom.operators.support import find_k_core_support
from ratingloom.plans.preparation import (
    report_user_errors,
    store_ratings_by_user,
    well_supported_ratings,
)
from ratingloom.sources.tables import Tables
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_physical_plan,
    make_ratings_df,
    settings,
    write_tables,
    read_output_table,
)


def reference_k_core(
    pairs: list[tuple], min_movies: int, min_users: int
) -> tuple[list[tuple], int]:
    remaining, status, n_rounds = set(pairs), {}, 0
    while True:
        users, movies = (Counter(pair[side] for pair in remaining) for side in (0, 1))
        pruned = {
            (u, m)
            for u, m in remaining
            if users[u] < min_movies or movies[m] < min_users
        }
        if not pruned:
            return [(*pair, status.get(pair, "kept")) for pair in pairs], n_rounds
        status |= dict.fromkeys(pruned, "cascade" if n_rounds else "thin")
        remaining, n_rounds = remaining - pruned, n_rounds + 1


def assert_k_core_matches_reference(
    spark, pairs: list[tuple], *min_degrees: int
) -> tuple[int, int]:
    ratings = make_ratings_df(spark, [(*pair, 3.0) for pair in pairs])
    support = find_k_core_support(ratings, *min_degrees)
    expected, n_rounds = reference_k_core(pairs, *min_degrees)
    assert {status for *_, status in expected} == {"kept", "thin", "cascade"}
    assert_same_rows(support.label(ratings).drop("rating", "ts"), expected)
    return support.n_rounds, n_rounds


def test_k_core_prunes_long_chain_in_few_rounds(spark):
    chain = [(i, i + step) for i in range(500) for step in (0, 1)]
    core = [(user, movie) for user in range(-5, 0) for movie in range(500, 505)]
    # This user meets the threshold until their movies are pruned, which cascades to another chain.
    hub = [(900, movie) for movie in range(1000, 1010)] + [(901, 1000), (901, 500)]
    n_rounds, n_serial = assert_k_core_matches_reference(
        spark, chain + core + hub + chain[:9], 2, 2
    )
    assert n_serial >= 1000 and n_rounds <= 3


def test_distributed_k_core_matches_reference_on_random_graph(spark, as_if_large):
    rng = random.Random(0)
    pairs = [(rng.randrange(60), rng.randrange(45)) for _ in range(260)]
    assert min(assert_k_core_matches_reference(spark, pairs, 3, 4)) > 1


def test_saved_k_core_needs_no_further_pruning(spark, small_dir, tmp_path):
    df = well_supported_ratings(spark, small_dir, str(tmp_path))
    assert_same_rows(
        read_output_table(spark, tmp_path, "set_aside"), df.filter("status <> 'kept'")
    )
    training = read_output_table(spark, tmp_path, "training")
    assert training.count() > 0 and find_k_core_support(training).n_rounds == 0


def test_user_store_computes_residuals_without_shuffle(spark, small_dir, tmp_path):
    initial_report = store_ratings_by_user(spark, small_dir, str(tmp_path))
    tables = Tables(spark, small_dir)
    new_session = spark.newSession()
    model = fit_effects(tables.ratings())
    with settings(new_session, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": 50}):
        store = UserStore(new_session, f"{tmp_path}/store")
        for name, df in (("train", tables.ratings()), ("probe", tables.probe())):
            plan = get_physical_plan(store.errors_by_slot(name))
            assert "SortMergeJoin" in plan and "Exchange" not in plan
            assert_same_rows(store.residuals(name).drop("slot"), model.residuals(df))
        assert_same_rows(store.movies(), model.movies.df.select("movie_id", "n", "b_i"))
        assert_same_rows(
            report_user_errors(new_session, f"{tmp_path}/store"), initial_report
        )
    with pytest.raises(FileNotFoundError):
        report_user_errors(spark, f"{tmp_path}/nothing")


def test_buckets_stay_balanced_when_half_the_rows_are_identical(spark, tmp_path):
    rows = [(1, 1, 4.0, 0)] * 20_000 + [
        (i // 5 + 2, i % 50, 3.0, 0) for i in range(20_000)
    ]
    data_dir = write_tables(tmp_path / "in", ratings=rows)
    report = store_ratings_by_user(spark, data_dir, f"{tmp_path}/out")
    assert report.filter("user_id = 1").first().n_train == 20_000
    sizes = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("out/**/train/*.parquet")
    ]
    assert sum(sizes) == len(rows) and max(sizes) < 1.4 * len(rows) / len(sizes)
