"""Joins and rankings match naive results without shuffling a hot key or whole table to one task."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ratingloom.functions.ratings import clamp
from ratingloom.functions.text import short_title
from ratingloom.models.effects import fit_effects
from ratingloom.operators.lookup import lookup, prune_lookup_table
from ratingloom.operators.ranking import number_rows, top_rows_with_ties
from ratingloom.operators.sizing import materialize, measure_size
from ratingloom.operators.skew import UserCounts
from ratingloom.plans import effects, exploration, scoring
from ratingloom.session import BROADCAST_BYTES, run_concurrently
from ratingloom.sources.files import scratch_scope, get_shared_folder
from ratingloom.sources.tables import Tables, literal_table
from tests.helpers import assert_same_rows, to_sorted_rows, settings

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 32,
}


def capture_plan(df, capsys) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        df.explain()
    return capsys.readouterr().out


def max_partition_fraction(df) -> float:
    sizes = df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()
    return sizes.max() / sizes.sum()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 30_000, 1, 30).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    table = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup(skewed, measure_size(table), "key", how), skewed.join(table, "key", how)
    )


def test_salted_lookup_distributes_hot_and_null_keys(spark, skewed, as_if_large):
    table = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with settings(spark, NO_COALESCE_CONF):
        assert max_partition_fraction(skewed.join(table, "key", "left")) > 1 / 3
        assert (
            max_partition_fraction(lookup(skewed, measure_size(table), "key")) < 1 / 8
        )


def test_lookup_distributes_hot_keys_beyond_max_listed_keys(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr("ratingloom.operators.lookup.MAX_LISTED_KEYS", 1)
    df = spark.range(0, 30_000, 1, 30).selectExpr("id % 3 AS key")
    table = spark.range(1, 10).selectExpr("id AS key", "-id AS value")
    with settings(spark, NO_COALESCE_CONF):
        actual = lookup(df, measure_size(table), "key")
        assert max_partition_fraction(actual) < 1 / 5
        assert_same_rows(actual, df.join(table, "key", "left"))


def test_lookup_broadcasts_only_tables_within_threshold(spark, capsys):
    df = spark.range(10).toDF("key")
    narrow, wide = (
        measure_size(df.withColumn("text", F.lit("x" * size))) for size in (10, 1000)
    )
    with settings(
        spark, {BROADCAST_BYTES: 5000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert "SortMergeJoin" not in capture_plan(lookup(df, narrow, "key"), capsys)
        assert "SortMergeJoin" in capture_plan(lookup(df, wide, "key"), capsys)


def test_pruning_to_small_batch_makes_lookup_table_broadcastable(spark):
    table = measure_size(spark.range(10_000).selectExpr("id AS key", "-id AS value"))
    batch = literal_table(spark, [[3], [3], [None], [-1]], "key bigint")
    with settings(spark, {BROADCAST_BYTES: 5000}):
        pruned = prune_lookup_table(table, batch, "key")
        assert pruned.fits_broadcast and not table.fits_broadcast
    assert to_sorted_rows(pruned.df) == [(3, -3)]


def test_only_hot_users_are_preaggregated(spark):
    user_expr = "if(id % 3 = 0, -1, id DIV 3) AS user_id"
    df = spark.range(9000).selectExpr(user_expr, "id % 5 AS movie_id", "2D AS total")
    merged = UserCounts.of(df).merge_busy(df, ["total"])
    assert to_sorted_rows(merged.where("user_id = -1")) == [
        (-1, movie, 1200) for movie in range(5)
    ]
    assert_same_rows(merged.where("user_id >= 0"), df.where("user_id >= 0"))


def test_rows_are_numbered_in_order_across_partitions(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id * 7 % 1000 AS value")
    with settings(spark, NO_COALESCE_CONF):
        numbered = number_rows(df, [F.desc("value")], "number")
    assert len(numbered.inputFiles()) > 16
    assert dict(numbered.collect()) == {value: 1000 - value for value in range(1000)}


def test_top_rows_include_ties_at_cutoff(spark):
    counts = literal_table(spark, enumerate([9, 7, 7, 3]), "id int, n bigint")
    assert to_sorted_rows(top_rows_with_ties(counts, "n", 2)) == [
        (0, 9, 1),
        (1, 7, 2),
        (2, 7, 2),
    ]


def test_clamp_returns_null_for_null_and_nan_predictions(spark):
    raw = [-1.0, 0.5, 3.0, 5.0, 7.0, float("inf"), None, float("nan")]
    clamped = (
        spark.range(1)
        .select(*(clamp(F.lit(value).cast("double")) for value in raw))
        .first()
    )
    assert list(clamped) == [0.5, 0.5, 3, 5, 5, 5, None, None]


def test_short_title_drops_only_first_article(spark):
    titles = [
        "A, The B, The",
        "Long Road, The: Part II (1999)",
        "Here, There",
        "X: Y, The",
        None,
    ]
    actual = spark.range(1).select(
        *(short_title(F.lit(title).cast("string")) for title in titles)
    )
    assert list(actual.first()) == ["A B, The", "Long Road", "Herere", "X", None]


def test_scans_prune_columns_push_down_filters_and_avoid_python_udfs(
    spark, small_dir, capsys
):
    for job in (effects.user_effects, exploration.ratings_profile):
        plan = capture_plan(job(spark, small_dir), capsys)
        assert (
            "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
        )
        assert "GreaterThanOrEqual(rating,0.5)" in plan
        assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize("job", [scoring.predict_hybrid])
def test_codegen_methods_stay_below_jit_size_limit(spark, small_dir, capsys, job):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        job(spark, small_dir).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, sizes)) < 8000


def test_residual_matrix_shuffles_non_skewed_ratings_once(spark, small_dir, capsys):
    ratings = Tables(spark, small_dir).ratings()
    plan = capture_plan(fit_effects(ratings).residual_matrix(ratings).blocks, capsys)
    # One shuffle each for the ratings, the user effects, and the hot users' partial sums.
    assert len(re.findall(r"\bExchange", plan)) == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_without_checkpoint_dir_uses_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    conf_values = {}
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    conf = SimpleNamespace(get=conf_values.get, set=conf_values.__setitem__)
    session = SimpleNamespace(conf=conf, sparkContext=context)
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(*tmp_path.iterdir())
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3)).df
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        (scratch_dir,) = set(checkpoint_dir.iterdir()) - paths_before
        assert len(list(scratch_dir.iterdir())) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_measure_size_handles_binary_values_and_special_column_names(spark):
    df = literal_table(
        spark, [(b"x" * 5000, ["y" * 3000])], "a binary, b array<string>"
    )
    assert 8000 < measure_size(df.toDF("poster bytes", "cast.`names`")).n_bytes < 8100
