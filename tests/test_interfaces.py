"""Test the CLI and the `pyspark.ml` estimator."""

import gzip

import pytest
from pyspark.ml import Pipeline, PipelineModel

from ratingloom import cli
from ratingloom.models.estimator import RatingEstimator
from ratingloom.models.hybrid import HybridModel
from ratingloom.sources.tables import Tables
from tests.helpers import assert_same_rows, to_sorted_rows, read_output_table


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_help_lists_jobs_but_not_helpers():
    help_text = cli.build_parser().format_help()
    assert "study_archive_files" in help_text and "stream_rmse_monitor" in help_text
    assert "restore_archive" not in help_text and "literal_table" not in help_text


def test_cli_passes_options_to_job(run, small_dir, capsys):
    run("extreme_movies_report", small_dir, "--k", 2)
    stdout = capsys.readouterr().out
    assert stdout.count("best") == stdout.count("worst") == 2


def test_cli_loads_compressed_files_and_saves_result(spark, run, tmp_path):
    ratings = tmp_path / "r.dat.gz"
    movies = tmp_path / "m.dat"
    result = tmp_path / "result"
    ratings.write_bytes(gzip.compress(b"7::42::3.5::946684800\r\n\r\n"))
    movies.write_bytes(b"42::Long Road, The (1999)::Drama|War\r\n")
    run(
        "--save",
        result,
        "load_archive_files",
        ratings,
        movies,
        "--out-dir",
        tmp_path / "out",
    )
    expected = (7, 42, 3.5, 946684800, "Long Road, The (1999)", "Drama|War")
    assert to_sorted_rows(spark.read.parquet(str(result))) == [expected]
    (rejected,) = read_output_table(spark, tmp_path / "out", "quarantine").collect()
    assert rejected.file_path.endswith("r.dat.gz") and rejected.status == "fields"


def test_estimator_accepts_custom_column_names_and_preserves_input_columns(
    spark, small_dir
):
    ratings = Tables(spark, small_dir).ratings().toDF("who", "what", "stars", "pred")
    estimator = RatingEstimator(
        userCol="who", movieCol="what", labelCol="stars", nFactors=3
    )
    predictions = estimator.fit(ratings).transform(ratings.drop("stars")).toPandas()
    assert list(predictions.columns) == ["who", "what", "pred", "prediction"]
    assert len(predictions) == ratings.count()
    assert predictions.prediction.between(0.5, 5).all()


@pytest.mark.parametrize("n_factors", [0, 2])
def test_pipeline_and_model_save_load_roundtrip(spark, odd_dir, tmp_path, n_factors):
    ratings = Tables(spark, odd_dir).ratings().withColumnRenamed("user_id", "viewer")
    estimator = RatingEstimator(userCol="viewer", nFactors=n_factors)
    Pipeline(stages=[estimator]).save(f"{tmp_path}/plan")
    model = Pipeline.load(f"{tmp_path}/plan").fit(ratings)
    model.save(f"{tmp_path}/fit")
    loaded = PipelineModel.load(f"{tmp_path}/fit")
    assert isinstance(loaded.stages[0].fitted, HybridModel) == bool(n_factors)
    assert_same_rows(loaded.transform(ratings), model.transform(ratings))
