"""Test that query results are recomputed identically after executor loss."""

from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from ratingloom.llm import queries
from ratingloom.session import run_concurrently
from tests.helpers import assert_same_rows

SHUFFLE_QUERIES = [
    queries.packed_pieces,
    queries.nearest_vectors,
    queries.deduplicated_lines,
    queries.chat_digests,
]
QUERIES = [
    queries.jaccard_components,
    queries.page_languages,
    queries.mixing_rates,
    queries.exact_copies,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.minhash_components,
    queries.vector_codes,
    queries.hard_negatives,
    *SHUFFLE_QUERIES,
]


def count_shuffle_outputs(spark: SparkSession) -> int:
    """Return the number of available shuffle map outputs according to the MapOutputTracker."""
    statuses = spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    status_list = statuses.values().toList()
    return sum(
        status_list.apply(i).numAvailableMapOutputs() for i in range(status_list.size())
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached partitions and shuffle outputs, as a crash would."""
    context = spark.sparkContext._jsc.sc()
    for rdd_info in context.getRDDStorageInfo():
        context.env().blockManager().removeRdd(rdd_info.id())
    context.env().mapOutputTracker().removeOutputsOnExecutor(context.env().executorId())


@pytest.fixture(scope="module")
def computed(spark, small_dir) -> dict:
    """Compute each query's DataFrame and rows concurrently, as one query leaves most cores idle."""

    def run_query(query) -> tuple[DataFrame, pa.Table]:
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        result = query(session, small_dir)
        return result, result.toArrow()

    return dict(
        zip(
            QUERIES,
            run_concurrently(spark, *(partial(run_query, query) for query in QUERIES)),
        )
    )


@pytest.mark.parametrize("query", QUERIES)
def test_result_is_recomputed_after_executor_loss(spark, computed, query):
    result, expected = computed[query]
    simulate_executor_loss(spark)
    assert len(expected) > 0 and count_shuffle_outputs(spark) == 0
    assert_same_rows(result, expected)
    # The other queries read the input or a table in the shared directory without a shuffle.
    assert (count_shuffle_outputs(spark) > 0) == (query in SHUFFLE_QUERIES)
