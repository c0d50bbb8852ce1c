"""Iterative fits return the same result when executor state is lost between iterations."""

import pytest

from ratingloom.models import factorization, joint
from ratingloom.models.effects import fit_effects
from ratingloom.sources.tables import Tables
from tests.helpers import assert_same_rows, to_sorted_rows


@pytest.fixture
def lose_blocks_before(spark, monkeypatch):
    """Simulate executor loss by dropping all cached partitions and shuffle output before a call."""
    context = spark.sparkContext._jsc.sc()
    block_manager = context.env().blockManager()
    output_tracker = context.env().mapOutputTracker()
    evicted = []

    def evict_rdd(rdd_info) -> bool:
        first_block = spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_info.id(), 0)
        was_cached = block_manager.getStatus(first_block).isDefined()
        block_manager.removeRdd(rdd_info.id())
        return was_cached and block_manager.getStatus(first_block).isEmpty()

    def inject_block_loss(module, name: str) -> list[bool]:
        original = getattr(module, name)

        def evict_and_call(*args, **kwargs):
            evicted.extend(map(evict_rdd, context.getRDDStorageInfo()))
            output_tracker.removeOutputsOnExecutor(context.env().executorId())
            return original(*args, **kwargs)

        monkeypatch.setattr(module, name, evict_and_call)
        return evicted

    return inject_block_loss


def test_factorization_recovers_from_block_loss(spark, odd_dir, lose_blocks_before):
    ratings = Tables(spark, odd_dir).ratings()
    effects = fit_effects(ratings)
    candidates = [factorization.FactorSettings(max_iterations=3)]
    expected = to_sorted_rows(
        factorization.factorize(ratings, effects, candidates).users
    )
    evicted = lose_blocks_before(factorization, "_improve")
    actual = factorization.factorize(ratings, effects, candidates).users
    assert any(evicted)
    assert_same_rows(actual, expected, 1e-4)


def test_joint_effects_recover_from_block_loss(spark, odd_dir, lose_blocks_before):
    ratings = Tables(spark, odd_dir).ratings()
    expected = to_sorted_rows(
        joint.fit_jointly(ratings, max_iterations=2).model.by_side()
    )
    evicted = lose_blocks_before(joint, "materialize")
    actual = joint.fit_jointly(ratings, max_iterations=2).model.by_side()
    assert any(evicted)
    assert_same_rows(actual, expected)
