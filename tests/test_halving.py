"""Test successive halving: candidate promotion, training cost, and no repeated iterations."""

from unittest.mock import patch

import pytest

from ratingloom.models import factorization, halving


def spy_on_passes():
    return patch.object(factorization, "_improve", wraps=factorization._improve)


def test_plan_stages_halves_candidate_count():
    assert halving.plan_stages(6, 20) == [(6, 5), (3, 10), (2, 15), (1, 20)]
    assert halving.plan_stages(1, 3) == [(1, 3)]
    with pytest.raises(ValueError, match="cannot narrow down"):
        halving.plan_stages(6, 3)
