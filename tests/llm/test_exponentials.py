"""Test direct and precomputed log-sum-exp values against the naive formula in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from farebox.llm.exponentials import PairLogSums, log_sums


def random_vectors(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, 0.6, (count, 16)).astype(np.float32)


def naive_log_sum_exp(
    vectors: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.log(np.exp(vectors.astype(np.float64) @ targets.T) @ weights)


@pytest.mark.parametrize(("count", "terms"), [(0, 3), (1, 1), (700, 2049)])
def test_log_sums_includes_every_term(count, terms):
    args = (
        random_vectors(count, 0),
        random_vectors(terms, 1),
        1 / np.arange(1, terms + 1),
    )
    assert log_sums(*args) == pytest.approx(naive_log_sum_exp(*args), abs=1e-5)


def test_lookup_tables_contain_sums_for_likely_pairs_only():
    near = random_vectors(300, 0)
    far = random_vectors(300, 1)
    targets = random_vectors(20, 2)
    weights = 1 / np.arange(1, 21)
    pairs = np.indices((300, 300)).reshape(2, -1).T
    actual = PairLogSums(near, far, targets, weights, 64 * 64).find(pairs)
    min_index, max_index = np.sort(pairs).T
    is_likely = (
        (max_index < 64) | ((max_index < 256) & (min_index < 16)) | (min_index < 4)
    )
    assert np.array_equal(np.isfinite(actual), is_likely)
    expected = naive_log_sum_exp(
        near[pairs[is_likely, 0]] + far[pairs[is_likely, 1]], targets, weights
    )
    assert actual[is_likely] == pytest.approx(expected, abs=1e-5)


def test_excludes_pair_with_overflowing_factors():
    near, far, targets = np.array([100, -100, 1], np.float32).reshape(3, 1, 1)
    assert not np.isfinite(
        PairLogSums(near, far, targets, np.ones(1), 1).find(np.array([[0, 0]]))
    ).any()
