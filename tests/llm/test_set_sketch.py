import numpy as np
import pytest

from ordermill.llm.set_sketch import (
    BASE,
    RATE,
    JointLikelihood,
    merge_sketches,
    build_sketches,
)
from ordermill.llm.words import Ragged

RNG = np.random.default_rng(1)


def elements(count):
    return RNG.integers(0, 2**64, count, np.uint64)


def sketches(sets, n_registers=148):
    return build_sketches(
        Ragged.of_sizes(np.concatenate(sets), [len(members) for members in sets]),
        n_registers,
    )


@pytest.mark.parametrize("size", [1, 7, 5000])
def test_sketches_are_mergeable_and_batch_independent(size):
    left, right = elements(size), elements(300)
    left_sketch, right_sketch, union_sketch, empty_sketch = sketches(
        [left, right, np.concatenate([right, left, left]), left[:0]]
    )
    assert (merge_sketches(left_sketch, right_sketch) == union_sketch).all()
    assert (sketches([left[::-1]])[0] == left_sketch).all()
    assert not empty_sketch.any()


@pytest.mark.parametrize("size", [1, 100, 100_000])
def test_registers_are_exponential_minima(size):
    minima = BASE ** (0.5 - sketches([elements(size)], 4096)[0])
    assert minima.mean() * RATE * size == pytest.approx(1, abs=0.06)
    assert minima.std() * RATE * size == pytest.approx(1, abs=0.1)


@pytest.mark.parametrize(
    ("common", "only_left", "only_right"),
    [(3, 1, 0), (60, 10, 10), (100, 10, 90), (0, 50, 50)],
)
def test_estimates_jaccard_similarity_and_keeps_pairs_at_threshold(
    common, only_left, only_right
):
    similarity = common / (common + only_left + only_right)
    estimates = []
    match_rates = []
    is_candidate = []
    for _ in range(200):
        shared = elements(common)
        left, right = sketches(
            [
                np.append(shared, elements(only_left)),
                np.append(shared, elements(only_right)),
            ]
        )
        likelihood = JointLikelihood(
            left, common + only_left, right[None], np.array([common + only_right])
        )
        estimates.append(likelihood.estimate()[0])
        match_rates.append((left == right).mean())
        is_candidate.append(likelihood.may_reach(0.75, 1e-6)[0])
    assert np.mean(match_rates) == pytest.approx(similarity, abs=0.015)
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.015)
    assert np.std(estimates) <= 1.05 * np.std(match_rates) + 0.002
    assert all(is_candidate) if similarity >= 0.75 else not any(is_candidate)
