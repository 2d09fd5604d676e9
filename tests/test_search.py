"""Tests for the L-BFGS optimizer on objectives with known minima."""

import math
from dataclasses import replace

import numpy as np
import pytest

from reeltone.solver.blocks import Block, RowSums
from reeltone.solver.lbfgs import Search, Slab
from reeltone.solver.losses import LOGISTIC, SQUARED_HINGE
from reeltone.solver.problem import Goal, NotConverged

TOLERANCE = 1e-6
WIDTH = 50


def minimize(loss_and_gradient, slab_width=WIDTH):
    """Minimize a loss with L2 regularization and return the number of passes and the coefficients."""
    optimizer = Search(Goal(SQUARED_HINGE, TOLERANCE))
    offsets = range(0, WIDTH, slab_width)
    slabs = [
        Slab.start(SQUARED_HINGE, np.zeros((2, slab_width)), offset, 1, WIDTH)
        for offset in offsets
    ]
    while True:
        coefs = np.concatenate([slab.propose(optimizer.trial) for slab in slabs])
        if optimizer.finished:
            return optimizer.n_passes, coefs
        loss, gradient = loss_and_gradient(coefs)
        partials = (
            slab.absorb(optimizer.trial, grad, 0.0)
            for slab, grad in zip(slabs, np.split(gradient, len(slabs)))
        )
        optimizer.advance(RowSums(loss, loss, 0.0, 0.0), sum(partials))


def minimize_quadratic(n_rows, slab_width=WIDTH):
    """Minimize an ill-conditioned quadratic that mimics a summed loss in its row-count scaling and rounding error."""
    rng = np.random.default_rng(0)
    curvatures = n_rows * np.logspace(0, 2, WIDTH)
    center = rng.normal(size=WIDTH)

    def evaluate(coefs):
        gradient = curvatures * (coefs - center)
        return (n_rows + gradient @ (coefs - center) / 2) * (
            1 + 1e-13 * rng.normal()
        ), gradient

    n_passes, solution = minimize(evaluate, slab_width)
    achieved, optimal = (
        evaluate(w)[0] + w @ w / 2
        for w in (solution, center * curvatures / (1 + curvatures))
    )
    return n_passes, achieved / optimal - 1


@pytest.mark.parametrize("n_rows", [1, 1e6, 1e12])
def test_stopping_criterion_works_for_any_row_count(n_rows):
    n_passes, relative_gap = minimize_quadratic(n_rows)
    assert relative_gap <= TOLERANCE and n_passes <= minimize_quadratic(1)[0] * (
        1 + math.log10(n_rows) / 3
    )


def test_column_partitioning_does_not_change_result():
    assert minimize_quadratic(100, slab_width=10) == pytest.approx(
        minimize_quadratic(100), abs=1e-9
    )


def test_stall_with_large_gradient_raises_convergence_error():
    with pytest.raises(NotConverged):
        minimize(
            lambda coefs: (
                1e6 + 1e3 * np.abs(coefs).sum(),
                np.where(coefs < 0, -1e3, 1e3),
            )
        )


def test_converges_in_one_pass_when_initialized_at_minimum():
    n_passes, coefs = minimize(lambda coefs: (1.0, np.zeros(WIDTH)))
    assert n_passes == 1 and not coefs.any()


@pytest.mark.parametrize("loss", [LOGISTIC, SQUARED_HINGE])
def test_margin_shift_satisfies_proximal_optimality_condition(loss):
    signed_margins = np.array([-1e6, -3.0, 0.0, 0.9, 40.0])
    smoothing = np.array([1e5, 0.5, 1e8, 2.0, 1.0])
    shift = loss.stretch(signed_margins, smoothing)
    assert shift / smoothing == pytest.approx(
        -loss.at(signed_margins + shift)[1], abs=1e-9
    )


@pytest.mark.parametrize("loss", [LOGISTIC, SQUARED_HINGE])
@pytest.mark.parametrize("seed", range(10))
def test_multipliers_converge_for_high_norm_rows(loss, seed):
    rng = np.random.default_rng(seed)
    n_rows = 100
    n_features = 20
    n_high_norm = 1 + seed
    is_high_norm = np.arange(n_rows) < n_high_norm
    counts = 1.0 * rng.poisson(0.4, (n_rows, n_features))
    counts[is_high_norm] *= rng.choice([30, 1_000, 50_000], (n_high_norm, 1))
    auxiliary_cols = (
        np.eye(n_rows, n_high_norm)
        * np.linalg.norm(counts[is_high_norm], axis=1)
        / math.sqrt(2 * n_rows)
    )
    X = np.hstack([counts, np.zeros((n_rows, 1)), auxiliary_cols])
    block = Block(
        rng.choice([-1, 1], n_rows),
        is_high_norm,
        (X > 0).sum(axis=1),
        X.nonzero()[1],
        X[X > 0],
    )

    moments = np.zeros((2, X.shape[1]))
    block.add_moments(moments)
    optimizer = Search(Goal(loss, TOLERANCE, max_passes=300))
    slab = Slab.start(loss, moments, 0, n_rows, n_features)
    while not optimizer.finished:
        gradient = np.zeros(X.shape[1])
        row_sums = block.add_gradient(
            gradient, loss, slab.propose(optimizer.trial), optimizer.intercept
        )
        optimizer.advance(
            row_sums,
            slab.absorb(
                optimizer.trial, gradient, optimizer.intercept_gradient(row_sums)
            ),
        )
    assert optimizer.n_passes < 300


def test_pass_count_grows_slowly_with_row_count_for_skewed_word_frequencies():
    rng = np.random.default_rng(0)
    n_rows = 6_000
    n_features = 300
    X = rng.poisson(
        1 / np.arange(1, n_features + 1), (n_rows, n_features)
    ) * np.logspace(0, -1, n_features)
    labels = np.where(
        X @ rng.normal(size=n_features) + rng.logistic(size=n_rows) > 0, 1, -1
    )
    block = Block(
        labels, np.zeros(n_rows, bool), (X > 0).sum(axis=1), X.nonzero()[1], X[X > 0]
    )
    moments = np.zeros((2, n_features + 1))
    block.add_moments(moments)

    def count_passes(n_copies):
        loss = replace(LOGISTIC, weight=n_copies)
        optimizer = Search(Goal(loss, TOLERANCE))
        slab = Slab.start(loss, moments, 0, n_rows, n_features)
        while not optimizer.finished:
            gradient = np.zeros(n_features + 1)
            row_sums = block.add_gradient(
                gradient, loss, slab.propose(optimizer.trial), optimizer.intercept
            )
            optimizer.advance(
                row_sums,
                slab.absorb(
                    optimizer.trial, gradient, optimizer.intercept_gradient(row_sums)
                ),
            )
        return optimizer.n_passes

    assert count_passes(10_000) <= 2 * count_passes(1)
