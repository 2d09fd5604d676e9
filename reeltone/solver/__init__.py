"""Distributed full-batch solver for linear classifiers.

The objective is an L2 penalty (half the squared norm of the coefficients) plus the weighted sum of a loss.
Gradients are computed here because MLlib has no squared hinge loss, and its logistic regression needs
several times as many passes on text, since it rescales rare terms as much as common ones.

The algorithm is implemented in ``blocks`` and ``lbfgs``, with two strategies for distributing coefficients:

* ``by_broadcast`` broadcasts all coefficients to cached row blocks and sums gradients with a tree reduce;
* ``by_join`` shards models too wide for that into slabs (column ranges) and sends each block only what it uses.

Both checkpoint to shared storage (see ``progress``), so an interrupted fit can resume.

A row that outweighs all others combined, such as a text repeated thousands of times, would slow convergence.
The loss of such a "long" (high-norm) row is smoothed, and a Lagrange multiplier keeps the optimum unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from threading import Lock

from reeltone.session import register_pickle_by_value
from reeltone.solver import by_broadcast, by_join
from reeltone.solver.problem import Goal, Solution, TrainingMatrix

register_pickle_by_value(__name__)

# At this width a coefficient vector takes 16 MiB, and a fit's L-BFGS history under 1 GiB of local disk.
MAX_BROADCAST_FEATURES = 2**21

# Jobs whose combined model width exceeds this run one at a time, to limit the memory used by gradients.
MAX_CONCURRENT_FEATURES = 2**18
_wide_fit_lock = Lock()


def solve(matrix: TrainingMatrix, specs: Sequence[Goal]) -> list[Solution]:
    """Fit one model per spec. Models that fit in a single broadcast share their passes over the data."""
    if not (models_per_pass := MAX_BROADCAST_FEATURES // matrix.width):
        with _wide_fit_lock, by_join.RoutedBlocks(matrix) as routed_blocks:
            return [by_join.solve(routed_blocks, spec) for spec in specs]
    spec_groups = (
        specs[start : start + models_per_pass]
        for start in range(0, len(specs), models_per_pass)
    )
    lock = (
        _wide_fit_lock
        if matrix.width * len(specs) > MAX_CONCURRENT_FEATURES
        else nullcontext()
    )
    with lock, by_broadcast.Blocks(matrix) as blocks:
        return [
            solution
            for group in spec_groups
            for solution in by_broadcast.solve(blocks, group)
        ]
