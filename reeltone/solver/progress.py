"""Checkpoints of in-progress fits, kept in shared storage so an interrupted job can resume without repeating passes.

A checkpoint is a folder with one file per slab and an optimizer state file, which is written last. Its name is a
hash of the training data and the fit spec, so any job running the same fit finds it and no other fit does.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from contextlib import AbstractContextManager

import numpy as np

from reeltone import files, storage
from reeltone.solver.lbfgs import N_VECTORS, Search, Slab
from reeltone.solver.problem import Goal, NotConverged, TrainingMatrix

logger = logging.getLogger(__name__)

SNAPSHOTS_FOLDER = "unfinished-fits"
SEARCH_FILE = "search.json"


class Progress(AbstractContextManager):
    """Manages an optimizer (``search``) and the ``folder`` of its latest checkpoint.

    Each checkpoint deletes the previous one, and the last is deleted when the fit ends, so a run keeps at most two.
    Only an interrupted run leaves a checkpoint behind. Later runs read it but never delete it.
    """

    def __init__(self, matrix: TrainingMatrix, spec: Goal, slab_columns: int) -> None:
        loss = spec.loss
        self._spark = matrix.vectors.sparkSession
        self.search = Search(spec)
        fit_key = (
            *matrix[1:],
            *spec[1:],
            loss.unweighted.__name__,
            loss.weight,
            slab_columns,
            N_VECTORS,
        )
        self._name = hashlib.sha256(repr(fit_key).encode()).hexdigest()[:32]
        self._parent = storage.join_path(
            storage.shared_folder(self._spark), SNAPSHOTS_FOLDER
        )
        self._latest: storage.ScratchFolder | None = None

    @property
    def folder(self) -> str:
        """The folder containing the slabs of the latest checkpoint."""
        return self._latest.path

    def resume(self, load_slabs: Callable[[str], None]) -> bool:
        """Resume from this fit's checkpoint with the most passes, if any, calling ``load_slabs`` with its folder."""
        initial = self.search
        for name in reversed(storage.list_names(self._spark, self._parent)):
            if name.startswith(self._name):
                folder = storage.join_path(self._parent, name)
                try:
                    self.search = Search.from_json(
                        initial.goal,
                        files.read_bytes(files.join_path(folder, SEARCH_FILE)),
                    )
                    load_slabs(folder)
                except FileNotFoundError:
                    # The checkpoint is incomplete, or a concurrent run has since deleted it.
                    self.search = initial
                else:
                    logger.info(
                        "The fit resumes after pass %d, from %s.",
                        self.search.n_passes,
                        folder,
                    )
                    return True
        return False

    def save(self, write_slabs: Callable[[str], None]) -> None:
        """Save a checkpoint. ``write_slabs`` writes to its folder and may advance the optimizer while doing so."""
        checkpoint = storage.ScratchFolder(
            self._spark, self._parent, f"{self._name}-{self.search.n_passes:06d}"
        )
        try:
            write_slabs(checkpoint.path)
            files.write_if_absent(
                files.join_path(checkpoint.path, SEARCH_FILE),
                self.search.to_json().encode(),
            )
            checkpoint, self._latest = self._latest, checkpoint
        finally:
            if checkpoint:
                checkpoint.remove()

    def __exit__(self, kind: type[BaseException] | None, *_: object) -> None:
        if self._latest and kind in (None, NotConverged):
            self._latest.remove()


def read_slab(folder: str, slab_index: int) -> Slab:
    """Read a slab from a checkpoint."""
    return Slab(
        np.frombuffer(files.read_bytes(_slab_path(folder, slab_index)), "<f8")
        .reshape(N_VECTORS, -1)
        .copy()
    )


def write_slab(folder: str, slab_index: int, slab: Slab) -> None:
    """Write a slab to a checkpoint, unless a previous task attempt already wrote it."""
    files.write_if_absent(
        _slab_path(folder, slab_index), slab.vectors.astype("<f8", copy=False).data
    )


def _slab_path(folder: str, slab_index: int) -> str:
    return files.join_path(folder, f"slab-{slab_index:06d}.bin")
