"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterator

import numpy as np


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive runs whose `sizes`, without that of the last item, stay below `limit`."""
    cuts = (np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1).tolist()
    return map(slice, [0, *cuts], [*cuts, len(sizes)])


def compute_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these `sizes` start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
