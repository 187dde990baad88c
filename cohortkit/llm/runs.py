"""Reading sorted rows in Python group by group, whole groups at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Columns of sorted integer rows, and where each group starts; the end comes last.

    Rows belong together if their first `n_keys` columns are equal. A group that
    goes on in the next batch is held back until it is whole.
    """
    held: list[np.ndarray] = []
    for batch in batches:
        new = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        held = [np.concatenate(pair) for pair in zip(held, new, strict=True)] if held else new
        starts = run_starts(held[:n_keys])
        if len(starts) > 2:
            yield [column[: starts[-2]] for column in held], starts[:-1]
            held = [column[starts[-2] :] for column in held]
    if held and len(held[0]):
        yield held, run_starts(held[:n_keys])


def run_starts(keys: list[np.ndarray]) -> np.ndarray:
    """First row of each run of equal keys, and the number of rows."""
    changes = np.zeros(max(0, len(keys[0]) - 1), bool)
    for key in keys:
        changes |= key[1:] != key[:-1]
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(keys[0])]])
