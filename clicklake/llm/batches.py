"""Arrow batches of sorted partitions, taken apart into whole groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column from flat values and the length of each row's list."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def binaries(parts: list[np.ndarray]) -> pa.Array:
    """A binary column with the bytes of one array per row."""
    return pa.array([p.tobytes() for p in parts], pa.binary())


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables holding whole groups of ``key`` each, from batches sorted by it;
    a group that runs over several batches stays together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def by_size(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``size`` bytes of ``column``,
    so that a task's memory doesn't depend on how long texts are on average."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        for start, end in zip(bounds(part)[:-1].tolist(), bounds(part)[1:].tolist(), strict=True):
            yield batch.slice(start, end - start)


def bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, with the end as a last entry."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)
