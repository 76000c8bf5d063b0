"""Per-partition solver for greedy closest-first matching on a segment of a timeline.

The greedy algorithm always matches two rows that are mutual nearest neighbours. Following the
nearest-neighbour chain from any row leads to such a pair, so no candidate list is needed.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daytally.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

UNMATCHED, UNSETTLED = -1, -2


class _UnmatchedRows:
    """The rows of one side that are not yet matched, sorted by time and row id."""

    def __init__(self, rows: list[int], times: list[int], row_ids: list[int]):
        self._rows = rows
        self._times = [times[row] for row in rows]
        self._row_ids = row_ids
        self._next: dict[int, int] = {}
        self._previous: dict[int, int] = {}

    def best_for(self, time: int, reach: int) -> int | None:
        index = bisect_left(self._times, time)
        indices = [_find_next_unmatched(self._next, index)]
        if (previous_index := _find_next_unmatched(self._previous, index - 1)) >= 0:
            indices.append(
                _find_next_unmatched(
                    self._next, bisect_left(self._times, self._times[previous_index])
                )
            )
        candidates = [
            (gap, self._row_ids[self._rows[index]], self._rows[index])
            for index in indices
            if index < len(self._rows)
            and (gap := abs(self._times[index] - time)) <= reach
        ]
        return min(candidates)[-1] if candidates else None

    def remove(self, row: int) -> None:
        index = bisect_left(self._rows, row)
        self._next[index], self._previous[index] = index + 1, index - 1


def _find_next_unmatched(skip_pointers: dict[int, int], index: int) -> int:
    while index in skip_pointers:
        next_index = skip_pointers[index]
        skip_pointers[index] = skip_pointers.get(next_index, next_index)
        index = next_index
    return index


def find_partners(
    times: list[int],
    sides: list[bool],
    row_ids: list[int],
    sentinel_flags: list[bool],
    reach: int,
) -> list[int]:
    """Return each row's partner index, or ``UNMATCHED``, for rows sorted by time and row id.

    A sentinel represents rows outside this task. Any row whose result depends on a sentinel is
    marked ``UNSETTLED``.
    """
    unmatched_by_side = [
        _UnmatchedRows(
            [row for row, row_side in enumerate(sides) if row_side == side],
            times,
            row_ids,
        )
        for side in (False, True)
    ]
    partners = [UNSETTLED if is_sentinel else None for is_sentinel in sentinel_flags]
    for start in range(len(times)):
        chain = [start]
        while chain:
            row = chain[-1]
            if partners[row] is not None:
                chain.pop()
            elif (
                nearest := unmatched_by_side[not sides[row]].best_for(times[row], reach)
            ) is None:
                partners[row] = UNMATCHED
            elif partners[nearest] == UNSETTLED:
                partners[row] = UNSETTLED
            elif len(chain) > 1 and nearest == chain[-2]:
                partners[row], partners[nearest] = nearest, row
                unmatched_by_side[sides[row]].remove(row)
                unmatched_by_side[sides[nearest]].remove(nearest)
            else:
                chain.append(nearest)
    return partners


def solve_partition(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], reach: int
) -> Iterator[pa.RecordBatch]:
    """Match a sorted partition, buffering only the unfinished segment between batches.

    A segment ends when the keys change or the time gap exceeds ``reach``.
    """
    rows = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        rows = batch_table if rows is None else pa.concat_tables([rows, batch_table])
        deltas = _compute_time_deltas(rows, keys, reach)
        last_boundary = np.flatnonzero(deltas > reach)[-1]
        yield from _solve(rows[:last_boundary], deltas[:last_boundary], reach)
        rows = rows[last_boundary:]
    if rows is not None:
        yield from _solve(rows, _compute_time_deltas(rows, keys, reach), reach)


def _compute_time_deltas(rows: pa.Table, keys: Sequence[str], reach: int) -> np.ndarray:
    """Return the seconds since the previous row, or ``reach + 1`` at the start of each group."""
    deltas = np.diff(rows["second"].to_numpy())
    for key in keys:
        deltas[pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy()] = reach + 1
    return np.insert(deltas, 0, reach + 1)


def _solve(rows: pa.Table, deltas: np.ndarray, reach: int) -> list[pa.RecordBatch]:
    sides, row_ids, sentinel_flags = (
        rows[name].to_numpy() for name in ("is_pos", "row_id", "stand_in")
    )
    partners = np.full(len(deltas), UNMATCHED)

    # Fast path: most segments have one row, or one row per side, and need no search.
    starts = np.flatnonzero(deltas > reach)
    sizes = np.diff(starts, append=len(deltas))
    is_trivial = (
        (sizes <= 2) & ~sentinel_flags[starts] & ~sentinel_flags[starts + sizes - 1]
    )
    pair_starts = starts[is_trivial & (sides[starts] != sides[starts + sizes - 1])]
    partners[pair_starts], partners[pair_starts + 1] = pair_starts + 1, pair_starts

    search_indices = np.flatnonzero(np.repeat(~is_trivial, sizes))
    columns = (
        column[search_indices].tolist()
        for column in (deltas.cumsum(), sides, row_ids, sentinel_flags)
    )
    local_partners = np.array(find_partners(*columns, reach), dtype=np.int64)
    partners[search_indices] = np.where(
        local_partners < 0, local_partners, search_indices[local_partners.clip(min=0)]
    )

    partner_indices = pa.array(partners, mask=partners < 0)
    return (
        rows.append_column("partner_id", rows["row_id"].take(partner_indices))
        .append_column("partner_second", rows["second"].take(partner_indices))
        .append_column("settled", pa.array(partners != UNSETTLED))
        .to_batches()
    )
