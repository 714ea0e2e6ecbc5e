"""Arrow batches of sorted rows, cut only where one group of rows ends and the next begins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def group_starts(table, keys: list[str]) -> np.ndarray:
    """Positions at which any of ``keys`` differs from the row before; the first row counts."""
    import pyarrow.compute as pc

    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        column = table.column(key).combine_chunks()
        differs = pc.not_equal(column.slice(1), column.slice(0, max(len(column) - 1, 0)))
        new[1:] |= differs.to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def whole_groups(batches, keys: list[str], rows: int) -> Iterator:
    """Tables of about ``rows`` rows or more, none of which cuts a group of equal ``keys``.

    The batches come sorted by ``keys``, which hold no nulls.  A table holds
    ``rows`` rows and the rest of one group at most.
    """
    import pyarrow as pa

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n < rows:
            continue
        table = pa.Table.from_batches(held)
        last = int(group_starts(table, keys)[-1])
        if last:
            yield table.slice(0, last)
        held, n = table.slice(last).combine_chunks().to_batches(), table.num_rows - last
    if n:
        yield pa.Table.from_batches(held)
