"""Each device's first line among the rows of a Python worker.

Kept in its own small module, which is pickled by value, so Python workers
run it without importing the rest of the package.
"""

from __future__ import annotations

import pandas as pd

FORWARDED_FIELDS = ["device_id", "seq", "line", "province", "city", "logged_at"]
ROWS_OUT = 10_000


def _first_lines(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values("seq", kind="stable").drop_duplicates("device_id")[FORWARDED_FIELDS]


def first_line_per_batch(batches):
    """Keep each device's smallest-seq line of every Arrow batch (a map-side combine).

    Runs before the shuffle by device, so a device with many lines sends one
    row per batch. Nothing is kept between batches.
    """
    for rows in batches:
        if len(rows):
            yield _first_lines(rows)


def first_line_per_partition(batches):
    """Keep each device's smallest-seq line of a whole partition.

    Runs after the shuffle by device, so each device comes out once. Lines that
    can't be first are dropped as soon as they may outnumber the devices.
    """
    kept, devices, waiting = [], 0, 0
    for rows in batches:
        kept.append(rows)
        waiting += len(rows)
        if waiting > max(devices, ROWS_OUT):
            kept = [_first_lines(pd.concat(kept))]
            devices, waiting = len(kept[0]), 0
    if kept:
        first = _first_lines(pd.concat(kept))
        for at in range(0, len(first), ROWS_OUT):
            yield first.iloc[at : at + ROWS_OUT]
