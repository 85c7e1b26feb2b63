"""Batches small enough for what is made of long texts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

ROWS = 500


def small_batches(batches: Iterator[pd.DataFrame], rows: int = ROWS) -> Iterator[pd.DataFrame]:
    """The same rows in the same order, at most ``rows`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows].reset_index(drop=True)
