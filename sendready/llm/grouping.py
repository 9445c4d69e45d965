"""Hand whole groups of sorted rows to code that works on data frames."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches that never cut a group of equal ``keys``, from a partition sorted by them.
    A batch's last group waits for the rest of its rows."""
    held = None
    for batch in batches:
        rows = pd.concat([held, batch], ignore_index=True)
        last = (rows[keys] == rows[keys].iloc[-1:].to_numpy()).all(axis=1)
        held = rows[last]
        if not last.all():
            yield rows[~last]
    if held is not None and len(held):
        yield held
