"""Step through many sequences of different lengths at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def steps(lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of sequences by falling length, and the flat positions of each time step.

    Sequences lie behind one another in flat arrays. Step ``t`` holds the position of
    item ``t`` of every sequence that has one; its sequences are the first ones of
    the order, so state arrays shrink from the end as sequences run out.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    alive = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), side="right")
    return order, [starts[:n] + t for t, n in enumerate(alive.tolist())]


def chunks(items: list, sizes: list[int], most: int) -> Iterator[list]:
    """``items`` in order, in lists whose sizes add up to at most ``most`` (or one item)."""
    own, total = [], 0
    for item, size in zip(items, sizes):
        if own and total + size > most:
            yield own
            own, total = [], 0
        own.append(item)
        total += size
    if own:
        yield own
