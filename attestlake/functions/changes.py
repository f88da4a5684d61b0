"""Change points of a series of counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Costs closer than this share of them are equal but for rounding.
_ROUNDING = 1e-10


def change_points(active: Sequence[int], counts: Sequence[int], n: int) -> list[int]:
    """Where a series of ``n`` counts is cut so that its stretches are steadiest.

    Only the places ``active`` (ascending) have ``counts`` above zero. The cuts
    minimise the sum of s * ln(length / s) over the stretches, s being what a
    stretch holds, plus 2 * ln(n) for each cut: what it takes to tell each
    stretch's events at its own steady rate. Of equally good ways, the one with
    the fewest cuts counts, then the one with the earliest.

    Within a stretch of zeros the cost is least at one of its ends, so only
    places next to a count are tried. One that is beaten by more than a cut
    costs can't become best later, and is tried no more.
    """
    active, counts = np.asarray(active, np.int64), np.asarray(counts, np.float64)
    places = np.unique(np.concatenate([[0], active, active + 1, [n]]))
    held = np.concatenate([[0.0], np.cumsum(counts)])[np.searchsorted(active, places)]
    penalty = 2 * np.log(n)
    best = np.zeros(len(places))
    cuts: list[tuple[int, ...]] = [()] * len(places)
    tried = np.array([0])
    for j in range(1, len(places)):
        s, length = held[j] - held[tried], places[j] - places[tried]
        with np.errstate(divide="ignore", invalid="ignore"):
            stretch = np.where(s > 0, s * np.log(length / s), 0.0)
        costs = best[tried] + stretch + np.where(tried > 0, penalty, 0.0)
        least = costs.min()
        margin = _ROUNDING * max(1.0, abs(least), held[j])
        equal = tried[costs <= least + margin]
        ways = [cuts[i] + ((int(places[i]),) if i else ()) for i in equal]
        cuts[j] = min(ways, key=lambda way: (len(way), way))
        best[j] = least
        tried = np.append(tried[best[tried] + stretch <= least + penalty + margin], j)
    return list(cuts[-1])
