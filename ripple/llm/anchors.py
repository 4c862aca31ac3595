"""Content-defined anchors: find equal windows of texts without comparing them all.

Every window of a text picks one of the shorter strings (grams) that lie in it:
the one with the least hash, the first of equal ones. The choice depends on the
window's content alone, so equal windows pick equal grams at equal places. Windows
that follow each other mostly pick the same gram, and form one span. To find
equal windows it is enough to compare spans whose grams are equal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PLACE_BITS = np.uint64(28)


@dataclass
class Spans:
    """Spans of windows: text, first and last window start (in its text), gram start and gram hash."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def spans(grams: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> Spans:
    """Spans of all windows of ``window`` items that lie in one text.

    ``grams[i]`` is the hash of the ``gram`` items from item i; text t has the
    items from ``bounds[t]`` to ``bounds[t + 1]``. Texts together have fewer than
    2**28 items.
    """
    width = window - gram + 1
    least = grams >> PLACE_BITS << PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        covered += step
    lengths = np.maximum(np.diff(bounds) - window + 1, 0)
    text = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - bounds[:-1], lengths)
    chosen = (least[starts] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(starts))[: len(heads)] - 1
    of = text[heads]
    return Spans(of, starts[heads] - bounds[of], starts[tails] - bounds[of], chosen[heads] - bounds[of], grams[chosen[heads]])
