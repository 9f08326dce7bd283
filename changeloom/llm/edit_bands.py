"""Vectorized, banded edit distance check for batches of text pairs."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from changeloom.llm.ragged import RaggedArray


def within_edit_distance(
    shorter: RaggedArray, longer: RaggedArray, max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each row of ``shorter`` is within its ``max_edits`` of that row of ``longer``.

    A path within the threshold stays in a diagonal band of the Levenshtein matrix (Ukkonen, 1985).
    Even and odd diagonals alternately advance by one cell, vectorized across all pairs. Both texts
    get the same padding at each end, which does not affect the distance.
    """
    length_diff = longer.sizes - shorter.sizes
    slack = np.maximum(max_edits - length_diff, 0) // 2
    lower_width = (int(slack.max()) + 1) // 2
    width = lower_width + int((length_diff + slack).max()) // 2 + 1
    max_length = int(longer.sizes.max())
    sentinel_cost = int(max_edits.max()) + 1
    shorter_windows = _sliding_windows(
        _to_padded_columns(shorter, max_length, width)[::-1], width
    )[width - lower_width :][max_length::-1]
    longer_windows = _sliding_windows(
        _to_padded_columns(longer, max_length, width), width
    )[width - lower_width :][:max_length]
    odd_costs, even_costs = (
        (windows != longer_windows).view(np.uint8)
        for windows in (shorter_windows[:-1], shorter_windows[1:])
    )

    initial_costs = np.abs(np.arange(-1, 2 * width + 1) - 2 * lower_width)
    initial_costs[[0, -1]] = sentinel_cost
    initial_costs = initial_costs.astype(
        np.min_scalar_type(sentinel_cost + 2 * width + 2)
    )[:, None]
    odd, even = (
        np.repeat(initial_costs[offset::2], len(length_diff), axis=1)
        for offset in (0, 1)
    )
    odd_views = [part.reshape(-1) for part in (odd[1:], even[:-1], even[1:])]
    even_views = [part.reshape(-1) for part in (even[:-1], odd[:-1], odd[1:])]
    indel_cost = np.ones_like(odd_views[0])
    for costs in zip(odd_costs, even_costs, strict=True):
        for cost, (cells, left, right) in zip(
            costs, (odd_views, even_views), strict=True
        ):
            cells += cost
            np.minimum(cells, np.minimum(left, right) + indel_cost, out=cells)
    end_diagonal = lower_width + length_diff // 2
    pair_indices = np.arange(len(length_diff))
    return (
        np.where(
            length_diff % 2,
            odd[end_diagonal + 1, pair_indices],
            even[end_diagonal, pair_indices],
        )
        <= max_edits
    )


def _sliding_windows(columns: np.ndarray, width: int) -> np.ndarray:
    """Return each window of ``width`` rows as one flat row, the layout NumPy processes fastest."""
    return sliding_window_view(columns.ravel(), width * columns.shape[1])[
        :: columns.shape[1]
    ]


def _to_padded_columns(texts: RaggedArray, length: int, margin: int) -> np.ndarray:
    """Return one column per text, zero-padded to ``length`` plus ``margin`` at each end."""
    columns = np.zeros((length + 2 * margin, len(texts)), texts.values.dtype)
    columns[margin : margin + length].T[
        np.arange(length) < texts.sizes[:, None]
    ] = texts.values
    return columns
