"""Sums of row weights by tree node and column code, on which trees choose their splits."""

from __future__ import annotations

import math

import numpy as np

# Columns are counted together while their codes have at most this many combinations.
COMBINED_CODES = 1024


def column_groups(widths: list[int], most: int = COMBINED_CODES) -> list[list[int]]:
    """Neighbouring columns that one count covers; a column with more codes than that stays alone."""
    groups, size = [], math.inf
    for column, width in enumerate(widths):
        if size * width <= most:
            groups[-1].append(column)
            size *= width
        else:
            groups.append([column])
            size = width
    return groups


def group_sums(codes: list[np.ndarray], widths: list[int], groups: list[list[int]], node: np.ndarray, nodes: int,
               held: list[np.ndarray | None]) -> list[np.ndarray]:
    """Sums of each of ``held`` (None: the number of rows) by node and the codes of each group's columns.

    Rows whose node is ``nodes`` are left out.
    """
    out = []
    for columns in groups:
        shape = [widths[c] for c in columns]
        size = math.prod(shape)
        place = node.astype("u2" if (nodes + 1) * size <= 1 << 16 else "i8")
        for column, width in zip(columns, shape):
            place *= width
            place += codes[column].astype(place.dtype, copy=False)
        place = place.astype("i8")
        sums = [np.bincount(place, weights, (nodes + 1) * size)[:nodes * size] for weights in held]
        out.append(np.array(sums, "f8").reshape(len(held), nodes, size))
    return out


def column_sums(sums: list[np.ndarray], widths: list[int], groups: list[list[int]]) -> np.ndarray:
    """The groups' sums by node and code of each column, all columns side by side."""
    def apart(held: np.ndarray, shape: list[int]) -> list[np.ndarray]:
        if len(shape) == 1:
            return [held]
        half = len(shape) // 2
        halves = held.reshape(*held.shape[:2], math.prod(shape[:half]), -1)
        return apart(halves.sum(3), shape[:half]) + apart(halves.sum(2), shape[half:])

    return np.concatenate([part for held, columns in zip(sums, groups) for part in apart(held, [widths[c] for c in columns])], 2)
