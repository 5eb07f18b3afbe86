"""A linear support vector machine for hashed sparse features.

Fits by dual coordinate descent: one dual variable per row is solved exactly
in turn while the weight vector is kept up to date. It runs on bounded
samples; the weights are then applied to all rows inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass
class Rows:
    """Sparse rows: ``cells`` and ``values`` of row i lie between ``bounds[i]`` and ``bounds[i + 1]``."""

    labels: list
    bounds: np.ndarray
    cells: np.ndarray
    values: np.ndarray

    def row(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[i], self.bounds[i + 1])
        return self.cells[span], self.values[span]


def gather_rows(features: DataFrame) -> Rows:
    """Bring a bounded sample (label, cells array<int>, values array<float>) to the fitting process."""
    table: pa.Table = features.select("label", "cells", "values").toArrow().combine_chunks()
    if not table.num_rows:
        return Rows([], np.zeros(1, np.int64), np.empty(0, np.int32), np.empty(0, np.float32))
    cells = table.column("cells").combine_chunks()
    cells = cells.chunk(0) if isinstance(cells, pa.ChunkedArray) else cells
    values = table.column("values").combine_chunks()
    values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
    bounds = np.concatenate(([0], np.cumsum(cells.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
    return Rows(table.column("label").to_pylist(), bounds, cells.flatten().to_numpy(), values.flatten().to_numpy())


def fit(rows: Rows, chosen: np.ndarray, positive: np.ndarray, n_cells: int, cost: float = 1.0,
        epochs: int = 12, seed: int = 7) -> np.ndarray:
    """Weights (``n_cells`` and a bias) that separate the chosen rows by hinge loss.

    ``positive`` says for each chosen row whether it belongs to the positive
    class; both classes weigh the same in total.
    """
    weights = np.zeros(n_cells + 1)
    if not len(chosen) or positive.all() or not positive.any():
        weights[-1] = 1.0 if len(chosen) and positive.all() else -1.0
        return weights
    sign = np.where(positive, 1.0, -1.0)
    limit = cost * np.where(positive, 0.5 / positive.mean(), 0.5 / (1 - positive.mean()))
    square = np.array([1.0 + float(np.square(rows.row(i)[1], dtype=np.float64).sum()) for i in chosen])
    dual, order = np.zeros(len(chosen)), np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for k in order.permutation(len(chosen)):
            cells, values = rows.row(chosen[k])
            slope = sign[k] * (weights[cells] @ values + weights[-1]) - 1.0
            new = min(max(dual[k] - slope / square[k], 0.0), limit[k])
            if step := (new - dual[k]) * sign[k]:
                weights[cells] += step * values
                weights[-1] += step
                moved = max(moved, abs(step))
                dual[k] = new
        if moved < 1e-3:
            break
    return weights


def margins(rows: Rows, chosen: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.array([weights[rows.row(i)[0]] @ rows.row(i)[1] + weights[-1] for i in chosen])


def calibrate(margin: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities."""
    slope, shift = 1.0, 0.0
    target = np.where(positive, (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
        spread = p * (1 - p) + 1e-9
        gradient = np.array([((p - target) * margin).sum() + 1e-3 * slope, (p - target).sum()])
        curve = np.array([[(spread * margin**2).sum() + 1e-3, (spread * margin).sum()],
                          [(spread * margin).sum(), spread.sum() + 1e-3]])
        step = np.linalg.solve(curve, gradient)
        step *= min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        slope, shift = slope - step[0], shift - step[1]
        if np.abs(step).max() < 1e-6:
            break
    return max(float(slope), 1e-3), float(shift)
