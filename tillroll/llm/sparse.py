"""Sparse feature matrices that the classifiers exchange between NumPy and Spark."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

FEATURES_TYPE = "struct<columns:array<int>,values:array<float>>"


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> SparseRows:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        cells, counts = np.unique(
            (rows << 32) | columns.astype(np.int64), return_counts=True
        )
        offsets = np.searchsorted(cells, np.arange(n_rows + 1) << 32)
        return cls(offsets, cells.astype(np.int32), counts.astype(np.float32))

    @classmethod
    def from_arrow(cls, table: pa.Table) -> SparseRows:
        """Build a matrix from an Arrow table that has the ``FEATURES_TYPE`` fields as columns."""
        columns = table["columns"].combine_chunks()
        values = table["values"].combine_chunks()
        offsets = np.concatenate([[0], np.cumsum(columns.value_lengths().to_numpy())])
        return cls(offsets, columns.flatten().to_numpy(), values.flatten().to_numpy())

    def to_arrow(self) -> pa.StructArray:
        """Convert the rows to an Arrow array of ``FEATURES_TYPE``."""
        offsets = pa.array(self.offsets, pa.int32())
        fields = [
            pa.ListArray.from_arrays(offsets, data)
            for data in (self.columns, self.values)
        ]
        return pa.StructArray.from_arrays(fields, ["columns", "values"])

    @property
    def lengths(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> SparseRows:
        """Return the rows at the given indices, in that order."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        entries = np.repeat(self.offsets[rows] - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        return SparseRows(offsets, self.columns[entries], self.values[entries])

    def extended(self, columns: np.ndarray, values: np.ndarray) -> SparseRows:
        """Return a copy with the entries in ``columns[i]``, ``values[i]`` appended to row ``i``."""
        width = values.shape[1]
        positions = np.repeat(self.offsets[1:], width)
        return SparseRows(
            self.offsets + width * np.arange(len(self.offsets)),
            np.insert(self.columns, positions, columns.ravel()),
            np.insert(self.values, positions, values.ravel()),
        )

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once for every entry in that row."""
        return np.repeat(row_values, self.lengths, axis=0)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        sums = np.zeros(
            (len(self.offsets) - 1, *entry_values.shape[1:]), entry_values.dtype
        )
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            entry_values, self.offsets[:-1][non_empty], axis=0
        )
        return sums


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(logits, np.float64))
