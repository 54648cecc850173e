"""Partition layout of a permutation index, and the order in which queries probe its regions."""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# A row's cosine similarity to a query can exceed its nearest pivot's by up to about this many
# standard deviations of the cosine similarity between random directions.
_SLACK = 3


class PivotRegions(NamedTuple):
    """Contiguous ranges of cells. A cell is a non-empty set of rows with the same nearest pivot.

    ``cells`` holds each cell's pivot and ``norms`` its maximum vector norm. ``starts`` holds each
    region's first cell and ``shards`` the number of tasks its rows are split across. Every array
    has at most one entry per pivot.
    """

    cells: np.ndarray
    norms: np.ndarray
    starts: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(cls, cell_stats: pa.Table, shard_rows: int) -> Self:
        """Build regions from ``cell, rows, norm``, merging small cells and sharding large ones."""
        cell_stats = cell_stats.sort_by("cell")
        starts = []
        sizes = []
        for cell_index, row_count in enumerate(cell_stats["rows"].to_pylist()):
            if not sizes or sizes[-1] + row_count > shard_rows:
                starts.append(cell_index)
                sizes.append(0)
            sizes[-1] += row_count
        cells = cell_stats["cell"].to_numpy()
        norms = cell_stats["norm"].to_numpy()
        return cls(
            cells, norms, np.array(starts, int), -(-np.array(sizes, int) // shard_rows)
        )

    def of_cells(self) -> np.ndarray:
        """Return the region index of each cell."""
        return (
            np.searchsorted(self.starts, np.arange(len(self.cells)), side="right") - 1
        )

    def routes(self, cosines: np.ndarray, dimensions: int) -> np.ndarray:
        """Return each query's regions in probe order, given its cosine similarities to all pivots.

        A region is probed early if its cosine similarity is high, or if large norms make up for it.
        """
        cell_cosines = cosines[:, self.cells]
        score_bounds = (cell_cosines + _SLACK / math.sqrt(dimensions)) * self.norms
        return np.argsort(
            np.minimum(self._ranks(cell_cosines), self._ranks(score_bounds)),
            kind="stable",
        )

    def _ranks(self, cell_scores: np.ndarray) -> np.ndarray:
        region_scores = np.maximum.reduceat(cell_scores, self.starts, axis=1)
        return np.argsort(np.argsort(-region_scores, kind="stable"))
