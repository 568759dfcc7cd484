"""Iterative proportional fitting (raking): scaling a table's cells to match target marginals."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# The dimensions are small master lists, so more cells than this indicates invalid input.
MAX_CELLS = 1_000_000

# The fit has converged when the relative spread of an iteration's scale factors is below this.
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1_000_000


def rake(cells: DataFrame, share_col: str, weight_cols: Mapping[str, str]) -> DataFrame:
    """Scale each cell's positive `share_col` by one factor per category of each dimension.

    `weight_cols` maps each dimension's key column to the column of positive category weights.
    In the result, the cells of a category sum to its normalised weight, and all cells sum to 1.
    """
    arrow_table = cells.limit(MAX_CELLS + 1).toArrow()
    if arrow_table.num_rows > MAX_CELLS:
        raise ValueError(f"expected at most {MAX_CELLS} cells")
    if arrow_table.num_rows == 0:
        return cells
    arrow_table = arrow_table.sort_by([(key, "ascending") for key in weight_cols])
    shares = _fit_shares(arrow_table, share_col, weight_cols)
    fitted = arrow_table.set_column(cells.columns.index(share_col), share_col, shares)
    return cells.sparkSession.createDataFrame(fitted, cells.schema)


def _fit_shares(
    cells: pa.Table, share_col: str, weight_cols: Mapping[str, str]
) -> pa.Array:
    shares = cells[share_col].to_numpy()
    category_ids = {
        key: np.unique(cells[key].to_numpy(), return_inverse=True)[1]
        for key in weight_cols
    }
    for _ in range(_MAX_ITERATIONS):
        for key, weight_col in weight_cols.items():
            factors = (
                cells[weight_col].to_numpy()
                / np.bincount(category_ids[key], shares)[category_ids[key]]
            )
            shares = shares * factors
        if factors.max() / factors.min() - 1 < _TOLERANCE:
            return pa.array(shares / shares.sum())
    raise ArithmeticError(f"the shares did not settle in {_MAX_ITERATIONS} sweeps")
