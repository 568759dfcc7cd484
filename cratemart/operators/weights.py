"""Weight normalisation and validation."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemart.functions.numbers import total

log = logging.getLogger(__name__)

WEIGHT_DECIMALS = 6


def with_share(
    df: DataFrame, weight_col: str = "weight", output_col: str = "weight_share"
) -> DataFrame:
    """Add each row's share of the total weight, or null if the weight is null or the total is 0."""
    return df.withColumn(
        output_col, F.try_divide(weight_col, df.agg(F.sum(weight_col)).scalar())
    )


def check_weights_sum_to_one(
    df: DataFrame, label: str, tolerance: float = 0.02, weight_col: str = "weight"
) -> bool:
    """Return whether the weights sum to 1 within `tolerance`, and log a warning if not."""
    weight_sum = df.agg(total(weight_col)).first()[0]
    is_valid = round(abs(weight_sum - 1), WEIGHT_DECIMALS) <= tolerance
    if not is_valid:
        log.warning("the weights of %s sum to %.6f instead of 1", label, weight_sum)
    return is_valid
