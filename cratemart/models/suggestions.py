"""Product recommendations per outlet, using collaborative filtering on purchase baskets.

Uses EASE, the closed-form linear model from Steck, "Embarrassingly Shallow Autoencoders for Sparse
Data" (2019), which regresses each product on all the others. Training takes a single pass over the
baskets, and the model size depends only on the catalogue size.
"""

from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.operators.dedupe import Rows
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.policy import CLOSING_DAY
from cratemart.sources.literal import collect_bounded, create_literal_df
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize

DEFAULT_SUGGESTION_COUNT = 5

# The catalogue is maintained manually. The job fails if more distinct products than this were sold,
# because the model would take over 128 MB per task.
MAX_PRODUCTS = 4000

# The ridge penalty, as a multiple of the mean sum of squares per product.
_RIDGE_PENALTY = 2.0

# Scale factors for quantising baskets and weights to integers. This makes all sums exact, so the
# recommendations don't depend on row order or partitioning.
_BASKET_SCALE = 2**10
_WEIGHT_SCALE = 2**24


def suggest_products(
    sales: Rows,
    products: DataFrame,
    cutoff: date = date(CLOSING_DAY.year, 1, 1),
    top_k: int = DEFAULT_SUGGESTION_COUNT,
) -> DataFrame:
    """Recommend each outlet's top products among those only other outlets bought before `cutoff`."""
    ratings = materialize(
        sales.where(F.col("outlet_id").isNotNull() & (F.col("sale_date") < cutoff))
        .select("outlet_id", "sku")
        .groupBy("outlet_id", "sku")
        .agg(F.log1p(F.count("*")).alias("liking"))
        .join(products.select("sku"), "sku")
    )
    skus = sorted(
        row.sku for row in collect_bounded(ratings[["sku"]].distinct(), MAX_PRODUCTS)
    )
    item_index = create_literal_df(
        products.sparkSession, enumerate(skus), "item int, sku string"
    )
    baskets = materialize(
        ratings.join(item_index, "sku")
        .groupBy("outlet_id")
        .agg(F.collect_list(F.struct("item", "liking")).alias("basket"))
        .selectExpr("outlet_id", "basket.item AS items", "basket.liking AS likings")
    )
    return (
        _recommend_new_items(baskets, len(skus), top_k)
        .select("outlet_id", F.posexplode("picks").alias("place", "item"))
        .join(item_index, "item")
        .select("outlet_id", (F.col("place") + 1).alias("suggestion_rank"), "sku")
    )


def _make_densifier(num_items: int) -> Callable[[pd.Series, pd.Series], np.ndarray]:
    # Nested functions are pickled by value, so the executors don't need this package installed.
    def densify(items: pd.Series, ratings: pd.Series) -> np.ndarray:
        """Convert baskets to dense rows of equal L2 norm, so all outlets carry the same weight."""
        matrix = np.zeros((len(items), num_items))
        row_indices = np.repeat(np.arange(len(items)), items.map(len))
        matrix[row_indices, np.concatenate(items.values)] = np.concatenate(
            ratings.values
        )
        return np.ceil(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True) * _BASKET_SCALE
        )

    return densify


def _gram_matrix(baskets: DataFrame, num_items: int) -> np.ndarray:
    """Compute the item-item Gram matrix by summing the partial matrices of all partitions."""
    densify = _make_densifier(num_items)

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros(num_items * num_items, dtype=np.int64)
        for batch in batches:
            matrix = densify(batch["items"], batch["likings"])
            gram += (matrix.T @ matrix).astype(np.int64).ravel()
        yield pd.DataFrame({"cell": np.flatnonzero(gram), "value": gram[gram != 0]})

    partial_sums = baskets.mapInPandas(
        compute_partial_gram, "cell bigint, value bigint"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((num_items, num_items))
    gram.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return gram


def _recommend_new_items(baskets: DataFrame, num_items: int, top_k: int) -> DataFrame:
    densify = _make_densifier(num_items)
    gram = _gram_matrix(baskets, num_items)
    has_sales = gram.diagonal() > 0
    penalty = (
        _RIDGE_PENALTY * gram.diagonal()[has_sales].mean() if has_sales.any() else 1
    )
    precision = np.linalg.inv(gram + penalty * np.eye(num_items))
    # weights[i, j] is the weight of product i in predicting product j.
    weights = np.rint(
        (np.eye(num_items) - precision / precision.diagonal()) * _WEIGHT_SCALE
    )

    @F.pandas_udf("array<int>")
    def select_top_items(items: pd.Series, ratings: pd.Series) -> pd.Series:
        matrix = densify(items, ratings)
        is_candidate = has_sales & (matrix == 0)
        scores = np.where(is_candidate, matrix @ weights, -np.inf)
        top_items = np.argsort(-scores, axis=1, kind="stable")[:, :top_k].astype(
            np.int32
        )
        return pd.Series(
            [row[:limit] for row, limit in zip(top_items, is_candidate.sum(axis=1))]
        )

    return baskets.select(
        "outlet_id", select_top_items("items", "likings").alias("picks")
    )


def outlet_product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products for sellers to offer each customer, based on similar customers."""
    raw = RawTables(spark, data_dir)
    return suggest_products(stage_valid_sales(raw.invoice_lines), raw.products)
