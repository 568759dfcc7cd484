"""Roll up measures over a parent-child hierarchy of any depth, which may contain cycles."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cratemart.functions.numbers import zero_if_null
from cratemart.operators.lookup import lookup
from cratemart.sources.scratch import materialize


def roll_up(
    nodes: DataFrame, id_col: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add `root_id`, `depth`, `in_ring` and, for each non-null measure, `team_<measure>`.

    `team_<measure>` is the total over a node and all its descendants. A node whose parent is null
    or unknown is a root. Nodes whose ancestor chain enters a cycle have a null root and depth.
    Members of a cycle are flagged by `in_ring` and share the same totals.

    Uses pointer doubling: each iteration doubles the distance covered towards both ancestors and
    descendants, so a chain of a million edges takes about twenty iterations of one row per node.
    """
    total_cols = [f"team_{measure}" for measure in measures]
    parents = nodes.select(F.col(id_col).alias(parent_col), F.col(id_col).alias("_hop"))
    node_id = F.col(id_col)
    initial_cols = {"root_id": node_id, "depth": F.lit(0), "_lowest": node_id}
    initial_cols |= {
        name: F.col(measure) for name, measure in zip(total_cols, measures)
    }
    state = materialize(lookup(nodes, parents, parent_col).withColumns(initial_cols))

    prev_reached = None
    for iteration in itertools.count():
        observation = Observation()
        state = materialize(
            _pointer_doubling_step(state, id_col, total_cols, 2**iteration).observe(
                observation,
                F.count("_hop").alias("climbing"),
                F.count_if("_reached").alias("reached"),
                F.count_if(F.col("_reached") & F.col("_relabelled")).alias(
                    "relabelled"
                ),
            )
        )
        metrics = observation.get
        # Once the set of reached nodes stops shrinking, it contains exactly the cycle members.
        cycles_converged = (
            metrics["reached"] == prev_reached and metrics["relabelled"] == 0
        )
        if metrics["climbing"] == 0 or cycles_converged:
            break
        prev_reached = metrics["reached"]

    has_root = F.col("_hop").isNull()
    in_cycle = F.col("_reached") & ~has_root
    cycle_totals = (
        state.where(~has_root)
        .groupBy("_ring")
        .agg(
            *(
                F.sum(measure).alias(f"_ring_{name}")
                for name, measure in zip(total_cols, measures)
            )
        )
    )
    # Nodes outside cycles join on their own id, which matches nothing and avoids join key skew.
    labelled_df = state.withColumn(
        "_ring", F.when(in_cycle, F.col("_ring")).otherwise(node_id)
    )
    return lookup(labelled_df, cycle_totals, "_ring").select(
        *nodes.columns,
        F.when(has_root, F.col("root_id")).alias("root_id"),
        F.when(has_root, F.col("depth")).cast("int").alias("depth"),
        in_cycle.alias("in_ring"),
        *(F.coalesce(f"_ring_{name}", name).alias(name) for name in total_cols),
    )


def _pointer_doubling_step(
    state: DataFrame, id_col: str, total_cols: Sequence[str], span: int
) -> DataFrame:
    """Extend each node's state from a distance of `span` edges to twice that distance.

    `_hop` is the ancestor exactly `span` edges up, if any. Among the nodes on the path before it,
    `root_id` is the last, at `depth`, and `_lowest` is the minimum id, which becomes the cycle
    label. The totals cover the descendants fewer than `span` edges down.
    """
    ancestor_state = F.struct("_hop", "root_id", "depth", "_lowest").alias("_above")
    ancestors = state.select(F.col(id_col).alias("_via"), ancestor_state)
    descendants = (
        state.dropna(subset="_hop")
        .groupBy(F.col("_hop").alias(id_col))
        .agg(
            F.struct(*(F.sum(name).alias(name) for name in total_cols)).alias("_below")
        )
    )
    # Nodes with no further ancestor join to themselves, to avoid skew on a null join key.
    joined_df = lookup(
        state.withColumn("_via", F.coalesce("_hop", id_col)), ancestors, "_via"
    )
    has_ancestor = F.col("_hop").isNotNull()
    updates = {
        "_hop": F.col("_above._hop"),
        "root_id": F.col("_above.root_id"),
        "depth": F.col("_above.depth")
        + F.when(has_ancestor, span).otherwise(0).cast("bigint"),
        "_lowest": F.least("_lowest", "_above._lowest"),
        "_relabelled": F.col("_above._lowest") < F.col("_lowest"),
        "_ring": F.col("_above._lowest"),
        "_reached": F.col("_below").isNotNull(),
    }
    updates |= {
        name: F.col(name) + zero_if_null(F.col("_below")[name]) for name in total_cols
    }
    return (
        lookup(joined_df, descendants, id_col)
        .withColumns(updates)
        .drop("_via", "_above", "_below")
    )
