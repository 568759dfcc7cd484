"""Chosen Path candidate search (Christiani, Pagh and Sivertsen, 2018), one Spark job per level.

Each tree node samples MinHash sketch positions independently for each branch. Documents with the
same tokens at those positions go to the same child node. A path terminates in one of three ways:

- A singleton node is dropped, since its document has no candidates on that path.
- A small node becomes a leaf, whose sketches are compared pairwise.
- A large node that is not much smaller than its parent is a dense cluster of similar documents.
  Branching would only replicate them, so they are emitted as a single candidate group.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemart.llm.frames import hash_bucket, split_by_bitmap_filter, with_group_totals
from cratemart.llm.shingles import SKETCH_TOKENS, label_components, sketch_matrix
from cratemart.llm.tokens import hash_combine
from cratemart.sources.scratch import materialize

# A branching node holds at most a third of its parent's documents, which bounds the tree depth.
_MAX_DEPTH = 24
_MAX_TREES = 200


@dataclass(frozen=True)
class Forest:
    """Search parameters: the forest's shape and the minimum matching tokens for a leaf pair."""

    trees: int
    branches: int
    tokens_per_branch: int
    min_agreement: int

    @classmethod
    def reaching(cls, recall: float, threshold: float) -> "Forest":
        """Return the smallest forest that finds a pair at the threshold with probability `recall`.

        A pair's shared paths form a branching process, whose extinction probability is computed at
        the maximum depth. Recall is much higher for pairs that are more similar or that reach a
        common leaf early.
        """
        if not 0 < threshold <= 1 or not 0 < recall < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        tokens_per_branch = max(
            [1, *(count for count in range(1, 17) if threshold**count >= 0.5)]
        )
        branches = max(3, math.ceil(1.5 / threshold**tokens_per_branch))
        n = SKETCH_TOKENS
        agreement_pmf = np.array(
            [
                math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
                for k in range(n + 1)
            ]
        )
        min_agreement = int(
            np.searchsorted(np.cumsum(agreement_pmf), (1 - recall) / 1000)
        )

        collision_prob = (np.arange(n + 1) / n) ** tokens_per_branch
        miss_prob = np.zeros(n + 1)
        for _ in range(_MAX_DEPTH):
            miss_prob = (1 - collision_prob + collision_prob * miss_prob) ** branches
        miss_prob[:min_agreement] = 1
        for trees in range(1, _MAX_TREES + 1):
            if agreement_pmf @ miss_prob**trees <= 1 - recall:
                return cls(trees, branches, tokens_per_branch, min_agreement)
        raise ValueError(f"sketches of {n} tokens can't promise a recall of {recall}")


def find_candidate_groups(
    sketches: DataFrame, forest: Forest, leaf_size: int
) -> DataFrame:
    """Return (`group`, `doc_id`) rows such that similar documents share at least one group."""
    roots = sketches.withColumns({"node": F.lit(0), "size": F.lit(math.inf)})
    frontier = _assign_child_nodes(
        roots, forest.trees * forest.branches, forest.tokens_per_branch
    )
    is_leaf = F.col("size") <= leaf_size
    is_dense = ~is_leaf & (F.col("size") * forest.branches > F.col("parent_size"))

    levels = [_drop_singleton_nodes(frontier)]
    # Most documents are already singletons on every path, so their sketches can be pruned.
    sketches = materialize(
        split_by_bitmap_filter(sketches, F.col("doc_id"), levels[0].select("doc_id"))[0]
    )
    while not (branching := levels[-1].where(~is_leaf & ~is_dense)).isEmpty():
        parents = branching.join(sketches, "doc_id")
        levels.append(
            _drop_singleton_nodes(
                _assign_child_nodes(parents, forest.branches, forest.tokens_per_branch)
            )
        )

    nodes = reduce(DataFrame.unionByName, levels)
    dense_groups = nodes.where(is_dense).select(F.col("node").alias("group"), "doc_id")
    return dense_groups.unionByName(
        _compare_leaves(nodes.where(is_leaf), sketches, forest)
    )


def _drop_singleton_nodes(frontier: DataFrame) -> DataFrame:
    with_sizes = with_group_totals(
        frontier, ["node"], "doc_id", F.count("*").alias("size")
    )
    return materialize(with_sizes.where("size > 1"))


def _assign_child_nodes(
    parents: DataFrame, branches: int, tokens_per_branch: int
) -> DataFrame:
    """Assign each document to one child per branch of its `node`, based on its `sketch`."""

    def sample_token(index: int) -> Column:
        position = hash_bucket(SKETCH_TOKENS, "node", "branch", F.lit(index)).cast(
            "int"
        )
        return F.substring("sketch", 2 * position + 1, F.lit(2))

    return parents.withColumn("branch", F.explode(F.lit(list(range(branches))))).select(
        "doc_id",
        F.xxhash64(
            "node", "branch", *map(sample_token, range(tokens_per_branch))
        ).alias("node"),
        F.col("size").cast("double").alias("parent_size"),
    )


def _compare_leaves(
    leaves: DataFrame, sketches: DataFrame, forest: Forest
) -> DataFrame:
    """Deduplicate leaves by membership, then split each into groups of similar sketches."""

    def cluster_leaf(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by([("doc_id", "ascending"), ("sketch", "ascending")])
        tokens = sketch_matrix(leaf["sketch"])
        labels = label_components(
            (tokens[:, None] == tokens).sum(axis=2) >= forest.min_agreement
        )
        groups = hash_combine(leaf["leaf"].to_numpy(), labels).view(np.int64)
        has_match = np.bincount(labels)[labels] > 1
        return pa.table({"group": groups, "doc_id": leaf["doc_id"]}).filter(has_match)

    members = leaves.groupBy("node").agg(
        F.sort_array(F.collect_set("doc_id")).alias("members")
    )
    distinct_leaves = (
        members.select("members").distinct().withColumn("leaf", F.xxhash64("members"))
    )
    leaf_docs = distinct_leaves.select("leaf", F.explode("members").alias("doc_id"))
    with_sketches = leaf_docs.join(sketches, "doc_id")
    id_type = sketches.schema["doc_id"].dataType.simpleString()
    return with_sketches.groupBy("leaf").applyInArrow(
        cluster_leaf, f"group long, doc_id {id_type}"
    )
