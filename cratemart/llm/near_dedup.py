"""Near-duplicate detection: chosen-path search on MinHash sketches, verified on full shingle sets.

Candidate pairs are never materialized. Candidates are clustered around a centre document, and each
cluster is compared in tiles of bounded size that emit at most one edge per document. A cluster that
spans several tiles takes two passes. The first replicates the centre to every tile. Documents
connected to the centre need not be compared with each other, so a large group of near duplicates
takes linear work. The second compares the remaining unmatched documents with the whole cluster.

Pages that share a template but differ too much to be duplicates leave many documents unmatched.
In that case, shingle frequencies within the cluster are used to prune members that cannot have any
edge, and pairs that cannot match each other.
"""

from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratemart.functions.numbers import zero_if_null, total
from cratemart.llm.chosen_path import Forest, find_candidate_groups
from cratemart.llm.components import connected_components
from cratemart.llm.frames import (
    select_id_and_text,
    hash_bucket,
    split_by_bitmap_filter,
    with_group_totals,
    prefiltered_anti_join,
)
from cratemart.llm.shingles import (
    SUMMARY_SCHEMA,
    label_components,
    shingle_lists,
    similarity_adjacency_matrix,
    summarise_shingles,
)
from cratemart.llm.tokens import apply_text_udf
from cratemart.sources.scratch import materialize

# Minimum weight of a text in bytes, which also bounds the number of documents per block.
_MIN_BYTES = 4096


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    leaf_size: int = 250,
    block_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group the documents that are connected by a Jaccard similarity of at least `threshold`.

    Each document is represented by its distinct shingles of `shingle_words` words, split on ASCII
    whitespace with A-Z lowercased; a shorter text is a single shingle. There are no false
    positives, and each true edge is found with probability at least `recall`. `leaf_size` and
    `block_bytes` control task size.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest ID in the
    component) and `kept` (whether the row has that ID). Texts without words match nothing. Rows
    with a null ID also match nothing and are kept. Rows that share an ID are treated as one
    document with the union of their edges.
    """
    forest = Forest.reaching(recall, threshold)
    rows = select_id_and_text(docs, id_col, text_col)
    summary = apply_text_udf(
        lambda texts: summarise_shingles(texts, shingle_words),
        SUMMARY_SCHEMA,
        F.col("text"),
    )
    weight = F.greatest(F.octet_length("text"), F.lit(_MIN_BYTES))
    summaries = rows.select("doc_id", weight.alias("weight"), summary.alias("summary"))
    summaries = materialize(summaries.select("doc_id", "weight", "summary.*"))

    # Deduplicate identical shingle sets so that only the smallest ID enters the search.
    eligible = summaries.where("doc_id IS NOT NULL AND n_shingles > 0")
    hash_groups = with_group_totals(
        eligible, ["set_hash"], "doc_id", F.min("doc_id").alias("root")
    )
    duplicates = materialize(
        hash_groups.where("doc_id > root").select("doc_id", "set_hash", "root")
    )
    is_duplicate = (eligible.doc_id == duplicates.doc_id) & (
        eligible.set_hash == duplicates.set_hash
    )
    representatives = prefiltered_anti_join(
        eligible, eligible.doc_id, duplicates, is_duplicate
    ).select("doc_id", "sketch")

    clusters = _cluster_by_centre(
        materialize(find_candidate_groups(representatives, forest, leaf_size))
    )
    clusters = materialize(
        clusters.join(eligible.select("doc_id", "weight"), "doc_id").distinct()
    )
    texts = materialize(
        split_by_bitmap_filter(rows, F.col("doc_id"), clusters.select("doc_id"))[
            0
        ].distinct()
    )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        return _compare(tiles, texts, shingle_words, exact_threshold)

    centre_results = materialize(
        compare_tiles(_build_centre_tiles(clusters, block_bytes))
    )
    unresolved = _find_unresolved_members(
        centre_results, texts, shingle_words, exact_threshold, block_bytes
    )
    probe_results = compare_tiles(_build_probe_tiles(unresolved, block_bytes))
    edges = [
        df.select("doc_id", "root")
        for df in (duplicates, centre_results, probe_results)
    ]
    components = connected_components(edges[0].union(edges[1]).union(edges[2]))
    return summaries.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Keep one document per near-duplicate group, passing `options` to `find_near_duplicates`."""
    groups = find_near_duplicates(docs, id_col=id_col, **options)
    duplicate_ids = materialize(groups.where("NOT kept").select("doc_id"))
    return prefiltered_anti_join(
        docs, docs[id_col], duplicate_ids, docs[id_col] == duplicate_ids["doc_id"]
    )


def _cluster_by_centre(groups: DataFrame) -> DataFrame:
    """Merge groups that share a `centre`, the member that belongs to the most groups."""
    with_counts = groups.withColumn(
        "groups", F.count("*").over(Window.partitionBy("doc_id"))
    )
    centre = F.max(F.struct("groups", "doc_id"))["doc_id"].alias("centre")
    return with_group_totals(with_counts, ["group"], "doc_id", centre).select(
        "centre", "doc_id"
    )


def _count_blocks(weight: Column, block_bytes: int) -> Column:
    return F.ceil(F.coalesce(F.sum(weight), F.lit(0)) / block_bytes)


def _build_centre_tiles(clusters: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each document to one `tile` of its cluster and replicate the centre to every tile."""
    n_blocks = _count_blocks(F.col("weight"), block_bytes).alias("blocks")
    all_tiles = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_tile = F.array(hash_bucket(F.col("blocks"), "doc_id"))
    tiles = F.when(F.col("doc_id") == F.col("centre"), all_tiles).otherwise(
        assigned_tile
    )
    return with_group_totals(clusters, ["centre"], "doc_id", n_blocks).withColumn(
        "tile", F.explode(tiles)
    )


def _find_unresolved_members(
    centre_results: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    block_bytes: int,
) -> DataFrame:
    """Return members that may have more edges. Each such edge involves a probe (`seeker`)."""
    members = centre_results.where("blocks > 1 AND doc_id != centre").select(
        "centre", "doc_id", "weight", (~F.col("attached")).alias("seeker")
    )

    def sum_bytes(flag_col: str) -> Column:
        return total("weight", where=F.col(flag_col))

    # No pruning is needed if the unmatched members fit in one block: the cost is already linear.
    is_oversized = (sum_bytes("seeker") > block_bytes).alias("crowded")
    oversized = with_group_totals(members, ["centre"], "doc_id", is_oversized).where(
        "crowded"
    )
    oversized = materialize(oversized.select("centre", "doc_id").distinct())
    if oversized.isEmpty():
        return members

    candidate_flags = _flag_link_candidates(
        oversized.join(texts, "doc_id"), width, threshold
    )
    candidates = members.join(candidate_flags, ["centre", "doc_id"], "left").fillna(
        True
    )
    candidates = materialize(candidates.where("may_link"))
    few_typical = (sum_bytes("typical") < sum_bytes("seeker")).alias("few_typical")
    is_probe = F.when(F.col("few_typical"), F.col("typical")).otherwise(F.col("seeker"))
    return with_group_totals(candidates, ["centre"], "doc_id", few_typical).withColumn(
        "seeker", is_probe
    )


def _flag_link_candidates(
    members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Flag each member by the fraction of its shingles that are shared within its cluster.

    For a threshold t, `may_link` requires a fraction of at least t, and `typical` at least
    2t / (1 + t). Two documents below the latter have too many unique shingles to match each other.
    """
    shingles = apply_text_udf(
        lambda texts: shingle_lists(texts, width), "array<long>", F.col("text")
    )
    row_key = F.xxhash64("centre", "doc_id", "text").alias("holder")
    shingle_sets = materialize(
        members.select("centre", "doc_id", row_key, shingles.alias("shingles"))
    )
    by_shingle = shingle_sets.withColumn("shingle", F.explode("shingles")).groupBy(
        "centre", "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.count("*").alias("uses"), F.min("holder").alias("holder")
    ).where("uses = 1")
    unique_counts = unique_shingles.groupBy("holder").agg(F.count("*").alias("own"))

    def has_min_overlap(ratio: Fraction) -> Column:
        size = F.size("shingles").cast("long")
        return F.bool_or(
            (size - zero_if_null("own")) * ratio.denominator >= size * ratio.numerator
        )

    by_member = shingle_sets.join(unique_counts, "holder", "left").groupBy(
        "centre", "doc_id"
    )
    is_typical = has_min_overlap(2 * threshold / (1 + threshold))
    return by_member.agg(
        has_min_overlap(threshold).alias("may_link"), is_typical.alias("typical")
    )


def _build_probe_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build a `tile` per (probe block, block) pair in a cluster, numbering probe blocks first."""
    is_probe = F.col("seeker")
    weight = F.col("weight")
    members = with_group_totals(
        members,
        ["centre"],
        "doc_id",
        _count_blocks(F.when(is_probe, weight), block_bytes).alias("seeker_blocks"),
        _count_blocks(F.when(~is_probe, weight), block_bytes).alias("other_blocks"),
    ).where("seeker_blocks > 0")
    n_probe = F.col("seeker_blocks")
    n_other = F.col("other_blocks")
    block = F.when(is_probe, hash_bucket(n_probe, "doc_id")).otherwise(
        n_probe + hash_bucket(n_other, "doc_id")
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_probe, n_probe + n_other).otherwise(n_probe) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda paired: F.greatest(block, paired) * n_probe + F.least(block, paired),
    )
    return members.select("doc_id", "centre", F.explode(tiles).alias("tile"))


def _compare(
    tiles: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Add `root` (smallest connected ID in the tile) and `attached` (connected to the centre)."""

    def label_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        roots = label_components(
            similarity_adjacency_matrix(tile["text"], width, threshold)
        )
        centre_idx = pc.index(tile["doc_id"], tile["centre"][0]).as_py()
        labelled = tile.drop_columns("text").append_column(
            "root", tile["doc_id"].take(roots)
        )
        return labelled.append_column("attached", pa.array(roots == roots[centre_idx]))

    schema = tiles.withColumns(
        {"root": F.col("doc_id"), "attached": F.lit(True)}
    ).schema
    return (
        tiles.join(texts, "doc_id")
        .groupBy("centre", "tile")
        .applyInArrow(label_tile, schema)
    )
