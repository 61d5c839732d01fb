"""Chosen-path trees (Christiani, Pagh and Sivertsen, 2018) for finding candidate similar sets.

All sets start at the root of each tree. Each node samples a few branches, each a selection of
MinHash tokens. On every branch, a set is routed to the child keyed by its values for those tokens.
Two sets match on a token with probability equal to their Jaccard similarity. There are enough
branches for a similar pair to share some path, while dissimilar pairs quickly diverge.

The trees are built one level per Spark job, so no single task has to hold an entire node.
"""

import itertools
import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from claimforge.llm.shingles import SKETCH_TOKENS
from claimforge.llm.steps import Store
from claimforge.operators.key_filter import prefilter_for_join
from claimforge.operators.skew import skew_aware_join

TOKENS_PER_BRANCH = 3
# Minimum expected number of a node's children that contain both sets of a similar pair, even if
# their sketch similarity is three standard deviations below their true similarity.
PAIR_BRANCHING_FACTOR = 1.3
# A child with at least this fraction of its parent's sets holds near-duplicates and barely splits.
DENSE_NODE_FRACTION = 0.3
# All other children are below that fraction, which bounds the tree depth for 10**12 sets.
MAX_TREE_DEPTH = math.ceil(math.log(10**12, 1 / DENSE_NODE_FRACTION))


def branches_per_node(threshold: float) -> int:
    """Return the number of branches to sample per node for a similarity threshold."""
    lower_bound = threshold - 3 * math.sqrt(threshold * (1 - threshold) / SKETCH_TOKENS)
    return math.ceil(PAIR_BRANCHING_FACTOR / lower_bound**TOKENS_PER_BRANCH)


def trees_for_recall(
    threshold: float, recall: float, depth: int = MAX_TREE_DEPTH
) -> int:
    """Return the minimum number of trees needed to reach `recall` for pairs at `threshold`.

    Recall is the probability that a pair shares a path. All trees sample from the same sketch, so
    this probability is averaged over the fraction of matching tokens.
    """
    matches = np.arange(SKETCH_TOKENS + 1)
    binom_coeffs = np.array(
        [math.comb(SKETCH_TOKENS, count) for count in matches], float
    )
    match_pmf = binom_coeffs * threshold**matches * (1 - threshold) ** matches[::-1]
    collision_prob = (matches / SKETCH_TOKENS) ** TOKENS_PER_BRANCH
    miss_prob = np.zeros(len(matches))
    for _ in range(depth):
        miss_prob = (1 - collision_prob * (1 - miss_prob)) ** branches_per_node(
            threshold
        )
    return next(
        n_trees
        for n_trees in itertools.count(1)
        if match_pmf @ miss_prob**n_trees <= 1 - recall
    )


def candidate_groups(
    sets_df: DataFrame,
    threshold: float,
    recall: float,
    leaf_size: int,
    materialize: Store,
) -> DataFrame:
    """Group the materialized `sets_df` (doc_id, n_shingles, tokens) for all-pairs comparison.

    A node is a leaf if it has at most `leaf_size` sets or is dense. The trees find the same
    neighbours repeatedly, so leaves with the same minimum doc_id are merged into one group.
    Returns group, doc_id and n_shingles.
    """
    roots = lit(list(range(trees_for_recall(threshold, recall)))).cast("array<long>")
    parents_df = sets_df.withColumn("node", explode(roots)).withColumn(
        "size", lit(sets_df.count())
    )
    is_leaf = (col("size") <= leaf_size) | (
        col("size") >= DENSE_NODE_FRACTION * col("parent_size")
    )
    leaf_dfs = []
    while True:
        children_df = materialize(
            _filter_shared_nodes(
                _expand_nodes(parents_df, branches_per_node(threshold))
            )
        )
        leaf_dfs.append(children_df.where(is_leaf))
        frontier_df = children_df.where(~is_leaf).select("doc_id", "node", "size")
        if frontier_df.isEmpty():
            break
        # Materialize the frontier separately so finished sets can be dropped before the shuffle.
        frontier_df = materialize(frontier_df)
        parents_df = frontier_df.join(
            prefilter_for_join(sets_df, frontier_df, ["doc_id"]), "doc_id"
        )
    members_df = reduce(DataFrame.unionByName, leaf_dfs).select(
        "group", "doc_id", "n_shingles"
    )
    return materialize(members_df.distinct())


def _expand_nodes(parents_df: DataFrame, n_branches: int) -> DataFrame:
    """Assign each set to one child per branch, sampling tokens with the node's hash as the seed."""
    branches_df = parents_df.withColumn("branch", explode(lit(list(range(n_branches)))))
    hashes = (xxhash64("node", "branch", lit(i)) for i in range(TOKENS_PER_BRANCH))
    sampled_tokens = (col("tokens")[pmod(h, SKETCH_TOKENS).cast("int")] for h in hashes)
    child_id = xxhash64("node", "branch", *sampled_tokens).alias("node")
    return branches_df.select(
        child_id, "doc_id", "n_shingles", col("size").alias("parent_size")
    )


def _filter_shared_nodes(children_df: DataFrame) -> DataFrame:
    """Keep nodes with multiple sets, adding the node's `size` and minimum doc_id as `group`."""
    nodes_df = children_df.groupBy("node").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("group")
    )
    return skew_aware_join(
        children_df, nodes_df.where(col("size") > 1), ["node"], nulls_match=True
    )
