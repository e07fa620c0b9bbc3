"""Split skewed groups of near-duplicate candidates into small groups without losing any match.

This is prefix filtering (Chaudhuri et al., 2006), applied recursively to posting lists that are
still long. Shingles that occur in roughly the same members, such as a shared paragraph, form one
*atom*, and all members sort their atoms in the same global order. Two members differ in every atom
before their first common atom, and again between their first and second. A member therefore only
needs to be assigned to the groups of the next atoms reachable within its slack, and to the group of
members with no further atom in common. How shingles are grouped and ordered affects only the cost.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    every,
    explode,
    get,
    isnotnull,
    lit,
    sequence,
    size,
    some,
    sort_array,
    struct,
    when,
    xxhash64,
)

from freshet.functions.numbers import zero_if_null
from freshet.llm.columns import prefix_sums
from freshet.operators.joins import lookup_join, semi_join, salted_join
from freshet.sources.scratch import Workspace

# A group is skewed if pairing its blocks would shuffle each member about this many times.
SKEW_THRESHOLD = 3

# Computing atoms shuffles every shingle three times, in rows four times its size, so a family is
# only split if pairing its blocks would cost more than that.
ATOM_SPLIT_THRESHOLD = 12

# Groups that are still skewed after this many splits fall back to block-by-block comparison.
MAX_SPLITS = 6


def assign_candidate_groups(
    members: DataFrame, threshold_pct: int, block_size: int, workspace: Workspace
) -> DataFrame:
    """Return ``group``, ``key`` and ``slack`` rows such that every candidate pair shares a group.

    `members` has the columns ``family``, ``key``, ``changes``, ``is_anchored`` and ``slack``. In
    the shared group, the slacks of a matching pair sum to zero or more, unless both are anchored.
    A group is split only if that lowers the cost of comparing blocks of `block_size` members.
    """
    assignments = members.selectExpr(
        "family AS group", "key", "is_anchored", "slack", "0 AS place"
    )
    group_costs = _estimate_group_costs(assignments, block_size, "group")
    atoms = None
    finalized = []
    for _ in range(MAX_SPLITS):
        max_replication = ATOM_SPLIT_THRESHOLD if atoms is None else SKEW_THRESHOLD
        skewed_groups = workspace.table(
            group_costs.filter(f"cost > {max_replication} * seats AND has_atoms")
        )
        if skewed_groups.isEmpty():
            break
        skewed_rows = lookup_join(
            assignments,
            skewed_groups.select("group", "most_slack"),
            "group",
            salt_on="key",
        )
        if atoms is None:
            atoms = workspace.table(
                _compute_atoms(
                    workspace.table(members.join(skewed_rows, "key", "left_semi"))
                )
            )
        expanded = workspace.table(
            _expand_assignments(skewed_rows.join(atoms, "key", "left"), threshold_pct)
        )
        subgroup_costs = workspace.table(
            _estimate_group_costs(expanded, block_size, "parent", "group")
        )
        split_costs = subgroup_costs.groupBy(col("parent").alias("group")).agg(
            F.sum("cost").alias("if_split")
        )
        to_split = skewed_groups.join(split_costs, "group", "left").filter(
            zero_if_null("if_split") <= col("cost")
        )
        split_groups = workspace.table(to_split.select("group"))
        finalized.append(
            lookup_join(assignments, split_groups, "group", "left_anti", salt_on="key")
        )
        group_costs = workspace.table(
            semi_join(
                subgroup_costs, split_groups.toDF("parent"), "parent", salt_on="group"
            )
        )
        assignments = semi_join(expanded, group_costs, "group", salt_on="key")
    result_dfs = (
        df.select("group", "key", "slack") for df in [*finalized, assignments]
    )
    return reduce(DataFrame.union, result_dfs)


def _estimate_group_costs(
    assignments: DataFrame, block_size: int, *keys: str
) -> DataFrame:
    """Estimate the comparison ``cost``, in shuffled rows, of each group with a candidate pair."""

    def count_pairs(condition: Column) -> Column:
        return count_if(condition) ** 2

    is_anchored = col("is_anchored")
    has_negative_slack = col("slack") < 0
    pruned_pairs = (
        count_pairs(is_anchored)
        + count_pairs(has_negative_slack)
        - count_pairs(is_anchored & has_negative_slack)
    )
    group_costs = assignments.groupBy(*keys).agg(
        count("*").alias("seats"),
        (count("*") + (count_pairs(lit(True)) - pruned_pairs) / block_size).alias(
            "cost"
        ),
        F.max("slack").alias("most_slack"),
        every(is_anchored).alias("is_settled"),
        some(isnotnull("place")).alias("has_atoms"),
    )
    return group_costs.filter("seats > 1 AND most_slack >= 0 AND NOT is_settled")


def _compute_atoms(members: DataFrame) -> DataFrame:
    """Per ``key``, compute the sorted shared ``atoms`` and the shingle count ``before`` each one.

    An atom is identified by the minimum and maximum key of the members that contain it. These are
    two MinHash values, so a few edited pages rarely split a paragraph. Rare and large atoms sort
    first: rare ones produce small groups, and large ones exhaust the slack in few assignments.
    """
    shingles = members.select("key", "family", explode("changes").alias("shingle"))
    shingles = shingles.select("key", xxhash64("family", "shingle").alias("shingle"))
    atom_id = xxhash64(F.min("key"), F.max("key")).alias("name")
    atom_window = Window.partitionBy("name")
    shared = (
        shingles.groupBy("shingle")
        .agg(atom_id, count("*").alias("holders"))
        .filter("holders > 1")
    )
    rank = (
        F.max("holders").over(atom_window) / count("*").over(atom_window) ** 2
    ).alias("rank")
    return (
        salted_join(
            shingles, shared.select("shingle", rank, "name"), "shingle", salt_on="key"
        )
        .groupBy("key", "rank", "name")
        .count()
        .groupBy("key")
        .agg(sort_array(collect_list(struct("rank", "name", "count"))).alias("listed"))
        .select(
            "key",
            col("listed.name").alias("atoms"),
            array_prepend(prefix_sums(col("listed.count")), 0).alias("before"),
        )
    )


def _expand_assignments(assignments: DataFrame, threshold_pct: int) -> DataFrame:
    """Emit an assignment per possible next common atom from ``place`` on, plus one for no atom."""
    offsets = coalesce("before", array(lit(0).cast("long")))
    start_index = col("place")

    def get_remaining_slack(i: Column) -> Column:
        return col("slack") - (100 + threshold_pct) * (
            offsets[i] - offsets[start_index]
        )

    indices = sequence(start_index, size(offsets) - 1)
    reachable = explode(
        F.filter(indices, lambda i: get_remaining_slack(i) + col("most_slack") >= 0)
    )
    atom_index = col("at")
    atom = get("atoms", "at")
    return assignments.withColumn("at", reachable).select(
        col("group").alias("parent"),
        xxhash64("group", atom).alias("group"),
        "key",
        "is_anchored",
        get_remaining_slack(atom_index).alias("slack"),
        when(atom.isNotNull(), atom_index + 1).alias("place"),
    )
