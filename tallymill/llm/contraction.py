"""Subtree sums over an arbitrary forest, using parallel tree contraction (Miller and Reif 1985).

Each round *rakes* every leaf into its parent and *compresses* chains by splicing out single-child nodes. The values
of removed nodes accumulate in two sums on the remaining nodes: ``own`` covers a node and everything raked into it,
and ``above`` covers the nodes spliced out between it and its parent. The invariant is that a node's total equals its
``own`` plus the ``above`` and total of each child. A leaf's total is therefore final, and a spliced node's total is
derived from its child's when the rounds are expanded in reverse order.

The forest shrinks geometrically, so the number of rounds is logarithmic and the total work is linear. Children are
combined by partial aggregation and all joins are one-to-one, so a node may have any number of children.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, getbit, lit

from tallymill.execution import ScratchTable

NODE_KEY = ["node", "depth"]


class _TreeContraction:
    """Rake, compress and expand steps for DataFrames with ``n_values`` pairs of ``own`` and ``above`` columns."""

    def __init__(self, n_values: int):
        self._numbers = range(n_values)

    def each(self, *templates: str) -> list[str]:
        """Render the SQL templates for each value column, replacing ``#`` with the column's index."""
        return [
            template.replace("#", str(i))
            for i in self._numbers
            for template in templates
        ]

    def raked(self, forest: DataFrame) -> DataFrame:
        """Merge ``is_leaf`` nodes into their parents and add ``child_*`` columns for nodes left with a single child."""
        child_exprs = (
            f"max(if(is_leaf, NULL, {name})) AS child_{name}"
            for name in ("node", "depth", *self.each("above#"))
        )
        sum_exprs = self.each("sum(if(is_leaf, own# + above#, 0)) AS raked#")
        by_parent = forest.groupBy(
            col("parent").alias("node"), col("parent_depth").alias("depth")
        )
        children_df = by_parent.agg(
            *map(
                expr, ["count_if(NOT is_leaf) AS n_children", *child_exprs, *sum_exprs]
            )
        )
        return (
            forest.filter("NOT is_leaf")
            .join(children_df, NODE_KEY, "left")
            .selectExpr(
                *(
                    "node",
                    "depth",
                    "parent",
                    "parent_depth",
                    "child_node",
                    "child_depth",
                ),
                "coalesce(n_children, 0) AS n_children",
                *self.each(
                    "own# + coalesce(raked#, 0) AS own#", "above#", "child_above#"
                ),
            )
        )

    def compressed(self, forest: DataFrame, splice_predicate: str) -> DataFrame:
        """Remove the nodes matching ``splice_predicate`` and attach each one's child to its grandparent."""
        reparented_df = forest.filter(splice_predicate).selectExpr(
            *(
                "child_node AS node",
                "child_depth AS depth",
                "parent AS new_parent",
                "parent_depth AS new_depth",
            ),
            *self.each("own# + above# AS passed#"),
        )
        return (
            forest.filter(f"NOT ({splice_predicate})")
            .join(reparented_df, NODE_KEY, "left")
            .selectExpr(
                *("node", "depth", "n_children = 0 AS is_leaf"),
                *(
                    "coalesce(new_parent, parent) AS parent",
                    "coalesce(new_depth, parent_depth) AS parent_depth",
                ),
                *self.each("own#", "above# + coalesce(passed#, 0) AS above#"),
            )
        )

    def expanded(
        self, forest: DataFrame, splice_predicate: str, next_totals_df: DataFrame | None
    ) -> DataFrame:
        """Return the totals of all nodes in a round, given the totals from the next round."""
        totals_df = forest.filter("n_children = 0").selectExpr(
            *NODE_KEY, *self.each("own# AS total#")
        )
        totals_df = (
            totals_df
            if next_totals_df is None
            else totals_df.unionByName(next_totals_df)
        )
        child_totals_df = totals_df.withColumnsRenamed(
            {name: f"child_{name}" for name in NODE_KEY}
        )
        spliced_df = forest.filter(splice_predicate).join(
            child_totals_df, ["child_node", "child_depth"]
        )
        return totals_df.unionByName(
            spliced_df.selectExpr(
                *NODE_KEY, *self.each("own# + child_above# + total# AS total#")
            )
        )


def _choose_splices(forest: DataFrame, n_bits: int) -> str | None:
    """Return a SQL predicate selecting non-adjacent nodes to splice out, or None if only leaves remain.

    A node is selected if a given bit is clear in its depth and set in its child's. A child is always deeper than its
    parent, so every single-child node has such a bit. Choosing the bit that matches the most nodes halves the length
    of a simple chain.
    """
    eligible_bits = expr(
        "if(n_children = 1 AND parent IS NOT NULL, child_depth & ~depth, 0)"
    )
    bit_count_exprs = (F.sum(getbit(eligible_bits, lit(bit))) for bit in range(n_bits))
    n_internal, *counts = forest.agg(
        count_if(col("n_children") > 0), *bit_count_exprs
    ).first()
    if not n_internal:
        return None
    bit_predicate = f"getbit(child_depth & ~depth, {counts.index(max(counts))}) = 1"
    return (
        f"n_children = 1 AND parent IS NOT NULL AND {bit_predicate}"
        if max(counts)
        else "false"
    )


def compute_subtree_sums(nodes_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return ``node``, ``depth`` and the subtree sum of each integer column in ``value_cols``.

    Nodes are keyed by ``depth`` and a ``node`` id that is unique at that depth. ``parent`` is the id of a node one
    level up, or null for a root. Null values are treated as 0. Every round is materialized, so losing an executor
    only requires recomputing the current round.
    """
    contraction = _TreeContraction(len(value_cols))
    n_bits = (nodes_df.agg(F.max("depth")).first()[0] or 1).bit_length()
    forest = nodes_df.selectExpr(
        *(
            "node",
            "depth",
            "parent",
            "depth - 1 AS parent_depth",
            "false AS is_leaf",
            *contraction.each("0L AS above#"),
        ),
        *(
            f"bigint(coalesce(`{name}`, 0)) AS own{i}"
            for i, name in enumerate(value_cols)
        ),
    )
    rounds = []
    while forest is not None:
        raked_table = ScratchTable(contraction.raked(forest))
        splice_predicate = _choose_splices(raked_table.rows, n_bits)
        rounds.append((raked_table, splice_predicate or "false"))
        forest = (
            contraction.compressed(raked_table.rows, splice_predicate)
            if splice_predicate
            else None
        )

    totals_df, tables_to_release = None, []
    for raked_table, splice_predicate in reversed(rounds):
        totals_df = contraction.expanded(raked_table.rows, splice_predicate, totals_df)
        tables_to_release.append(raked_table)
        if splice_predicate != "false":
            totals_table = ScratchTable(totals_df)
            for table in tables_to_release:
                table.release()
            totals_df = totals_table.rows
            tables_to_release = [totals_table]
    return totals_df.toDF(*NODE_KEY, *value_cols)
