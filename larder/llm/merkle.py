"""Merkle trees over groups of rows, with the proof that ties each row to the root.

In a group, every three consecutive nodes become the hash of their digests, level
by level, until one node is left; the groups' last nodes then form a tree of their
own. Rows are cut into stretches of ``3 ** LEVELS`` nodes. Within one, a node's
digest stands in the row of its first leaf, so its siblings lie a fixed number of
rows before and after: lag and lead columns read them, and rows that start a run
hash the next level's node. Stretches are the nodes of the tree above, so a group
of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tables import maybe_broadcast, written

FAN_OUT, LEVELS = 3, 6


def digest(*values: Column) -> Column:
    """SHA-256 of the values as text; each is written as its length in bytes, a colon and itself, or as ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Write ``rows`` with their position ``at`` in their group, by ``order``, and the group's size ``nodes``.

    Ranges of rows are counted first, so no task has to number a whole group.
    """
    ranges = written(rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(group, "range").count().select(
        group, "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"),
        F.sum("count").over(Window.partitionBy(group)).alias("nodes"))
    within = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order)) - 1
    placed = ranges.join(maybe_broadcast(written(sizes, "range-sizes")), [group, "range"])
    return written(placed.withColumn("at", F.col("earlier") + within).drop("range", "earlier"), "numbered")


def _climb(nodes: DataFrame) -> DataFrame:
    """Add each row's ``stretch``, its siblings on the way up there (``steps``), and to first rows the digest on ``top``."""
    order = Window.partitionBy("group", "stretch").orderBy("at")
    down = order.rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.withColumns({"stretch": F.floor(F.col("at") / FAN_OUT ** LEVELS), "top": F.col("digest")})
    steps, own = [], []
    for level in range(LEVELS):
        apart = FAN_OUT ** level
        first, several = F.col("at") % apart == 0, F.col("nodes") > apart
        slot = F.floor(F.col("at") / apart) % FAN_OUT

        def joined(offsets: range) -> Column:
            near = [(F.lead("top", k * apart) if k > 0 else F.lag("top", -k * apart)).over(order) for k in offsets]
            # no sibling: it would lie in another run of three, or the last run is shorter
            inside = [F.when((slot + k).between(0, FAN_OUT - 1), x) for k, x in zip(offsets, near)]
            return F.when(first, F.concat(*[F.coalesce(x, F.lit("")) for x in inside]))

        before, after = f"before{level}", f"after{level}"
        nodes = nodes.withColumns({before: joined(range(1 - FAN_OUT, 0)), after: joined(range(1, FAN_OUT))})
        parent = F.when(several, F.sha2(F.concat("top", after), 256)).otherwise(F.col("top"))
        nodes = nodes.withColumn("top", F.when(first & (slot == 0), parent))
        # all leaves below a node have the node's siblings on their way
        steps.append(F.when(several, F.struct(F.last(before, True).over(down).alias("before"),
                                              F.last(after, True).over(down).alias("after"))))
        own += [before, after]
    return nodes.withColumn("steps", F.array_compact(F.array(*steps))).drop(*own)


def _tree(nodes: DataFrame) -> list[DataFrame]:
    """Written tables of ``group, at, nodes, digest``: ``nodes``, the tops of its stretches, and so on to one row a group."""
    tree, span = [nodes], FAN_OUT ** LEVELS
    largest = nodes.agg(F.max("nodes")).first()[0] or 0
    while largest > 1:
        tops = _climb(tree[-1]).where(F.col("at") % span == 0)
        tree.append(written(tops.select("group", F.col("stretch").alias("at"), F.ceil(F.col("nodes") / span).alias("nodes"),
                                        F.col("top").alias("digest")), "stretches"))
        largest = -(-largest // span)
    return tree


def _descend(tree: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first table of ``tree`` with all ``steps`` to the root; ``tops`` has those of the last, and more columns."""
    for nodes in reversed(tree[:-1]):
        above = tops.drop("nodes", "digest").withColumnsRenamed({"at": "stretch", "steps": "more"})
        tops = (_climb(nodes).drop("top").join(above, ["group", "stretch"])
                .withColumn("steps", F.concat("steps", "more")).drop("stretch", "more"))
    return tops


def merkle_proofs(leaves: DataFrame, group_column: str, order_column: str, leaf_column: str) -> DataFrame:
    """For each row, its group's ``subroot``, the ``root`` and the ``steps`` that :func:`fold` needs to get there.

    The row itself is returned as the struct ``row``, so no name can clash. Leaves
    of a group ascend by ``order_column``, nulls first, and rows that tie there by
    their digest. Groups ascend as UTF-8, null first; null is a group of its own.
    A lone node is its own root. An empty table gives no rows. Rows are written to
    shared storage on the way, so leave out long texts.
    """
    name = F.col(group_column).cast("string")
    tree = _tree(numbered(leaves.select(
        F.struct(name.isNotNull().alias("known"), F.coalesce(name, F.lit("")).alias("name")).alias("group"),
        F.col(order_column).alias("order"), F.col(leaf_column).alias("digest"), F.struct("*").alias("row")),
        "group", ["order", "digest"]))
    members = tree[-1].select(F.lit(0).alias("group"), F.col("group").alias("member"), F.col("digest"))
    forest = _tree(numbered(members, "group", ["member"]))
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    groups = _descend(forest, forest[-1].select("group", "at", "nodes", "digest", no_steps.alias("steps"), F.col("digest").alias("root"),
                                                *[c for c in ("member",) if len(forest) == 1]))
    tops = groups.select(F.col("member").alias("group"), F.lit(0).cast("long").alias("at"), "steps", "root",
                         F.col("digest").alias("subroot"))
    if len(tree) == 1:  # every group is one row
        return tree[0].join(tops.drop("at"), "group").select("row", "subroot", "root", "steps")
    return _descend(tree, tops).select("row", "subroot", "root", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its steps."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(steps: Column) -> Column:
    """All digests of the steps in one text, from the leaf's level up."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")
