"""Exact positions in a total order, without a single-task window or a global sort.

``Window.orderBy`` with no partition puts every row into one task. Every
helper here instead splits the rows into ordered buckets, counts each bucket
with one small aggregate, and ranks rows only inside their bucket, adding the
bucket's offset.

When the order is a uniform hash (seeded draws):

* :func:`with_cutoff_flags` answers "is the position below k" for samples and
  splits: a histogram of the hash's top bits locates the row at each cut, and
  every other row is compared with it;
* :func:`with_hash_position` and :func:`with_group_hash_position` give exact
  positions from per-bucket offsets plus a rank inside each bucket, which
  also spreads a hot group over many tasks.

Any other order (ids, titles) takes its bucket edges from a sample of the values,
so outliers and long common prefixes leave the buckets balanced
(:func:`with_order_position`, :func:`with_order_cutoff`).
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An ordered column is cut into at most the square of this many buckets.
EDGE_GROUP = 32
SAMPLED_PER_BUCKET = 16


def _bucket_counts(tagged: DataFrame) -> list[tuple[int, int]]:
    return sorted((r[0], r[1]) for r in tagged.groupBy("_bucket").count().collect())


def _below_cut(tagged: DataFrame, counts: list[tuple[int, int]], cut: int, order: list[str]) -> Column:
    """Whether a row is among the first ``cut`` by ``_bucket``, then ``order`` (together unique)."""
    for bucket, count in counts:
        if cut < count:
            edge = tagged.where(F.col("_bucket") == bucket).select(*order).orderBy(*order).offset(cut).first()
            inside = F.struct(*order) < F.struct(*[F.lit(v).alias(c) for c, v in zip(order, edge)])
            return (F.col("_bucket") < bucket) | ((F.col("_bucket") == bucket) & inside)
        cut -= count
    return F.lit(True)


def with_cutoff_flags(df: DataFrame, hash_col: str, key: str, cuts_for_size, bits: int = 16):
    """Flags ``_below_<i>``: whether a row's position in hash order is below each cut.

    The order is the unsigned value of ``hash_col`` (a uniform 64-bit hash),
    ties broken by ``key`` (which must be unique). One aggregate counts rows per
    bucket of the hash's top ``bits`` bits (at most ``2**bits`` small rows reach
    the driver). That gives the bucket of each cut, where the row at the cut is
    looked up; no row is shuffled for its flag. ``cuts_for_size(n)`` turns the
    row count into the list of cuts. Returns ``(flagged, n)``.
    """
    tagged = df.withColumn("_bucket", F.shiftrightunsigned(F.col(hash_col), 64 - bits))
    counts = _bucket_counts(tagged)
    n = sum(c for _, c in counts)
    flags = {f"_below_{i}": _below_cut(tagged, counts, cut, [hash_col, key]) for i, cut in enumerate(cuts_for_size(n))}
    return tagged.withColumns(flags).drop("_bucket"), n


def with_hash_position(df: DataFrame, hash_col: str, key: str, pos_col: str = "pos", bits: int = 16):
    """Return ``(df_with_pos, n)``: exact 0-based positions in unsigned hash order.

    The order is a uniform 64-bit hash (ties by the unique ``key``), so the
    hash's top ``bits`` bits split the rows into balanced buckets. One small
    aggregate counts each bucket (at most ``2**bits`` rows); the running
    offsets go back to the rows through a broadcast join of that bounded
    table, and rows are ranked only inside their bucket. Positions do not
    depend on partitioning, and no range sort of the whole table is needed.
    """
    spark = df.sparkSession
    tagged = df.withColumn("_bucket", F.shiftrightunsigned(F.col(hash_col), 64 - bits))
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("_bucket").count().collect())
    offsets, running = [], 0
    for b, c in counts:
        offsets.append((b, running))
        running += c
    offset_table = spark.createDataFrame(offsets or [(0, 0)], "_bucket long, _offset long")
    w = Window.partitionBy("_bucket").orderBy(F.col(hash_col), F.col(key))
    positioned = (tagged.join(F.broadcast(offset_table), "_bucket")
                  .withColumn(pos_col, F.col("_offset") + F.row_number().over(w) - 1)
                  .drop("_bucket", "_offset"))
    return positioned, running


def with_group_hash_position(df: DataFrame, group_cols: list[str], hash_col: str, key: str,
                             pos_col: str = "pos", size_col: str = "group_size", bits: int = 16) -> DataFrame:
    """Exact 0-based positions inside each group, in unsigned hash order, plus group sizes.

    Rows are counted per group and bucket of the hash's top ``bits`` bits;
    running offsets come from a window over that count table (at most
    ``2**bits`` rows for the largest group), are joined back on (group,
    bucket), and rows are ranked only inside their bucket. A group holding a
    large share of the rows is therefore spread over many tasks, and no
    global sort or checkpoint is needed. Group keys must not be null.
    """
    tagged = df.withColumn("_bucket", F.shiftrightunsigned(F.col(hash_col), 64 - bits))
    counts = tagged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy(*group_cols)).alias(size_col))
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(hash_col), F.col(key))
    return (tagged.join(offsets, [*group_cols, "_bucket"])
            .withColumn(pos_col, F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_bucket", "_offset"))


def _with_order_bucket(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``_bucket``, which grows with ``order_col``; rows with null there are left out.

    The edges are quantiles of a sample of fixed size (the values with the lowest
    hashes). They decide only how even the buckets are, never the order.
    """
    rows = df.where(F.col(order_col).isNotNull())
    size = EDGE_GROUP ** 2 * SAMPLED_PER_BUCKET
    sample = sorted(r[0] for r in rows.select(order_col).orderBy(F.xxhash64(order_col)).limit(size).collect())
    edges = sorted(set(sample[::SAMPLED_PER_BUCKET]))
    if not edges:
        return rows.withColumn("_bucket", F.lit(0))

    def reached(values: Column) -> Column:
        return F.size(F.filter(values, lambda edge: edge <= F.col(order_col)))

    groups = [edges[i:i + EDGE_GROUP] for i in range(0, len(edges), EDGE_GROUP)]
    group = reached(F.lit([g[0] for g in groups]))
    within = reached(F.get(F.array(*[F.lit(g) for g in groups]), group - 1))
    return rows.withColumn("_bucket", F.when(group == 0, 0).otherwise((group - 1) * EDGE_GROUP + within))


def with_order_position(df: DataFrame, order_col: str, pos_col: str = "pos") -> DataFrame:
    """Exact 0-based positions in ascending ``order_col`` (numbers, or strings by code point).

    One small aggregate counts each bucket, and rows are ranked only inside their
    bucket. Values should be distinct; rows with null are left out.
    """
    tagged = _with_order_bucket(df, order_col)
    counts = dict(_bucket_counts(tagged))
    # How many rows come before each bucket; a bounded list, as there are at most EDGE_GROUP ** 2 edges.
    before = [0, *accumulate(counts.get(b, 0) for b in range(max(counts, default=0)))]
    offset = F.get(F.lit(before).cast("array<long>"), F.col("_bucket"))
    w = Window.partitionBy("_bucket").orderBy(order_col)
    return tagged.withColumn(pos_col, offset + F.row_number().over(w) - 1).drop("_bucket")


def with_order_cutoff(df: DataFrame, order_col: str, cut_for_size, flag_col: str = "below") -> DataFrame:
    """Flag the first ``cut_for_size(n)`` of the ``n`` rows by ``order_col`` (distinct; rows with null are left out)."""
    tagged = _with_order_bucket(df, order_col)
    counts = _bucket_counts(tagged)
    cut = cut_for_size(sum(c for _, c in counts))
    return tagged.withColumn(flag_col, _below_cut(tagged, counts, cut, [order_col])).drop("_bucket")
