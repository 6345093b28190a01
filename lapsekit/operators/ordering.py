"""Order-dependent work without funnelling a group through one task.

Ranks, running totals and exact quantiles need a global order.  A plain
``Window.partitionBy(group).orderBy(...)`` sends every row of a group to a
single task, and one group may hold a large share of all rows.  The helpers
here sort in ranges instead:

1. rows are dealt out in ranges of (group, order key), as many as their number
   asks for, so a large group spans several ranges;
2. a window runs only inside each range.  What a group's earlier ranges add up
   to is added to it.

The result equals a plain window over the whole group, whatever the
partitioning, as long as the order columns are unique within a group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.session import cut_lineage

ROWS_PER_RANGE = 2_000_000


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols``, where nulls equal each other; keeps the left side's columns of these names."""
    right = right.select(*[F.col(c).alias("_r_" + c) if c in cols else F.col(c) for c in right.columns])
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right["_r_" + c])
    return left.join(right, cond, how).drop(*["_r_" + c for c in cols])


def running_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    descending: bool = False,
    prefix: str = "cum_",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add inclusive running sums of ``sum_cols`` along ``order_cols`` within ``partition_cols``.

    ``order_cols`` must be non-null and unique within a partition group.
    ``descending`` orders every order column from largest to smallest.  If no
    group has more than ``rows_per_range`` rows, a plain window does the same
    work; otherwise rows are dealt out in ranges of about that size.
    """
    part, sum_cols = list(partition_cols), list(sum_cols)
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]

    def so_far(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    largest, total = df.groupBy(*part).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n"), F.sum("n")).first()
    if (largest or 0) <= rows_per_range:
        return df.select("*", *[F.sum(c).over(so_far(*part)).alias(prefix + c) for c in sum_cols])

    ranges = math.ceil(total / rows_per_range)
    # written once, as the bounds of the ranges are sampled anew each time they are asked for
    work = cut_lineage(df.repartitionByRange(ranges, *[F.col(c) for c in part], *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = work.groupBy(*part, "_range").agg(*[F.sum(c).alias(c) for c in sum_cols]).select(
        *part, "_range", F.count("_range").over(before).alias("_ranges"),
        *[F.sum(c).over(before).alias("_off_" + c) for c in sum_cols])
    # a range goes on with one group at most, so there are fewer such rows than ranges
    earlier = earlier.where("_ranges > 0").drop("_ranges")
    work = null_safe_join(work, earlier, [*part, "_range"], "left")
    return work.select(*df.columns, *[
        (F.coalesce("_off_" + c, F.lit(0)) + F.sum(c).over(so_far(*part, "_range"))).alias(prefix + c) for c in sum_cols])


def positions(
    df: DataFrame,
    order_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    name: str = "position",
    descending: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """1-based row number along unique ``order_cols`` within ``partition_cols``."""
    tmp = df.withColumn("_one", F.lit(1).cast("long"))
    out = running_sums(tmp, order_cols, ["_one"], partition_cols, descending, "_pos", rows_per_range)
    return out.withColumnRenamed("_pos_one", name).drop("_one")


def digest_order(seed: int, key: str) -> Column:
    """A seeded pseudo-random order key: the first 60 bits of md5('seed:key').

    The same seed and key always give the same value, on any engine that
    implements md5, so shuffled splits are reproducible and partition-free.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def value_counts(values: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str = "_c") -> DataFrame:
    """Rows per (group, non-null value): the input of every order statistic here."""
    return (values.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias(count_col)))


def exact_quantiles(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
    rows_per_range: int = ROWS_PER_RANGE,
    counted: bool = False,
    count_col: str = "_c",
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value_col`` per group.

    Quantile q of the n sorted non-null values x_0..x_(n-1) is
    x_floor(h) + (h - floor(h)) * (x_(floor(h)+1) - x_floor(h)) with h = q(n-1).
    Values are first counted per distinct value (so repeats cost nothing),
    then ranked with :func:`running_sums`; no group is held in one task.
    With ``counted`` the input already holds one row per (group, value) with
    its row count in ``count_col``.  Returns the group columns, ``n`` and one
    column per entry of ``probs``.
    """
    group_cols = list(group_cols)
    counts = values if counted else value_counts(values, group_cols, value_col, count_col)
    if count_col != "_c":
        counts = counts.withColumnRenamed(count_col, "_c")
    ranked = running_sums(counts, [value_col], ["_c"], group_cols, prefix="_cum", rows_per_range=rows_per_range)
    # Group sizes come from the counts, so the ranking runs once, for the pick below.
    sizes = counts.groupBy(*group_cols).agg(F.sum("_c").alias("n"))
    ranked = null_safe_join(ranked, sizes, group_cols)
    lo = F.col("_cum_c") - F.col("_c")
    hi = F.col("_cum_c") - F.lit(1)
    aggs = [F.first("n").alias("n")]
    for name, q in probs.items():
        h = F.lit(float(q)) * (F.col("n") - F.lit(1)).cast("double")
        r1 = F.floor(h)
        r2 = F.least(r1 + F.lit(1), F.col("n") - F.lit(1))
        x1 = F.max(F.when((lo <= r1) & (r1 <= hi), F.col(value_col)))
        x2 = F.max(F.when((lo <= r2) & (r2 <= hi), F.col(value_col)))
        frac = F.first(h - r1)
        aggs += [x1.alias(f"_x1_{name}"), x2.alias(f"_x2_{name}"), frac.alias(f"_f_{name}")]
    picked = ranked.groupBy(*group_cols).agg(*aggs)
    return picked.select(
        *group_cols,
        "n",
        *[
            (
                F.col(f"_x1_{name}").cast("double")
                + F.col(f"_f_{name}") * (F.col(f"_x2_{name}").cast("double") - F.col(f"_x1_{name}").cast("double"))
            ).alias(name)
            for name in probs
        ],
    )
