"""Global positions and running totals without a single-task window.

A window with no partition moves every row into one task. Instead, rows are sorted over all
tasks by Spark's range partitioning and checkpointed with the number of their partition and
their place in it. One offset per partition, summed over the earlier partitions, then turns
a place into a global position and a partition's running sum into a global one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

# monotonically_increasing_id() holds the partition number above this many bits of row index.
ROW_INDEX_BITS = 33


def _sorted_parts(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted by ``order`` and checkpointed, with ``_part`` and ``_index`` (from 0)."""
    rows = materialize(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()))
    return (rows.withColumn("_part", F.shiftright("_row", ROW_INDEX_BITS))
                .withColumn("_index", F.col("_row") - F.shiftleft("_part", ROW_INDEX_BITS))
                .drop("_row"))


def _before_each_part(parts: DataFrame, totals: list[Column], carry: list[Column]) -> DataFrame:
    """One row per sorted partition with ``carry`` computed over the earlier partitions.

    The table has as many rows as the sort had partitions, so it is broadcast."""
    return F.broadcast(parts.groupBy("_part").agg(*totals).select("_part", *carry))


def _earlier_parts():
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based, gap-free ``name`` column ranking all rows by ``order``."""
    parts = _sorted_parts(df, order)
    offsets = _before_each_part(parts, [F.count(F.lit(1)).alias("_n")],
                                [F.coalesce(F.sum("_n").over(_earlier_parts()), F.lit(0)).alias("_offset")])
    return (parts.join(offsets, "_part")
                 .withColumn(name, F.col("_offset") + F.col("_index") + 1)
                 .drop("_part", "_index", "_offset"))


def with_running_totals(df: DataFrame, order: list[Column], sums: list[str], maxes: list[str]) -> DataFrame:
    """Replace each column of ``sums`` (``maxes``) by its running sum (max) in ``order``.

    Running values include the current row.
    """
    parts = _sorted_parts(df, order)
    earlier = _earlier_parts()
    offsets = _before_each_part(
        parts,
        [F.sum(c).alias(f"_t_{c}") for c in sums] + [F.max(c).alias(f"_t_{c}") for c in maxes],
        [F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in sums]
        + [F.max(f"_t_{c}").over(earlier).alias(f"_o_{c}") for c in maxes])
    within = Window.partitionBy("_part").orderBy("_index").rowsBetween(Window.unboundedPreceding, 0)
    running = {c: F.sum(c).over(within) + F.col(f"_o_{c}") for c in sums}
    running |= {c: F.greatest(F.max(c).over(within), F.col(f"_o_{c}")) for c in maxes}
    return (parts.join(offsets, "_part").withColumns(running)
                 .drop("_part", "_index", *[f"_o_{c}" for c in sums + maxes]))


# Largest number of identical copies expanded by one task when positions are assigned.
COPIES_PER_TASK = 1_000_000


def with_positions_within(df: DataFrame, keys: list[str], order: list[Column], sub_bucket: Column,
                          name: str = "position", copies_per_task: int = COPIES_PER_TASK,
                          distinct_rows: bool = False) -> DataFrame:
    """Add a 0-based ``name`` ranking rows by ``order`` within each group of ``keys``.

    ``sub_bucket`` must coarsen ``order`` inside a group (every row of an earlier
    sub-bucket sorts first). Exact copies are first combined map-side into one row with a
    multiplicity; distinct rows are ranked per (group, sub-bucket) in separate tasks and
    shifted by the sizes of the group's earlier sub-buckets; copies then get consecutive
    positions, expanded in chunks of at most ``copies_per_task`` that are spread over
    tasks. So neither one very large group nor one huge set of identical rows meets in one
    task; only a group's small table of sub-bucket sizes does. Null keys form their own
    groups. With ``distinct_rows=True`` the caller promises there are no copies, and the
    combining and expanding steps are skipped.
    """
    columns = df.columns
    if distinct_rows:
        distinct = df.withColumn("_copies", F.lit(1).cast("long"))
    else:
        distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    # a struct equals another one where both have nulls, so groups with null keys meet as well; joined and
    # ranked by the same column, the rows are shuffled once for both
    b = distinct.withColumn("_group", F.struct(*keys, sub_bucket.alias("_sub")))
    sizes = b.groupBy("_group").agg(F.sum("_copies").alias("_n"))
    before = Window.partitionBy(*[F.col("_group")[k] for k in keys]).orderBy(F.col("_group._sub").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    earlier = Window.partitionBy("_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = (b.join(offsets, "_group")
               .withColumn("_start", F.coalesce(F.sum("_copies").over(earlier), F.lit(0)) + F.col("_offset")))
    if distinct_rows:
        return starts.select(*columns, F.col("_start").alias(name))
    n_chunks = F.ceil(F.col("_copies") / F.lit(copies_per_task)).cast("int")
    chunks = (starts.select(*columns, "_start", "_copies",
                            F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("_chunk"))
                    .withColumn("_first", F.col("_start") + F.col("_chunk") * copies_per_task)
                    .withColumn("_len", F.least(F.lit(copies_per_task),
                                                F.col("_copies") - F.col("_chunk") * copies_per_task)))
    spread = chunks.repartition(*[F.col(k) for k in keys], F.col("_first"))
    return (spread.select(*columns, F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_len") - 1))
                          .alias(name)))
