"""Order-dependent operators within a log partition, without one task per partition.

``lag`` or a running sum over ``Window.partitionBy(topic, partition)`` puts a whole
log partition into one task, and a single partition can hold a third of a topic.
These helpers cut each partition into blocks of ``block_size`` consecutive offsets
and work in two levels, as a segmented scan:

1. within a block, an ordinary window (at most ``block_size`` rows per group);
2. across blocks, the same window over a table of one summary row per block
   (its last record, its total or its maximum), whose rows number only
   records / ``block_size`` per partition;

and then join each block to the carry from the blocks before it. Both levels are
hash-partitioned on (topic, partition, block), so no group grows with the data.
The block summaries are read off the block's last row of the first level (the row
with no next record), so both branches share one shuffle of the input and no
separate aggregate over all records is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrange.schema import PARTITION_KEYS
from logrange.session import written

DEFAULT_BLOCK_SIZE = 1 << 16
BLOCK = "_block"


def with_block(df: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, order: str = "offset") -> DataFrame:
    return df.withColumn(BLOCK, F.expr(f"`{order}` div {int(block_size)}"))


def _keyed(df: DataFrame, keys: list[str], order: str, block_size: int) -> DataFrame:
    """Rows with non-null keys and order, with their block.

    The not-null test is stated once, before the input forks into the record branch
    and the block-summary branch. Otherwise the join of the two lets the optimizer
    add it to one branch only, the branches no longer match, and the input is read
    and shuffled twice instead of once.
    """
    present = F.lit(True)
    for c in [*keys, order]:
        present = present & F.col(c).isNotNull()
    return with_block(df.where(present), block_size, order)


def previous_record(
    df: DataFrame,
    columns: list[str],
    block_size: int = DEFAULT_BLOCK_SIZE,
    keys: list[str] | None = None,
    order: str = "offset",
) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>``: the record at the next smaller ``order``.

    ``df`` must hold one row per (keys, order). The first record of a partition gets
    nulls; a null ``prev_<order>`` tells it apart from a previous null value.
    """
    keys = keys or PARTITION_KEYS
    b = _keyed(df, keys, order, block_size)
    w = Window.partitionBy(*keys, BLOCK).orderBy(order)
    inner = b.select(
        *b.columns,
        F.lag(order).over(w).alias("_lag_order"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in columns],
        F.lead(order).over(w).isNull().alias("_is_last"),
    )
    last = inner.where(F.col("_is_last")).select(*keys, BLOCK, F.struct(order, *columns).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(BLOCK)
    carry = last.select(*keys, BLOCK, F.lag("_last").over(wb).alias("_carry"))
    joined = inner.join(carry, [*keys, BLOCK], "left")
    first_in_block = F.col("_lag_order").isNull()
    out = [F.col(c) for c in df.columns]
    out.append(F.when(first_in_block, F.col(f"_carry.{order}")).otherwise(F.col("_lag_order")).alias(f"prev_{order}"))
    for c in columns:
        out.append(F.when(first_in_block, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}"))
    return joined.select(*out)


def prefix_before(
    df: DataFrame,
    value: str,
    how: str = "sum",
    alias: str | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
    keys: list[str] | None = None,
    order: str = "offset",
) -> DataFrame:
    """Add the sum or max of ``value`` over the records before each one in its partition.

    A sum starts at 0; a max is null when nothing before it has a value (nulls are
    ignored). ``df`` must hold one row per (keys, order).
    """
    keys = keys or PARTITION_KEYS
    alias = alias or f"prior_{value}"
    agg = {"sum": F.sum, "max": F.max}[how]
    b = _keyed(df, keys, order, block_size)
    ordered = Window.partitionBy(*keys, BLOCK).orderBy(order)
    w = ordered.rowsBetween(Window.unboundedPreceding, -1)
    inner = b.select(
        *b.columns,
        agg(value).over(w).alias("_within"),
        F.lead(order).over(ordered).isNull().alias("_is_last"),
    )
    if how == "sum":
        block_total: Column = F.coalesce("_within", F.lit(0)) + F.coalesce(value, F.lit(0))
    else:
        block_total = F.greatest("_within", value)
    totals = inner.where(F.col("_is_last")).select(*keys, BLOCK, block_total.alias("_total"))
    wb = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, BLOCK, agg("_total").over(wb).alias("_carry"))
    joined = inner.join(carry, [*keys, BLOCK], "left")
    if how == "sum":
        combined: Column = F.coalesce("_within", F.lit(0)) + F.coalesce("_carry", F.lit(0))
    else:
        combined = F.greatest("_within", "_carry")
    return joined.select(*[F.col(c) for c in df.columns], combined.alias(alias))


def with_order_ids(df: DataFrame, order: list[str], alias: str = "row_id") -> DataFrame:
    """Store ``df`` sorted by ``order`` over many tasks, with ids that rise in this order.

    The tasks' ranges are sampled over all order columns, so a single value of the first
    ones may fill many tasks. Nulls come first. Ids rise by one within a task
    (``id >> 33``, so ``id div n`` makes groups of at most ``n`` rows) and leap between tasks.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ranged.withColumn(alias, F.monotonically_increasing_id()), "ordered")
