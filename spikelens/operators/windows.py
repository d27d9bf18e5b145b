"""Row-ordered window operators over date-keyed series.

Every operator takes ``keys``: the columns that separate independent series
(for example ``series_id``). Windows are partitioned by them, so many series
are processed in parallel and no series sees another's rows. With no keys
the whole frame is one series; a daily series holds one row per calendar
day at most, so one task handles it comfortably.

All window columns of one call are built in a single ``select`` with the
same partitioning and order, which Spark fuses into one sort and one
``Window`` operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from spikelens.functions import pct_change as pct_change_expr
from spikelens.workspace import materialise


def ordered(keys: Sequence[str] = (), order: str = "date") -> WindowSpec:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(order)


def forward_fill(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), order: str = "date"
) -> DataFrame:
    """Each null takes the column's latest earlier non-null value, without limit.

    Values never come from later rows; nulls before a column's first value
    stay. Without keys the fill runs per time bucket (see
    ``forward_fill_blocked``) instead of in one task.
    """
    if not keys:
        return forward_fill_blocked(df, cols, keys, order)
    w = ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {c: F.last(c, ignorenulls=True).over(w).alias(c) for c in cols}
    return df.select(*[filled.get(c, F.col(c)) for c in df.columns])


def previous(col: str, keys: Sequence[str] = (), order: str = "date", n: int = 1) -> Column:
    return F.lag(col, n).over(ordered(keys, order))


def pct_change(
    df: DataFrame,
    col: str,
    out: str = "change",
    keys: Sequence[str] = (),
    order: str = "date",
) -> DataFrame:
    """Percent change from the previous row: ``(x - p) / p * 100``; null on the first row or p = 0."""
    if not keys:
        return blocked_select(
            df,
            lambda wk: [pct_change_expr(F.col(col), F.lag(col).over(ordered(wk, order))).alias(out)],
            before=1,
            order=order,
        )
    return df.withColumn(out, pct_change_expr(F.col(col), previous(col, keys, order)))


def feature_columns(sources: Sequence[str], n: int = 5) -> list[str]:
    """Feature names in vector order: per source ``lag1..lagn``, ``MA<n>``, ``STD<n>``."""
    names = []
    for s in sources:
        names += [f"{s}_lag{i}" for i in range(1, n + 1)]
        names += [f"{s}_MA{n}", f"{s}_STD{n}"]
    return names


def lag_features(
    sources: Sequence[str], n: int = 5, keys: Sequence[str] = (), order: str = "date"
) -> list[Column]:
    """``<src>_lag1..n``, ``<src>_MA<n>`` and ``<src>_STD<n>`` for each source.

    Lags are the values on the 1st..nth previous rows; MA and STD are the
    mean and sample standard deviation over the n previous rows (the
    current row is excluded, so a feature never sees its own day).
    """
    w = ordered(keys, order)
    frame = w.rowsBetween(-n, -1)
    cols: list[Column] = []
    for s in sources:
        cols += [F.lag(s, i).over(w).alias(f"{s}_lag{i}") for i in range(1, n + 1)]
        cols.append(F.avg(s).over(frame).alias(f"{s}_MA{n}"))
        cols.append(F.stddev_samp(s).over(frame).alias(f"{s}_STD{n}"))
    return cols


def trailing_mean(col: str, n: int = 5, keys: Sequence[str] = (), order: str = "date") -> Column:
    return F.avg(col).over(ordered(keys, order).rowsBetween(-n, -1))


def trailing_stddev(col: str, n: int = 5, keys: Sequence[str] = (), order: str = "date") -> Column:
    return F.stddev_samp(col).over(ordered(keys, order).rowsBetween(-n, -1))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``cols`` (only those stay live for pruning)."""
    return df.dropna(how="any", subset=list(cols))


# --- Blocked windows for one long series -------------------------------------
#
# A window without partition keys runs in a single task. For one long series
# the rows are instead numbered globally (row numbers inside time buckets plus
# the running total of earlier buckets' sizes, taken from a one-row-per-bucket
# summary), cut into blocks of BLOCK_ROWS consecutive rows, and each block gets
# a copy of the few rows just before it (and after it, for leads). Bounded row
# frames are then evaluated per block, in parallel, and the copies dropped.
# Forward fill fills inside each bucket and takes the carry-in value of
# earlier buckets from the same kind of per-bucket summary.

BLOCK_ROWS = 512


def _bucket(order: str) -> Column:
    return F.year(order)


def number_rows(df: DataFrame, keys: Sequence[str] = (), order: str = "date") -> DataFrame:
    """Add ``_g``, the 0-based position of each row in (keys, order), without a global sort.

    The input (one row per date of a series) is checkpointed first: it is read
    twice below, for the bucket sizes and for the numbering, and must not
    recompute the scans and shuffles that produced it.
    """
    bucketed = materialise(df).withColumn("_bucket", _bucket(order))
    sizes = bucketed.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order)
    numbered = bucketed.withColumn("_rn", F.row_number().over(inside))
    return (
        numbered.join(offsets, [*keys, "_bucket"])
        .withColumn("_g", F.col("_offset") + F.col("_rn") - 1)
        .drop("_bucket", "_rn", "_offset")
    )


def with_halo(
    numbered: DataFrame, before: int, after: int = 0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Rows tagged with block ``_blk`` plus flagged copies (``_halo``) of neighbouring rows.

    Copies are generated from each row in the same pass (no union), so the
    input is read once.
    """
    if before > block_rows or after > block_rows:
        raise ValueError("a block must be at least as long as the window frame")
    blk = F.floor(F.col("_g") / F.lit(block_rows)).cast("long")
    pos = F.col("_g") % F.lit(block_rows)

    def target(block: Column, halo: bool) -> Column:
        return F.struct(block.alias("_blk"), F.lit(halo).alias("_halo"))

    targets = [target(blk, False)]
    if before > 0:
        targets.append(F.when(pos >= block_rows - before, target(blk + 1, True)))
    if after > 0:
        targets.append(F.when(pos < after, target(blk - 1, True)))
    return numbered.select("*", F.inline(F.array_compact(F.array(*targets))))


def blocked_select(
    df: DataFrame,
    build,
    before: int,
    after: int = 0,
    keys: Sequence[str] = (),
    order: str = "date",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Evaluate ``build(window_keys)`` (a list of columns) over blocks of rows, in parallel.

    ``build`` receives the partition columns to use in its windows and must
    return columns whose frames reach at most ``before`` rows back and
    ``after`` rows ahead. Returns the original columns plus the built ones.
    """
    haloed = with_halo(number_rows(df, keys, order), before, after, block_rows)
    cols = build([*keys, "_blk"])
    evaluated = haloed.select(*df.columns, "_halo", *cols)
    return evaluated.where(~F.col("_halo")).drop("_halo")


def forward_fill_blocked(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), order: str = "date"
) -> DataFrame:
    """``forward_fill`` evaluated per time bucket, with carry-in values from earlier buckets.

    The input is checkpointed first because it is read twice (fill and summary).
    """
    bucketed = materialise(df).withColumn("_bucket", _bucket(order))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial = bucketed.select(
        *[F.last(c, ignorenulls=True).over(inside).alias(c) if c in cols else F.col(c) for c in df.columns],
        "_bucket",
    )
    last_in_bucket = bucketed.groupBy(*keys, "_bucket").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols]
    )
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(
        *keys, "_bucket", *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in cols]
    )
    joined = partial.join(carry, [*keys, "_bucket"])
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns]
    )
