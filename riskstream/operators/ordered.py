"""Ordered per-key scans that never hold a whole hot key in one task.

Many jobs walk each customer's records in (timestamp, partition, offset) order:
previous score, running average, sessions, streaks, as-of lookups. A window
partitioned by customer alone sorts all of a customer's rows in one task, and one
customer may own a third of the data.

:func:`ordered_scan` works in two levels instead:

1. Hot keys (more than ``rows_per_slice`` rows) are cut into time slices whose
   numbers rise with time; other keys are one slice. Only the hot-key list is
   broadcast; a hot key also holds more than a ten-thousandth of all rows, which
   bounds the list.
2. Rows are shuffled once by (key, slice) and windowed within it. Each slice's last
   row carries the slice's totals (row count, sums, last non-null values, maximum),
   and those rows are windowed per key, which is cheap: a hot key has only as many
   summary rows as slices. Joining the two gives every row its exact key-wide
   position, previous row, running sums, last non-null values and running maximum.

:func:`gap_sessions` uses the same two levels to give each row the start of its
activity session.

Slices follow time, so a key whose rows pile up at one instant stays in one slice;
record times that spread over the period (as event streams do) keep slices even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from riskstream.operators.skew import hot_share

# Rows of one key that one task sorts at most before the key is cut into slices.
ROWS_PER_SLICE = 1_000_000

SLICE = "_slice"


def _position(df: DataFrame, col: str):
    """A number that rises with ``col``: epoch microseconds for timestamps."""
    if isinstance(df.schema[col].dataType, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp")).cast("double")
    return F.col(col).cast("double")


def hot_slice_stats(df: DataFrame, key: Column, position: Column, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Slicing plan for hot keys: (_hot_key, _p0, _width) for the keys with more than
    ``rows_per_slice`` rows and more than their ``hot_share``. ``position`` is a number that
    rises with the scan order (epoch microseconds for time).

    Any frame whose keys match the scanned ones will do, so a job can count keys on a
    cheap column (a topic's message key) instead of decoding the body first.
    """
    return (df.select(key.alias("_hot_key"), position.alias("_pos")).where(F.col("_hot_key").isNotNull())
            .groupBy("_hot_key")
            .agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_p0"), F.max("_pos").alias("_p1"))
            .where((F.col("_rows") > rows_per_slice) & (F.col("_rows") > hot_share(df)))
            .select("_hot_key", "_p0",
                    ((F.col("_p1") - F.col("_p0")) * F.lit(float(rows_per_slice)) / F.col("_rows")).alias("_width")))


def assign_slices(df: DataFrame, key: str, ts: str, rows_per_slice: int = ROWS_PER_SLICE,
                  hot: DataFrame | None = None) -> DataFrame:
    """Add ``_slice``: 0 for ordinary keys; for hot keys, a slice number that never
    decreases with ``ts`` (a timestamp or number), sized for about ``rows_per_slice``
    rows each. ``hot`` is a precomputed :func:`hot_slice_stats` frame."""
    pos = _position(df, ts)
    if hot is None:
        hot = hot_slice_stats(df, F.col(key), pos, rows_per_slice)
    hot = F.broadcast(hot)
    out = df.join(hot, df[key] == hot["_hot_key"], "left")
    slice_no = F.when(F.col("_width") > 0, F.floor((pos - F.col("_p0")) / F.col("_width")))
    return out.withColumn(SLICE, F.coalesce(slice_no, F.lit(0)).cast("long")).drop("_hot_key", "_p0", "_width")


def ordered_scan(df: DataFrame, key: str, order: list[str], ts: str | None = None, *,
                 previous: tuple[str, ...] = (), running_sums: tuple[str, ...] = (),
                 last_non_null: tuple[str, ...] = (), running_max: tuple[str, ...] = (),
                 rows_per_slice: int = ROWS_PER_SLICE,
                 hot: DataFrame | None = None) -> DataFrame:
    """Walk each key's rows in ``order`` and add, per row:

    - ``seq``: 1-based position among the key's rows; ``key_rows``: the key's row count;
    - ``prev_<c>`` for ``c`` in ``previous``: c of the preceding row (null for the first);
    - ``run_<c>`` for ``c`` in ``running_sums``: sum of c over rows up to this one;
    - ``ffill_<c>`` for ``c`` in ``last_non_null``: last non-null c at or before this row;
    - ``max_<c>`` for ``c`` in ``running_max``: largest c at or before this row.

    ``ts`` (a timestamp column, default ``order[0]``) is what hot keys are sliced on; it
    must be the leading order column. A frame that already has ``_slice`` (from an
    earlier scan) keeps it, so a second scan reuses the slicing of the first.
    ``hot`` optionally gives the hot-key slicing plan (:func:`hot_slice_stats`).
    Rows with a null key are dropped.

    The rows are shuffled once, by (key, slice); the slice summaries are the last
    rows of that same window output, so the input is read and decoded once.
    """
    ts = ts or order[0]
    base = df.where(F.col(key).isNotNull())
    sliced = base if SLICE in base.columns else assign_slices(base, key, ts, rows_per_slice, hot)
    sliced = sliced.repartition(key, SLICE)
    order_cols = [F.col(c) for c in order]

    # Level 1: window each (key, slice) in order. The frame "up to this row" gives
    # running values; at a slice's last row they are the slice's totals.
    w = Window.partitionBy(key, SLICE).orderBy(*order_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local_cols = [F.row_number().over(w).alias("_rn"), F.count(F.lit(1)).over(whole).alias("_cnt")]
    local_cols += [F.lag(c).over(w).alias(f"_lag_{c}") for c in previous]
    local_cols += [F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(f"_lrun_{c}") for c in running_sums]
    local_cols += [F.last(c, ignorenulls=True).over(upto).alias(f"_lff_{c}") for c in last_non_null]
    local_cols += [F.max(c).over(upto).alias(f"_lmax_{c}") for c in running_max]
    local = sliced.select("*", *local_cols)

    # Level 2: each slice's last row summarises it; window the summaries per key.
    # A hot key has one summary row per slice, an ordinary key one row.
    last_rows = local.where(F.col("_rn") == F.col("_cnt"))
    per_key = Window.partitionBy(key).orderBy(SLICE)
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    off_cols = [F.col(key), F.col(SLICE),
                F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
                F.sum("_cnt").over(Window.partitionBy(key)).alias("key_rows")]
    off_cols += [F.lag(c).over(per_key).alias(f"_prev_last_{c}") for c in previous]
    off_cols += [F.coalesce(F.sum(f"_lrun_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in running_sums]
    off_cols += [F.last(f"_lff_{c}", ignorenulls=True).over(before).alias(f"_before_lnn_{c}")
                 for c in last_non_null]
    off_cols += [F.max(f"_lmax_{c}").over(before).alias(f"_before_max_{c}") for c in running_max]
    # Re-partition the (small) summary on both keys so the join keeps the row side
    # spread by (key, slice) rather than collapsing a hot key into one partition.
    offsets = last_rows.select(*off_cols).repartition(key, SLICE)

    joined = local.join(offsets, [key, SLICE], "inner")
    first = F.col("_rn") == 1
    internal = {"_rn", "_cnt"} | {f"_lag_{c}" for c in previous} | {f"_lrun_{c}" for c in running_sums} | \
        {f"_lff_{c}" for c in last_non_null} | {f"_lmax_{c}" for c in running_max}
    out_cols = [F.col(c) for c in local.columns if c not in internal]
    out_cols += [F.col("key_rows"), (F.col("_before") + F.col("_rn")).alias("seq")]
    out_cols += [F.when(first, F.col(f"_prev_last_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
                 for c in previous]
    out_cols += [(F.col(f"_lrun_{c}") + F.col(f"_before_{c}")).alias(f"run_{c}") for c in running_sums]
    out_cols += [F.coalesce(F.col(f"_lff_{c}"), F.col(f"_before_lnn_{c}")).alias(f"ffill_{c}") for c in last_non_null]
    out_cols += [F.greatest(F.col(f"_lmax_{c}"), F.col(f"_before_max_{c}")).alias(f"max_{c}") for c in running_max]
    return joined.select(*out_cols)


def gap_sessions(df: DataFrame, key: str, order: list[str], ts: str, gap_us: int, *,
                 rows_per_slice: int = ROWS_PER_SLICE,
                 hot: DataFrame | None = None) -> DataFrame:
    """Add ``session_start``: the time of the row that opened the row's session, where
    a row opens a session when it is its key's first or comes more than ``gap_us``
    microseconds after the previous row (rows in ``order``, led by timestamp ``ts``).

    One shuffle by (key, slice). Within a slice, the previous row's time gives each
    row's local opening, carried forward. Across slices, each slice's first and last
    times decide whether its first row truly opens a session; where it does not, the
    rows before the slice's first true opening take the last true opening of the
    earlier slices (a forward fill over the slice summaries).
    """
    base = df.where(F.col(key).isNotNull())
    sliced = base if SLICE in base.columns else assign_slices(base, key, ts, rows_per_slice, hot)
    sliced = sliced.repartition(key, SLICE)
    w = Window.partitionBy(key, SLICE).orderBy(*[F.col(c) for c in order])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    micros = F.unix_micros(F.col(ts))
    step1 = sliced.select("*", F.lag(micros).over(w).alias("_prev_us"), F.row_number().over(w).alias("_rn"),
                          F.count(F.lit(1)).over(whole).alias("_cnt"), F.first(micros).over(whole).alias("_first_us"))
    opens_locally = F.col("_prev_us").isNull() | (micros - F.col("_prev_us") > gap_us)
    local = step1.select("*", F.last(F.when(opens_locally, micros), ignorenulls=True).over(upto)
                         .alias("_local_open_us"))

    per_key = Window.partitionBy(key).orderBy(SLICE)
    summary = local.where(F.col("_rn") == F.col("_cnt")).select(
        key, SLICE, "_first_us", micros.alias("_last_us"), F.col("_local_open_us").alias("_last_open_us"))
    prev_last = F.lag("_last_us").over(per_key)
    summary = summary.select("*", (prev_last.isNull() | (F.col("_first_us") - prev_last > gap_us))
                             .alias("_first_opens"))
    true_last_open = F.when(F.col("_first_opens") | (F.col("_last_open_us") != F.col("_first_us")),
                            F.col("_last_open_us"))
    summary = summary.select("*", true_last_open.alias("_true_last_open"))
    carried = summary.select(
        key, SLICE, "_first_opens",
        F.last("_true_last_open", ignorenulls=True).over(per_key.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried_in_us")).repartition(key, SLICE)

    joined = local.join(carried, [key, SLICE], "inner")
    inherits = (F.col("_local_open_us") == F.col("_first_us")) & ~F.col("_first_opens")
    opened = F.when(inherits, F.col("_carried_in_us")).otherwise(F.col("_local_open_us"))
    internal = {"_prev_us", "_rn", "_cnt", "_first_us", "_local_open_us", "_first_opens", "_carried_in_us"}
    return joined.select(*[F.col(c) for c in joined.columns if c not in internal],
                         F.timestamp_micros(opened).alias("session_start"))
