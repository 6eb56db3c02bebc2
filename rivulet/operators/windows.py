"""Tumbling-window reports and the arrival-order watermark.

Windows are epoch-aligned and half-open, ``[start, start + size)``; empty windows emit
nothing. Distinct counts are computed as a two-level aggregate: first per
``(window, value)``, then per window. Both levels aggregate partially before their
shuffle, so a hot value or a hot window never gathers its raw rows in one task, and
the same plan runs on a stream in append mode (Spark rejects ``count(DISTINCT)`` on
streams).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.time import epoch_micros, ntz_from_micros, tumble_start
from rivulet.operators.scan import neighbour, seq_bucket

_DAY = 86_400_000_000


def _interval_micros(size: str) -> int:
    """Microseconds in a duration such as '5 seconds', '3 second', '1 hour' or '10 minutes'."""
    amount, unit = size.split()
    unit = unit.lower()
    unit = unit[:-1] if unit.endswith("s") else unit
    scale = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
             "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}
    if unit not in scale:
        raise ValueError(f"unsupported duration unit in {size!r}")
    return int(float(amount) * scale[unit])


def tumbling_report(rows: DataFrame, time_col: str, size: str, product_col: str = "product",
                    amount_col: str = "amount") -> DataFrame:
    """Spend report per tumbling window: distinct products, total amount, row count.

    Columns: ``window_start, product_count, total_amount, order_nums``. Null products
    are not counted as a product but their rows count as orders; ``total_amount`` is
    null when every amount in the window is null.
    """
    per_product = (rows
                   .groupBy(tumble_start(time_col, size).alias("window_start"), F.col(product_col))
                   .agg(F.sum(amount_col).alias("_amount"), F.count(F.lit(1)).alias("_rows")))
    return (per_product.groupBy("window_start")
            .agg(F.count(product_col).alias("product_count"),
                 F.sum("_amount").alias("total_amount"),
                 F.sum("_rows").alias("order_nums")))


def window_distinct_count(rows: DataFrame, time_col: str, size: str, value_col: str,
                          out_col: str = "id_count") -> DataFrame:
    """Exact number of distinct non-null ``value_col`` values per tumbling window."""
    pairs = (rows.groupBy(tumble_start(time_col, size).alias("window_start"), F.col(value_col))
             .agg(F.count(F.lit(1)).alias("_rows")))
    return pairs.groupBy("window_start").agg(F.count(value_col).alias(out_col))


def _sketched(value_col: str) -> Column:
    """About the number of distinct non-null values: exact up to thousands, then within about 1%."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(value_col, 16)).cast("bigint")


def approx_window_distinct(rows: DataFrame, time_col: str, size: str, value_col: str) -> DataFrame:
    """Sketched number of distinct ``value_col`` values per window.

    One pass: a window's sketch is bounded in size and merged map-side, whatever its number of
    values. Columns: ``window_start, distinct_count``.
    """
    return (rows.groupBy(tumble_start(time_col, size).alias("window_start"))
            .agg(_sketched(value_col).alias("distinct_count")))


def approx_tumbling_report(rows: DataFrame, time_col: str, size: str,
                           product_col: str = "product", amount_col: str = "amount") -> DataFrame:
    """:func:`tumbling_report` with a sketched product count; totals and row counts are exact."""
    return (rows.groupBy(tumble_start(time_col, size).alias("window_start"))
            .agg(_sketched(product_col).alias("product_count"), F.sum(amount_col).alias("total_amount"),
                 F.count(F.lit(1)).alias("order_nums")))


#: Columns of :func:`partial_report`.
PARTIAL_REPORT_SCHEMA = "window_start timestamp_ntz, products binary, total_amount bigint, order_nums bigint"


def partial_report(rows: DataFrame, time_col: str, size: str, product_col: str = "product", amount_col: str = "amount") -> DataFrame:
    """What :func:`merged_report` needs to know of some of the rows: a sketch and two totals per window."""
    return (rows.groupBy(tumble_start(time_col, size).alias("window_start"))
            .agg(F.theta_sketch_agg(product_col, 16).alias("products"), F.sum(amount_col).cast("bigint").alias("total_amount"),
                 F.count(F.lit(1)).alias("order_nums")))


def merged_report(partials: DataFrame) -> DataFrame:
    """:func:`approx_tumbling_report` from the partial reports of any parts that make up all rows."""
    return partials.groupBy("window_start").agg(
        F.theta_sketch_estimate(F.theta_union_agg("products", 16)).cast("bigint").alias("product_count"),
        F.sum("total_amount").alias("total_amount"), F.sum("order_nums").alias("order_nums"))


def greatest_before(points: DataFrame, at: str, value: str, widths: list[int]) -> DataFrame:
    """Add ``_before``: the greatest ``value`` at any smaller ``at``, null if there is none.

    ``points`` has one row per ``at``. A window inside each slice of ``widths[0]`` finds the greatest
    earlier value there; the slices' own maxima, one row each, are scanned the same way in slices of
    the next width. So a task sorts one slice, or one row per slice of the last width.
    """
    def earlier(value_col: str, window) -> Column:
        return F.max(value_col).over(window.orderBy(at).rowsBetween(Window.unboundedPreceding, -1))

    if not widths:
        return points.withColumn("_before", earlier(value, Window))
    number = f"{at}_slice"
    points = points.withColumn(number, F.floor(F.col(at) / widths[0]))
    slices = points.groupBy(number).agg(F.max(value).alias("_greatest"))
    carried = greatest_before(slices, number, "_greatest", [w // widths[0] for w in widths[1:]])
    return (points.withColumn("_within", earlier(value, Window.partitionBy(number)))
            .join(carried.select(number, F.col("_before").alias("_carried")), number)
            .withColumn("_before", F.greatest("_within", "_carried")).drop(number, "_within", "_carried"))


def marks_by_arrival(arrivals: DataFrame, delay: str, behind: int = 1, bucket: str = "1 second") -> DataFrame:
    """The watermark in force at each arrival, from ``_a`` (distinct arrivals, in microseconds) and
    ``_tmax`` (the latest event time that came with each): columns ``_a, _mark``.

    The watermark is the latest event time among arrivals at least ``behind`` places earlier, minus
    ``delay``; null where there is none. ``bucket`` is the span of arrivals that one task sorts.
    """
    for _ in range(behind - 1):
        arrivals = (neighbour(arrivals, [], seq_bucket("_a", _DAY), ["_a"], ["_tmax"], "previous", "_p")
                    .select("_a", F.col("_p._tmax").alias("_tmax")))
    return (greatest_before(arrivals, "_a", "_tmax", [_interval_micros(bucket), _DAY])
            .select("_a", (F.col("_before") - _interval_micros(delay)).alias("_mark")))


def arrival_marks(rows: DataFrame, event_col: str, arrival_col: str, delay: str,
                  bucket: str = "1 second") -> DataFrame:
    """The event-time watermark in force at each distinct arrival time: ``_a`` (arrival,
    epoch microseconds) and ``_mark`` (largest event time, in microseconds, among rows
    that arrived strictly earlier, minus ``delay``; null for the first arrival)."""
    arrivals = rows.groupBy(epoch_micros(arrival_col).alias("_a")).agg(F.max(epoch_micros(event_col)).alias("_tmax"))
    return marks_by_arrival(arrivals, delay, bucket=bucket)


def with_watermark_column(rows: DataFrame, marks: DataFrame, arrival_col: str,
                          bucket: str = "1 second", out_col: str = "watermark") -> DataFrame:
    """Attach to each row the watermark of its arrival time from :func:`arrival_marks`."""
    return (rows.join(marks, epoch_micros(arrival_col) == F.col("_a"), "left")
            .withColumn(out_col, ntz_from_micros(F.col("_mark")))
            .drop("_a", "_mark"))


def arrival_watermark(rows: DataFrame, event_col: str, arrival_col: str, delay: str,
                      bucket: str = "1 second", out_col: str = "watermark") -> DataFrame:
    """Attach the event-time watermark each row meets on arrival (see :func:`arrival_marks`).

    Rows arrive in ``arrival_col`` order and rows with equal arrival time arrive together.
    """
    marks = arrival_marks(rows, event_col, arrival_col, delay, bucket)
    return with_watermark_column(rows, marks, arrival_col, out_col)


def late_by_arrival(rows: DataFrame, event_col: str, arrival_col: str, delay: str,
                    size: str, out_col: str = "late") -> DataFrame:
    """Flag rows whose tumbling window had closed when they arrived.

    A row is late when some row that arrived strictly earlier had an event time at least
    ``delay`` past the end of the row's window. For window ``k`` that holds whenever the
    earliest arrival among rows with event time ``>= end(k) + delay`` precedes the row's
    arrival. Those earliest arrivals come from one small table with a row per window
    (a suffix minimum over window indices, day by day), so the rows are only joined with a table
    bounded by the time span, which adaptive execution broadcasts after measuring it;
    the rows themselves are not shuffled.
    """
    size_us = _interval_micros(size)
    delay_us = _interval_micros(delay)
    t = epoch_micros(event_col)
    window_index = F.floor(t / size_us)
    # The last window a row closes: the largest k with end(k) + delay <= t.
    closes_up_to = F.floor((t - delay_us) / size_us) - 1
    closers = (rows.groupBy(closes_up_to.alias("_k"))
               .agg(F.min(epoch_micros(arrival_col)).alias("_first")))
    windows = rows.select(window_index.alias("_k")).distinct().withColumn(
        "_first", F.lit(None).cast("bigint"))
    # Negated, the earliest arrival at any later window is the greatest value at any smaller index.
    negated = (closers.unionByName(windows).groupBy((-F.col("_k")).alias("_i"))
               .agg((-F.min("_first")).alias("_latest")))
    thresholds = (greatest_before(negated, "_i", "_latest", [max(_DAY // size_us, 1)])
                  .select((-F.col("_i")).alias("_k"), (-F.greatest("_latest", "_before")).alias("_closed_at")))
    return (rows.join(thresholds, window_index == F.col("_k"), "left")
            .withColumn(out_col, F.coalesce(F.col("_closed_at") < epoch_micros(arrival_col),
                                            F.lit(False)))
            .drop("_k", "_closed_at"))


def is_late(time_col: str, size: str, watermark_col: str = "watermark") -> Column:
    """True when the row's tumbling window has closed: its end is at or before the watermark."""
    size_us = _interval_micros(size)
    t = epoch_micros(time_col)
    window_end = t - F.pmod(t, F.lit(size_us)) + size_us
    return F.coalesce(window_end <= epoch_micros(watermark_col), F.lit(False))
