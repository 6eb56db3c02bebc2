"""Interval joins: an equi-join on a key plus a time band.

Batch plan: besides the key, both sides join on a time bucket as wide as the band. A
right row at time t can only match left rows whose band ``[ts, ts + band]`` covers t,
so each left row is sent to the (at most two) buckets its band touches and each right
row to its own bucket; every matching pair meets in exactly one bucket. The bucket
spreads a hot key over its time span instead of one task, and a pair is never built
outside its band. Null keys never match.

Streaming plan: Spark's stream-stream join with a watermark on each side and the band
as the range condition, which lets Spark drop join state once the watermark passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.time import epoch_micros, instant
from rivulet.operators.windows import _interval_micros


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, band: str) -> DataFrame:
    """Inner join of rows with equal keys where ``left_time <= right_time <= left_time + band``.

    Both ends are inclusive and every matching pair is emitted. The result keeps all
    columns of both sides under the aliases ``u`` (left) and ``o`` (right), so callers
    pick columns as ``u.name`` or ``o.amount``.
    """
    width = _interval_micros(band)
    if width <= 0:
        raise ValueError("band must be positive")
    lt, rt = epoch_micros(left_time), epoch_micros(right_time)
    lbucket = F.floor(lt / width)
    u = (left.alias("u").withColumn("_lb", F.explode(F.array(lbucket, lbucket + 1)))
         .withColumn("_lt", lt))
    o = right.alias("o").withColumn("_rb", F.floor(rt / width)).withColumn("_rt", rt)
    cond = ((F.col(f"u.{left_key}") == F.col(f"o.{right_key}"))
            & (F.col("_lb") == F.col("_rb"))
            & (F.col("_rt") >= F.col("_lt")) & (F.col("_rt") <= F.col("_lt") + width))
    return u.join(o, cond, "inner").drop("_lb", "_lt", "_rb", "_rt")


def latest_before(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_time: str, right_time: str,
                  band: str, left_cols: list[str]) -> DataFrame:
    """Each right row with the latest left row of its key at most ``band`` earlier, as struct ``u``.

    Left rows at the same time count in the order of ``left_cols``, the last one winning. Both ends of
    the band are inclusive; right rows without such a left row, or with a null key, are left out.

    Both sides are cut into band-wide slices of time. The latest left row is in the right row's own
    slice, where a window finds it, or is the last one of the slice before. So no pairs are built,
    and a hot key is spread over its time span.
    """
    width = _interval_micros(band)
    at = F.struct(F.col("_t"), *[F.col(c) for c in left_cols])
    u = (left.where(F.col(left_key).isNotNull()).withColumn("_t", epoch_micros(left_time))
         .select(F.col(left_key).alias("_k"), "_t", at.alias("u")))
    o = (right.where(F.col(right_key).isNotNull())
         .select(F.col(right_key).alias("_k"), epoch_micros(right_time).alias("_t"), F.struct("*").alias("_o")))
    slice_no = F.floor(F.col("_t") / width)
    last = u.groupBy("_k", (slice_no + 1).alias("_slice")).agg(F.max("u").alias("_earlier"))
    so_far = (Window.partitionBy("_k", "_slice").orderBy("_t", F.col("_o").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (u.unionByName(o, allowMissingColumns=True).withColumn("_slice", slice_no)
            .withColumn("u", F.max("u").over(so_far)).where("_o IS NOT NULL").join(last, ["_k", "_slice"], "left")
            .withColumn("u", F.coalesce("u", "_earlier")))
    return rows.where(F.col("u._t") >= F.col("_t") - width).select("_o.*", F.col("u").dropFields("_t").alias("u"))


def stream_interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                         left_time: str, right_time: str, band: str,
                         watermark: str = "1 second") -> DataFrame:
    """The same join on two streams, each with an event-time watermark bounding its state.

    Zone-less times are converted to instants for the watermark; aliases ``u`` and
    ``o`` name the sides and ``u_time``/``o_time`` their event instants. The band-wide
    time bucket is part of the key here too, so a probe only walks the stored rows of
    its key within its band, not every row a hot key ever stored.
    """
    width = _interval_micros(band)
    lbucket = F.floor(epoch_micros(left_time) / width)
    u = (left.withColumn("u_time", instant(left_time)).withWatermark("u_time", watermark)
         .withColumn("_lb", F.explode(F.array(lbucket, lbucket + 1))).alias("u"))
    o = (right.withColumn("o_time", instant(right_time)).withWatermark("o_time", watermark)
         .withColumn("_rb", F.floor(epoch_micros(right_time) / width)).alias("o"))
    cond = ((F.col(f"u.{left_key}") == F.col(f"o.{right_key}"))
            & (F.col("u._lb") == F.col("o._rb"))
            & (F.col("o.o_time") >= F.col("u.u_time"))
            & (F.col("o.o_time") <= F.col("u.u_time") + F.expr(f"INTERVAL {band}")))
    return u.join(o, cond, "inner")
