"""Time buckets that let window operators over one long series run in parallel.

A window ordered by time over a whole series would put the series in one task. Instead rows
are grouped by ``(series keys, bucket)`` with ``bucket = floor(time_us / bucket_us)``:

* bounded frames (trailing features, forward labels) copy the rows within one frame width
  of a bucket edge into the neighbouring bucket (a halo), compute there, and keep each
  bucket's own rows;
* unbounded neighbours (previous row, latest event, next valid value) are resolved inside the
  bucket and, for the bucket's edge rows, from a one-row-per-bucket summary carried across
  buckets by a window over that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import US_PER_DAY

DEFAULT_BUCKET_US = US_PER_DAY
BUCKET = "_bucket"
OWN = "_own"


def check_width(bucket_us: int, frame_us: int) -> None:
    if bucket_us < frame_us:
        raise ValueError(f"bucket width {bucket_us} us is narrower than the frame {frame_us} us")


def bucket_expr(us: Column | str, bucket_us: int) -> Column:
    c = F.col(us) if isinstance(us, str) else us
    return F.floor(c / F.lit(bucket_us)).cast("long")


def with_halo(df: DataFrame, us: str, bucket_us: int, lookback_us: int = 0,
              lookahead_us: int = 0) -> DataFrame:
    """Assign each row its bucket (``OWN`` true) plus halo copies (``OWN`` false).

    A row is copied into the next bucket when it lies within ``lookback_us`` before that
    bucket's start (trailing frames of the next bucket need it), and into the previous bucket
    when it lies within ``lookahead_us`` after its own bucket's start (forward frames of the
    previous bucket need it).
    """
    check_width(bucket_us, max(lookback_us, lookahead_us))
    b = bucket_expr(us, bucket_us)
    t = F.col(us)
    own = F.struct(b.alias("b"), F.lit(True).alias("own"))
    entries = [own]
    if lookback_us > 0:
        nxt = F.when(t > (b + 1) * F.lit(bucket_us) - F.lit(lookback_us),
                     F.struct((b + 1).alias("b"), F.lit(False).alias("own")))
        entries.append(nxt)
    if lookahead_us > 0:
        prv = F.when(t < b * F.lit(bucket_us) + F.lit(lookahead_us),
                     F.struct((b - 1).alias("b"), F.lit(False).alias("own")))
        entries.append(prv)
    placed = F.explode(F.array_compact(F.array(*entries))) if len(entries) > 1 else None
    if placed is None:
        return df.withColumns({BUCKET: b, OWN: F.lit(True)})
    return (df.withColumn("_place", placed)
            .withColumns({BUCKET: F.col("_place.b"), OWN: F.col("_place.own")})
            .drop("_place"))


def carry_last(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
               value: Column, name: str, inclusive: bool = True) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` at or before (or strictly before) each row
    in ``order``, looking across buckets of the same keys.

    Inside a bucket a running ``last(ignorenulls)`` gives the answer; rows with no earlier
    value in their bucket take the last value of the nearest earlier bucket, found from a
    summary with one row per (keys, bucket).
    """
    keys = list(keys)
    upper = 0 if inclusive else -1
    w_in = (Window.partitionBy(*keys, bucket).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, upper))
    tagged = df.withColumn("_v", value)
    inside = tagged.withColumn(name, F.last("_v", ignorenulls=True).over(w_in))
    order_struct = F.struct(*[F.col(c) for c in order])
    summary = (tagged.groupBy(*keys, bucket)
               .agg(F.max_by(F.col("_v"), F.when(F.col("_v").isNotNull(), order_struct))
                    .alias("_last")))
    w_b = (Window.partitionBy(*keys).orderBy(bucket)
           .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, bucket,
                             F.last("_last", ignorenulls=True).over(w_b).alias("_carry"))
    out = inside.join(summary, [*keys, bucket], "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.col("_carry"))).drop("_v", "_carry")
