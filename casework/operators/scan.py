"""Skew-safe ordered scans: consecutive numbering and "latest earlier row" lookups.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, which stalls when one key holds a large share of the data.  Both
helpers here split each key's ordered sequence into buckets that are monotone
in the sort order, work inside each (key, bucket) in parallel, and carry a
small per-bucket summary across buckets — a two-level parallel prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of one bucket in change-id units: a bucket holds at most this many changes.
CHANGE_BUCKET = 1 << 18

# About how many rows of one key a task receives in a lookup.
LOOKED_UP_AT_ONCE = 100_000


def change_bucket(order_col: str = "change_id", width: int | None = None) -> Column:
    """Bucket of consecutive order values (``CHANGE_BUCKET`` wide unless given)."""
    return F.floor(F.col(order_col) / F.lit(width or CHANGE_BUCKET)).cast("long")


def crowded_keys(df: DataFrame, key: str) -> list:
    """The keys with more rows than a range of change ids can hold.

    There are few of them, however many rows ``df`` has: at most one for every
    ``CHANGE_BUCKET`` rows.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") > CHANGE_BUCKET).select(key).collect()]


def key_ranges(key: str, bucket: Column, crowded: list) -> Column:
    """``bucket`` for the rows of crowded keys, and for rows without a key; the others stay together."""
    return F.when(F.col(key).isNull() | F.col(key).isin(crowded), bucket).otherwise(F.lit(-1))


def number_in_order(df: DataFrame, order_cols: list, bucket: Column, by: list[str] | None = None,
                    start: int | Column = 1, out: str = "seq", crowded: list | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... (plus ``start - 1``) per ``by`` group in ``order_cols`` order.

    ``bucket`` must not decrease along the order within a group.  Row counts per
    (group, bucket) are partial aggregates, their running totals are computed
    over the small summary, and ``row_number`` runs within each (group, bucket).
    If it is known that no group is ``crowded`` (an empty list), none is split.
    """
    by = list(by or [])
    if crowded == []:
        number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_cols))
        return df.withColumn(out, (number + (start if isinstance(start, Column) else F.lit(start)) - 1).cast("long"))
    d = df.withColumn("_bucket", bucket)
    counts = d.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = Window.partitionBy(*by, "_bucket").orderBy(*order_cols)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (d.join(offsets, [*by, "_bucket"])
            .withColumn(out, (F.row_number().over(local) + F.col("_off") + start_col - 1)
                        .cast("long"))
            .drop("_bucket", "_off"))


def max_before(df: DataFrame, key: str | None, specs: dict[str, Column],
               order_cols: list[str] | None = None, bucket: Column | None = None,
               crowded: list | None = None) -> DataFrame:
    """For each row, the maximum of each ``specs`` value over the earlier rows of its key.

    "Earlier" follows ``order_cols`` (default ``change_id``), which must
    identify a row within its key; ``key=None`` scans the whole table as one
    sequence.  Rows are split into ``bucket`` ranges that are monotone in the
    order (default: change-id ranges).  A running max runs per (key, bucket);
    each bucket's maximum is carried to later buckets through a per-key prefix
    over the small bucket summaries, so no key or bucket is ever larger than
    one bucket's rows.

    ``crowded`` may name the keys with very many rows (:func:`crowded_keys`).
    Then only those are split and carried, and the rows of all others move once,
    or not at all if they lie together by key already.
    """
    order_cols = order_cols or ["change_id"]
    bucket = bucket if bucket is not None else change_bucket(order_cols[0])
    keys = [key] if key else []
    if crowded is not None:
        bucket = key_ranges(key, bucket, crowded)
    d = df.withColumn("_bucket", bucket)
    d = d.select("*", *[v.alias(f"_m_{n}") for n, v in specs.items()])
    local_w = (Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = d.select("*", *[F.max(f"_m_{n}").over(local_w).alias(f"_l_{n}") for n in specs])
    if crowded == []:
        kept = [c for c in d.columns if c != "_bucket" and c not in {f"_m_{n}" for n in specs}]
        return local.select(*kept, *[F.col(f"_l_{n}").alias(n) for n in specs])
    split = d if crowded is None else d.where(F.col(key).isin(crowded))
    summary = split.groupBy(*keys, "_bucket").agg(*[F.max(f"_m_{n}").alias(f"_s_{n}") for n in specs])
    carry_w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_bucket",
                           *[F.max(f"_s_{n}").over(carry_w).alias(f"_p_{n}") for n in specs])
    out = local.join(carry, [*keys, "_bucket"], "left")
    for n in specs:
        out = out.withColumn(n, F.greatest(F.col(f"_l_{n}"), F.col(f"_p_{n}")))
    drop = ["_bucket"] + [f"_{p}_{n}" for n in specs for p in ("m", "l", "p")]
    return out.drop(*drop)


def sum_before(df: DataFrame, key: str, sums: dict[str, str]) -> DataFrame:
    """For each row, sums over the rows of its key with smaller ``change_id``; one row per key and change.

    ``sums`` maps an output name to the column that is summed.
    """
    d = df.withColumn("_bucket", change_bucket())
    earlier = Window.partitionBy(key, "_bucket").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (d.groupBy(key, "_bucket").agg(*[F.sum(v).alias(f"_a_{n}") for n, v in sums.items()])
             .select(key, "_bucket", *[F.coalesce(F.sum(f"_a_{n}").over(before), F.lit(0)).alias(f"_c_{n}") for n in sums]))
    return (d.withColumns({n: F.coalesce(F.sum(v).over(earlier), F.lit(0)) for n, v in sums.items()}).join(carry, [key, "_bucket"])
            .withColumns({n: F.col(n) + F.col(f"_c_{n}") for n in sums}).drop("_bucket", *[f"_c_{n}" for n in sums]))


def latest_before(df: DataFrame, key: str, specs: dict[str, tuple[Column, Column]],
                  order_cols: list[str] | None = None, bucket: Column | None = None,
                  crowded: list | None = None) -> DataFrame:
    """For each row, the value carried by the latest earlier row of its key meeting a condition.

    ``specs`` maps an output name to ``(condition, value)``.  The output column
    is a struct ``<o0.., v>`` (the order columns, then the value) of the latest
    earlier row of the same ``key`` whose condition holds, or NULL when there is
    none — so a NULL *value* stays distinguishable from "no such row".
    """
    order_cols = order_cols or ["change_id"]
    order_fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols)]
    marks = {n: F.when(cond, F.struct(*order_fields, val.alias("v")))
             for n, (cond, val) in specs.items()}
    return max_before(df, key, marks, order_cols, bucket, crowded)


def look_up(df: DataFrame, key: str, table: DataFrame, how: str = "inner", counted: DataFrame | None = None) -> DataFrame:
    """``df`` joined with ``table`` on ``key``, though one key may hold a large share of the rows of ``df``.

    Rows of such a key, and those without one, are dealt over several tasks, each
    of which gets the key's rows of ``table``.  ``how`` is ``inner`` or ``left``.
    ``counted`` may give the rows of ``df`` before costly steps, to count keys in.
    """
    rows = df if counted is None else counted
    frequent = F.broadcast(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                           .where(F.col("_n") > LOOKED_UP_AT_ONCE)
                           .select(key, F.ceil(F.col("_n") / LOOKED_UP_AT_ONCE).alias("_pieces")))
    pieces = F.when(F.col(key).isNull(), 1024).otherwise(F.coalesce("_pieces", F.lit(1)))
    dealt = df.join(frequent, key, "left").withColumn("_piece", F.pmod(F.xxhash64(*df.columns), pieces)).drop("_pieces")
    copies = (table.join(frequent, key, "left")
              .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1))).drop("_pieces"))
    return dealt.join(copies, [key, "_piece"], how).drop("_piece")
