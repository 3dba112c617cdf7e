"""Order-dependent acceptance of keyed edits, without a per-key sequential loop.

An edit supplies some fields; unsupplied fields keep the row's current value,
which is the stored value as changed by the *accepted* earlier edits to the
same key.  Whether an edit is accepted depends on that merged row, so
acceptance is a sequential fold in change order.

We compute the fold's fixpoint instead of running it.  Start from a guess of
which edits are accepted; rebuild every edit's before-image from the guess
with a bucketed "latest accepted supplier of each field" scan
(:func:`casework.operators.scan.latest_before`); re-decide every edit; repeat
until no decision changes.  An edit depends only on edits with smaller change
ids, so after round ``k`` the first ``k`` changes of every key are final and
the loop ends with the exact sequential answer — in practice after a few
rounds, because state-dependent rejections rarely cascade.  Each round is a
reliable checkpoint, so a lost executor costs one round, not the job.

No key's history is ever gathered into one task or one Python object: a key
with a large share of all edits is scanned in change-id buckets.  The edits of
all other keys move once, to where their stored rows are, and are decided there.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions import instant
from casework.operators.scan import change_bucket, crowded_keys, latest_before, number_in_order
from casework.runtime import cut_lineage, written

#: Unsettled keys that are few enough to be sent to every task.
FEW_KEYS = 100_000

def before(f: str) -> Column:
    """The field's value just before the edit."""
    return F.col(f"_b_{f}")


def merged(f: str) -> Column:
    """The field's value after the edit (supplied, else the value before)."""
    return F.col(f"_m_{f}")


def stage_edits(changes: DataFrame, stored: DataFrame, key: str, fields: list[str],
                stored_fields: dict[str, str] | None = None,
                carry: list[str] | None = None) -> DataFrame:
    """Attach each edit's stored row (``_st_<field>``, ``_stored``) by key.

    The stored table is first reduced to the keys the edits touch (a semi join
    against a key set bounded by the feed), so only those rows are shuffled.

    ``changes`` carries ``change_id, changed_at, actor, <key>`` and per field
    the supplied value ``f`` and flag ``f__sup``.  ``stored_fields`` maps a
    field to its stored column name when they differ; ``carry`` names further
    stored columns to attach as ``_st_<column>``.
    """
    stored_fields = stored_fields or {}
    touched = changes.select(key).where(F.col(key).isNotNull()).distinct()
    s = (stored.join(touched, key, "left_semi").dropDuplicates([key])
         .select(key, F.lit(True).alias("_stored"),
                 *[F.col(stored_fields.get(f, f)).alias(f"_st_{f}") for f in fields],
                 *[F.col(c).alias(f"_st_{c}") for c in (carry or [])]))
    return (changes.join(s, key, "left")
            .withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False))))


def resolve(staged: DataFrame, key: str, fields: list[str], pre_reason: Column,
            decide: Callable[[DataFrame], Column],
            extra: Callable[[DataFrame], DataFrame] | None = None,
            guess: Callable[[DataFrame], DataFrame] | None = None,
            crowded: list | None = None) -> DataFrame:
    """Decide every edit in change order; returns the edits with their decision.

    ``pre_reason`` is the rejection that does not depend on earlier edits (NULL
    when none).  ``decide`` gets the frame with ``_b_<f>``/``_m_<f>`` columns and
    returns the state-dependent rejection reason (NULL to accept).  ``extra``
    may add columns derived from the current acceptance guess ``_acc`` (for
    rules that look across keys) before ``decide`` runs.

    ``guess`` may name the edits (change_id) that are probably accepted; by
    default, all that ``pre_reason`` lets pass are.  It only saves rounds.
    ``crowded`` are the keys with very many edits, if they are known already.

    When decisions depend only on the key's own history (no ``extra``), a key
    whose decisions all agree with the guess is final, so later rounds only
    recompute the keys still changing.  The loop always ends: every round
    settles at least the next change of every unsettled key.

    The result holds the input columns plus ``_acc`` (accepted), ``_reason``,
    and the ``_b_<f>`` / ``_m_<f>`` before and after values of every field.
    """
    base = staged.withColumn("_pre", pre_reason)
    if crowded is None:
        crowded = crowded_keys(base, key)
    if guess is not None or extra is not None:  # they read the edits several times
        base = cut_lineage(base)
    cols = base.columns
    current = base.withColumn("_acc", F.col("_pre").isNull())
    if guess is not None:
        likely = guess(base.where("_pre IS NULL")).select("change_id", F.lit(True).alias("_acc"))
        current = base.join(likely, "change_id", "left").withColumn("_acc", F.coalesce("_acc", F.lit(False)))
    finished: list[DataFrame] = []
    while True:
        specs = {f"_p_{f}": (F.col("_acc") & F.col(f"{f}__sup"), F.col(f)) for f in fields}
        d = latest_before(current, key, specs, crowded=crowded)
        for f in fields:
            prev = F.col(f"_p_{f}")
            d = d.withColumn(f"_b_{f}", F.when(prev.isNull(), F.col(f"_st_{f}"))
                             .otherwise(prev.getField("v")))
            d = d.withColumn(f"_m_{f}", F.when(F.col(f"{f}__sup"), F.col(f)).otherwise(before(f)))
        d = d.drop(*specs.keys())
        if extra is not None:
            d = extra(d)
        d = d.withColumn("_reason", F.coalesce(F.col("_pre"), decide(d)))
        # The values after each edit follow from the others, so they aren't written.
        d = written(d.withColumn("_new", F.col("_reason").isNull()).drop(*[f"_m_{f}" for f in fields]), "edit-round")
        d = d.withColumns({f"_m_{f}": F.when(F.col(f"{f}__sup"), F.col(f)).otherwise(before(f)) for f in fields})
        keys = d.where(F.col("_new") != F.col("_acc")).select(key).distinct()
        unsettled = keys.count()
        if unsettled == 0:
            out = d.drop("_new")
            for part in finished:
                out = out.unionByName(part)
            return out
        if extra is None:
            if unsettled <= FEW_KEYS:
                keys = F.broadcast(keys)
            finished.append(d.join(keys, key, "left_anti").drop("_new"))
            d = d.join(keys, key, "left_semi")
        current = d.select(*cols, F.col("_new").alias("_acc"))


def final_rows(stored: DataFrame, resolved: DataFrame, key: str, fields: list[str],
               stored_fields: dict[str, str] | None = None) -> DataFrame:
    """Stored rows with the values of each key's last accepted edit applied.

    The last accepted edit per key is a partial ``max`` over (change_id, values),
    so a key with many edits is reduced map-side.
    """
    stored_fields = stored_fields or {}
    last = (resolved.where("_acc").groupBy(key)
            .agg(F.max(F.struct("change_id", *[merged(f).alias(f) for f in fields])).alias("_last")))
    out = stored.join(last, key, "left")
    for f in fields:
        col = stored_fields.get(f, f)
        out = out.withColumn(col, F.when(F.col("_last").isNull(), F.col(col))
                             .otherwise(F.col(f"_last.{f}")))
    return out.select(*stored.columns)


def number_accepted(resolved: DataFrame, out: str, extra_order: list[str] | None = None) -> DataFrame:
    """Accepted edits numbered 1, 2, ... in change order (history and log ids)."""
    acc = resolved.where("_acc")
    return number_in_order(acc, ["change_id", *(extra_order or [])], change_bucket(), out=out)


def as_of(stored: DataFrame, resolved: DataFrame, key: str, at, values: dict[str, str],
          stored_values: dict[str, str]) -> DataFrame:
    """Each stored row's values as of instant ``at``.

    The accepted edit with the largest change id among those stamped at or
    before ``at`` gives the values; with none, the stored values and a NULL
    ``last_change_id``.
    """
    t = instant(at)
    last = (resolved.where(F.col("_acc") & (F.col("changed_at") <= t)).groupBy(key)
            .agg(F.max(F.struct("change_id", *[merged(f).alias(f) for f in values])).alias("_l")))
    out = stored.select(key, *set(stored_values.values())).join(last, key, "left")
    return out.select(key, *[F.when(F.col("_l").isNull(), F.col(stored_values[f]))
                             .otherwise(F.col(f"_l.{f}")).alias(name)
                             for f, name in values.items()],
                      F.col("_l.change_id").alias("last_change_id"))
