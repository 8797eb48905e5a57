"""Type 2 history: versions of a tracked record valid over ``[valid_from, valid_to)``.

A history table has the key columns, the tracked columns, ``valid_from`` and
``valid_to`` (NULL while a version is open).  ``snapshot`` applies one run at
time ``as_of``:

* a key with no open version that appears in the run opens ``[as_of, NULL)``;
* an open version whose tracked values equal the run's (NULL equal to NULL)
  stays as it is;
* an open version whose tracked values differ is closed at ``as_of`` and a new
  version opens at ``as_of``;
* an open version whose key is absent from the run is closed at ``as_of``.

Closed versions never change.  ``replay_monthly`` computes the history that a
run at the start of every month would build, in one pass instead of one job per
month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.columns import timestamp_literal
from emporium.operators.relational import keep_max_per_key

VALID_FROM = "valid_from"
VALID_TO = "valid_to"

# An open version counts as valid until this instant in point-in-time joins.
OPEN_END = dt.datetime(9999, 12, 31)


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def newest_boundary(history: DataFrame) -> dt.datetime | None:
    """The latest valid_from or valid_to stored in a history (None when empty)."""
    row = history.agg(F.max(F.greatest(F.col(VALID_FROM), F.col(VALID_TO))).alias("b")).first()
    return None if row is None else row["b"]


def snapshot(
    history: DataFrame | None,
    current: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    as_of: dt.datetime,
    partial: bool = False,
) -> DataFrame:
    """The history after one run at ``as_of`` over ``current`` (unique on ``keys``).

    A ``partial`` run holds only the keys that may have changed; versions of others stay open.
    A key with a NULL is equal to none, so its versions end and begin anew with every run.

    Open versions and the run's rows meet in one full outer join on the key; each
    joined row yields the old version (kept or closed) and, when needed, the new
    one, through a single ``inline`` so the join is computed once.
    """
    keys, tracked = list(keys), list(tracked)
    cols = keys + tracked
    ts = timestamp_literal(as_of)
    cur = current.select(*cols).withColumn("_present", F.lit(True))
    if history is None:
        return cur.select(*cols, ts.alias(VALID_FROM), F.lit(None).cast("timestamp_ntz").alias(VALID_TO))

    hist = history.select(*cols, VALID_FROM, VALID_TO)
    closed = hist.where(F.col(VALID_TO).isNotNull())
    open_ = hist.where(F.col(VALID_TO).isNull())

    j = open_.alias("h").join(cur.alias("c"), keys, "full")
    had_open = F.col(f"h.{VALID_FROM}").isNotNull()
    in_run = F.col("c._present").isNotNull()
    same = _same(tracked, "h", "c")
    stays = in_run & same
    if partial:
        stays = stays | (~in_run & reduce(and_, [F.col(f"h.{k}").isNotNull() for k in keys]))

    def version(src: str, start: Column, end: Column) -> Column:
        return F.struct(
            *[F.col(k).alias(k) for k in keys],
            *[F.col(f"{src}.{c}").alias(c) for c in tracked],
            start.alias(VALID_FROM),
            end.alias(VALID_TO),
        )

    null_ts = F.lit(None).cast("timestamp_ntz")
    old = F.when(
        had_open,
        version("h", F.col(f"h.{VALID_FROM}"), F.when(stays, null_ts).otherwise(ts)),
    )
    new = F.when(in_run & (~had_open | ~same), version("c", ts, null_ts))
    updated = j.select(F.inline(F.filter(F.array(old, new), lambda v: v.isNotNull())))
    return closed.unionByName(updated)


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every live key."""
    return history.where(F.col(VALID_TO).isNull())


def replay_monthly(
    events: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    event_time: str,
    tie_break: Sequence[str],
    first_run: dt.datetime,
    last_run: dt.datetime,
) -> DataFrame:
    """History built by a snapshot at every month start from ``first_run`` to ``last_run``.

    Each run at ``T`` sees the events with ``event_time < T`` and takes, per key,
    the tracked values of the latest one (``tie_break`` columns, descending,
    settle equal times).  A key never leaves once it has an event, so versions
    only open and close on change.  The first run that sees an event is the month
    start after it, so each event is tagged with that run, the winner per
    ``(key, run)`` is kept by a partial aggregate, and a window over the at most
    one-row-per-month result finds the changes.  Both steps stay small per key,
    however many events one key has.
    """
    keys, tracked, tie_break = list(keys), list(tracked), list(tie_break)
    ts = F.col(event_time)
    first_ts = timestamp_literal(first_run)
    last_ts = timestamp_literal(last_run)
    next_start = F.add_months(F.trunc(ts, "month"), 1).cast("timestamp_ntz")
    tagged = (
        events.where(ts.isNotNull() & (ts < last_ts))
        .withColumn("_run", F.greatest(next_start, first_ts))
        .select(*keys, "_run", event_time, *tie_break, *tracked)
    )
    winners = keep_max_per_key(tagged, keys + ["_run"], [F.col(event_time), *[F.col(c) for c in tie_break]])
    w = Window.partitionBy(*keys).orderBy("_run")
    prev_same = F.lit(True)
    for c in tracked:
        prev_same = prev_same & F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    first_of_key = F.lag(F.col("_run")).over(w).isNull()
    changes = winners.select(*keys, *tracked, "_run", (first_of_key | ~prev_same).alias("_opens"))
    opened = changes.where("_opens")
    w2 = Window.partitionBy(*keys).orderBy("_run")
    return opened.select(
        *keys,
        *tracked,
        F.col("_run").alias(VALID_FROM),
        F.lead(F.col("_run")).over(w2).alias(VALID_TO),
    )


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    ts: str,
) -> DataFrame:
    """Join each fact to the version of its key valid at ``ts``.

    The condition is the key equality plus ``valid_from <= ts < coalesce(valid_to,
    9999-12-31)``; the equality makes it an ordinary shuffled (or adaptive
    broadcast) join with the range as a residual filter, and adaptive execution
    splits a key that holds a large share of the facts.
    """
    h = history.select(
        F.col(key).alias("_hk"),
        *[F.col(c).alias(f"_h_{c}") for c in history.columns if c != key],
    )
    end = F.coalesce(F.col(f"_h_{VALID_TO}"), timestamp_literal(OPEN_END))
    cond = (
        (F.col(key) == F.col("_hk"))
        & (F.col(f"_h_{VALID_FROM}") <= F.col(ts))
        & (F.col(ts) < end)
    )
    return facts.join(h, cond, "inner")


def integrity_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and issue: two open versions, overlapping versions, or empty intervals.

    Overlap is found without pairing versions: sorted by ``valid_from``, a key's
    versions overlap exactly when some version starts before the running maximum
    end of the versions before it (an open version ends never).  The window runs
    over one key's versions, which a history keeps few per key.
    """
    keys = list(keys)
    far = timestamp_literal(OPEN_END)
    end = F.coalesce(F.col(VALID_TO), far)
    # Versions that end before they start hold no instant and overlap nothing.
    real_end = F.when(end > F.col(VALID_FROM), end)
    w = Window.partitionBy(*keys).orderBy(F.col(VALID_FROM), end).rowsBetween(Window.unboundedPreceding, -1)
    marked = history.select(
        *keys,
        VALID_FROM,
        VALID_TO,
        (real_end.isNotNull() & (F.col(VALID_FROM) < F.max(real_end).over(w))).alias("_overlaps"),
    )
    per_key = marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(F.col(VALID_TO).isNull()).alias("_open"),
        F.count_if(F.coalesce(F.col("_overlaps"), F.lit(False))).alias("_overlap"),
        F.count_if(F.col(VALID_TO) <= F.col(VALID_FROM)).alias("_empty"),
    )
    issues = F.filter(
        F.array(
            F.when(F.col("_open") > 1, F.lit("two_open_versions")),
            F.when(F.col("_overlap") > 0, F.lit("overlap")),
            F.when(F.col("_empty") > 0, F.lit("empty_interval")),
        ),
        lambda x: x.isNotNull(),
    )
    return per_key.select(*keys, F.explode(issues).alias("issue"), "n_versions")
