"""Type 2 slowly changing dimensions.

A dimension is rebuilt from its previous state and one staged batch; the previous
state is never overwritten in place. Only current rows take part in the merge:
expired history passes straight through. The staged batch is reduced to one row per
key before it meets the dimension, so a key that holds a large share of the batch
cannot skew the join; Spark's adaptive execution broadcasts that reduced side when
its measured size is small and falls back to a skew-aware sort-merge join otherwise.

Expiry sets ``Is_Current`` false, ``Effective_To`` to the batch date and
``Updated_At`` to now. Inserts see the result of the expiry. Validity is the
half-open interval ``[Effective_From, Effective_To)``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parse import date_literal, timestamp_literal
from strata.functions.text import blank_as_empty, clean_key, null_or_blank
from strata.operators.columns import column_defaults, update_where
from strata.operators.keys import with_surrogate_keys

OPEN_END = "9999-12-31"
VERSION_COLUMNS = ["Effective_From", "Effective_To", "Is_Current", "Created_At", "Updated_At"]

_K = "__key"
_L = "__member"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the current rows joined with the batch.

    Both the updated current rows and the inserts derive from this join; writing
    it once to the checkpoint folder means neither the constraint check nor the
    final write repeats the shuffle, and a lost executor never forces the join
    to be recomputed from the sources.
    """
    return df.checkpoint(eager=True)


def split_current(dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current rows, all other rows)."""
    is_current = F.coalesce(F.col("Is_Current"), F.lit(False))
    return dim.filter(is_current), dim.filter(~is_current)


def expire(rows: DataFrame, flag: Column, batch_date: _dt.date, now: _dt.datetime) -> DataFrame:
    """Close the rows where ``flag`` holds; leave the others unchanged."""
    return update_where(rows, flag, {"Is_Current": F.lit(False), "Effective_To": date_literal(batch_date),
                                     "Updated_At": timestamp_literal(now)})


def new_versions(rows: DataFrame, columns: list[str], batch_date: _dt.date,
                 now: _dt.datetime) -> DataFrame:
    """Open versions for ``rows``: their ``columns`` plus the default version columns."""
    ts = timestamp_literal(now)
    return column_defaults(rows.select(*columns), {
        "Effective_From": date_literal(batch_date), "Effective_To": date_literal(OPEN_END),
        "Is_Current": F.lit(True), "Created_At": ts, "Updated_At": ts})


def append_versions(kept: DataFrame, inserted: DataFrame, sk: str, dim: DataFrame) -> DataFrame:
    """``kept`` plus ``inserted`` keyed above the largest key of ``dim``, in ``kept``'s column order."""
    keyed = with_surrogate_keys(inserted, sk, existing=dim)
    return kept.unionByName(keyed.select(*kept.columns))


def _tracked_tuple(tracked: list[str]) -> Column:
    return F.struct(*[blank_as_empty(c).alias(c) for c in tracked])


def merged(dim: DataFrame, step: Callable[[DataFrame], tuple[DataFrame, DataFrame]], sk: str) -> DataFrame:
    """The whole dimension after a step on its current rows, which returns them and the new versions."""
    current, history = split_current(dim)
    kept, new = step(current)
    return append_versions(history.unionByName(kept), new, sk, dim)


def attribute_step(current: DataFrame, staged: DataFrame, key: str, tracked: list[str], carried: list[str],
                   batch_date: _dt.date, now: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into the current rows of a dimension versioned on ``tracked`` attributes.

    A current row expires when some staged row with the same ``key`` differs from
    it in any tracked column, NULL counted as ''. Then every staged row whose key
    has no current row left is inserted, one version per staged row, copying
    ``carried`` columns. Keys compare with trailing spaces ignored. Returns the given
    rows, some of them expired, and the new versions without their surrogate key.
    """
    staged_k = staged.withColumn(_K, clean_key(key))
    per_key = (staged_k.groupBy(_K)
               .agg(F.min(_tracked_tuple(tracked)).alias("__lo"),
                    F.max(_tracked_tuple(tracked)).alias("__hi")))
    joined = current.withColumn(_K, clean_key(key)).join(per_key, _K, "left")
    changed = F.col("__lo").isNotNull() & (
        (F.col("__lo") != F.col("__hi")) | (F.col("__lo") != _tracked_tuple(tracked)))
    flagged = materialize(joined.withColumn("__expire", changed).drop("__lo", "__hi"))
    kept_current = expire(flagged, F.col("__expire"), batch_date, now)
    survivors = flagged.filter(~F.col("__expire")).select(_K)
    inserts = staged_k.join(survivors, _K, "left_anti")
    return kept_current.select(*current.columns), new_versions(inserts, carried, batch_date, now)


def scd2_attributes(dim: DataFrame, staged: DataFrame, key: str, tracked: list[str],
                    carried: list[str], batch_date: _dt.date, now: _dt.datetime,
                    sk: str) -> DataFrame:
    """The whole dimension after :func:`attribute_step`."""
    return merged(dim, lambda current: attribute_step(current, staged, key, tracked, carried, batch_date, now), sk)


def staged_pairs(staged: DataFrame, parent: str, member: str) -> DataFrame:
    """Distinct (parent, member) pairs with a non-empty parent, trailing spaces removed."""
    return (staged.filter(~null_or_blank(parent))
            .select(clean_key(parent).alias(parent), clean_key(member).alias(member))
            .distinct())


def membership_step(current: DataFrame, staged: DataFrame, parent: str, member: str, batch_date: _dt.date,
                    now: _dt.datetime, expire_on: str = "parent") -> tuple[DataFrame, DataFrame]:
    """Merge a batch into the current rows of a dimension of (parent, member) pairs such as operator-licensee.

    ``expire_on="parent"`` reproduces the original load: a current row expires when
    its parent has a staged pair with a different member (NULL counted as ''), and
    a staged pair is inserted when no current row has an equal parent and an equal
    member under plain equality, so a NULL member never matches. A parent with
    several members therefore expires and reinserts all of them on every run.

    ``expire_on="pair"`` is idempotent: a current row expires only when its parent
    is staged without that member, and members compare with NULL equal to ''.

    Returns the given rows, some of them expired, and the new versions without their surrogate key.
    """
    if expire_on not in ("parent", "pair"):
        raise ValueError("expire_on must be 'parent' or 'pair'")
    pairs = staged_pairs(staged, parent, member)
    cur = current.withColumns({_K: clean_key(parent), _L: blank_as_empty(member)})
    if expire_on == "parent":
        per_parent = (pairs.groupBy(F.col(parent).alias(_K))
                      .agg(F.min(blank_as_empty(member)).alias("__lo"),
                           F.max(blank_as_empty(member)).alias("__hi")))
        flagged = cur.join(per_parent, _K, "left").withColumn(
            "__expire", F.col("__lo").isNotNull()
            & ((F.col("__lo") != F.col("__hi")) | (F.col("__lo") != F.col(_L))))
    else:
        parents = pairs.select(F.col(parent).alias(_K)).distinct().withColumn("__staged", F.lit(True))
        members = (pairs.select(F.col(parent).alias(_K), blank_as_empty(member).alias(_L))
                   .distinct().withColumn("__kept", F.lit(True)))
        flagged = (cur.join(parents, _K, "left").join(members, [_K, _L], "left")
                   .withColumn("__expire", F.col("__staged").isNotNull() & F.col("__kept").isNull()))
    flagged = materialize(flagged)
    kept_current = expire(flagged, F.col("__expire"), batch_date, now)
    survivors = flagged.filter(~F.col("__expire"))
    if expire_on == "parent":
        survivors = survivors.select(F.col(_K).alias("__sk"), clean_key(member).alias("__sm"))
        match = (F.col(parent) == F.col("__sk")) & (F.col(member) == F.col("__sm"))
    else:
        survivors = survivors.select(F.col(_K).alias("__sk"), F.col(_L).alias("__sm"))
        match = (F.col(parent) == F.col("__sk")) & (blank_as_empty(member) == F.col("__sm"))
    inserts = pairs.join(survivors, match, "left_anti")
    return kept_current.select(*current.columns), new_versions(inserts, [parent, member], batch_date, now)


def scd2_membership(dim: DataFrame, staged: DataFrame, parent: str, member: str,
                    batch_date: _dt.date, now: _dt.datetime, sk: str,
                    expire_on: str = "parent") -> DataFrame:
    """The whole dimension after :func:`membership_step`."""
    return merged(dim, lambda current: membership_step(current, staged, parent, member, batch_date, now, expire_on), sk)
