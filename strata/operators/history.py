"""Questions asked of Type 2 history: validity, transitions, integrity and churn.

None of these emits all pairs of versions within a key. Pair counts are computed
from per-(key, date) aggregates, so a key with very many versions costs as much as
its number of distinct dates, not the square of its rows.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.parse import date_literal

OPEN_END = "9999-12-31"


def point_in_time(dim: DataFrame, day: _dt.date | str) -> DataFrame:
    """Versions valid on ``day``: ``Effective_From <= day < Effective_To``, NULL end open."""
    d = date_literal(day)
    return dim.filter((F.col("Effective_From") <= d)
                      & (F.col("Effective_To").isNull() | (d < F.col("Effective_To"))))


def version_counts(dim: DataFrame, label: str) -> DataFrame:
    """One row: total, current and expired versions of a dimension."""
    return dim.agg(F.lit(label).alias("dimension"),
                   F.count(F.lit(1)).alias("total_rows"),
                   F.count_if(F.col("Is_Current")).alias("current_rows"),
                   F.count_if(~F.col("Is_Current")).alias("expired_rows"))


def attribute_transitions(dim: DataFrame, key: Column, attribute: str,
                          from_name: str = "from_value", to_name: str = "to_value") -> DataFrame:
    """Counts of (earlier, later) attribute values over consecutive versions.

    Consecutive means equal key and the first's ``Effective_To`` equal to the
    second's ``Effective_From`` (not the open end). Every such pair counts; the two
    sides are first reduced to counts per (key, date, value).
    """
    ends = (dim.filter(F.col("Effective_To").isNotNull() & (F.col("Effective_To") != date_literal(OPEN_END)))
            .groupBy(key.alias("__k"), F.col("Effective_To").alias("__d"), F.col(attribute).alias(from_name))
            .agg(F.count(F.lit(1)).alias("__a")))
    starts = (dim.groupBy(key.alias("__k"), F.col("Effective_From").alias("__d"), F.col(attribute).alias(to_name))
              .agg(F.count(F.lit(1)).alias("__b")))
    return (ends.join(starts, ["__k", "__d"])
            .groupBy(from_name, to_name)
            .agg(F.sum(F.col("__a") * F.col("__b")).cast("long").alias("transitions")))


def integrity_counts(dim: DataFrame, key: list[Column], label: str) -> DataFrame:
    """Integrity of a Type 2 dimension, as one row.

    ``multi_current_keys``: keys with more than one current row.
    ``overlapping_pairs``: unordered pairs of rows with equal key whose
    ``[Effective_From, Effective_To)`` intervals intersect (NULL end open).
    ``bad_ranges``: rows with ``Effective_From >= Effective_To``.
    ``current_closed``: current rows not ending on the open date.
    ``expired_open``: expired rows ending on the open date or NULL.

    Overlaps are ``C(n, 2)`` minus the pairs where one interval ends on or before
    the other starts; the latter come from a running count of ends per key over
    the key's distinct dates.
    """
    open_end = date_literal(OPEN_END)
    end = F.coalesce(F.col("Effective_To"), open_end)
    keyed = dim.select(*[k.alias(f"__k{i}") for i, k in enumerate(key)],
                       F.col("Effective_From").alias("__from"), end.alias("__to"),
                       F.col("Effective_To").alias("__raw_to"), F.col("Is_Current").alias("__cur"))
    kcols = [f"__k{i}" for i in range(len(key))]
    flags = keyed.agg(
        F.count_if(F.col("__raw_to").isNotNull() & (F.col("__from") >= F.col("__raw_to"))).alias("bad_ranges"),
        F.count_if(F.col("__cur") & F.col("__raw_to").isNotNull() & (F.col("__raw_to") != open_end)).alias("current_closed"),
        F.count_if(~F.col("__cur") & (F.col("__raw_to").isNull() | (F.col("__raw_to") == open_end))).alias("expired_open"))
    multi = (keyed.filter(F.col("__cur")).groupBy(*kcols).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.count_if(F.col("n") > 1).alias("multi_current_keys")))
    valid = keyed.filter(F.col("__from") < F.col("__to"))
    all_pairs = (valid.groupBy(*kcols).agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).cast("long").alias("p")))
    events = (valid.select(*kcols, F.col("__from").alias("__d"), F.lit(1).alias("s"), F.lit(0).alias("e"))
              .unionByName(valid.select(*kcols, F.col("__to").alias("__d"), F.lit(0).alias("s"), F.lit(1).alias("e")))
              .groupBy(*kcols, "__d").agg(F.sum("s").alias("s"), F.sum("e").alias("e")))
    ended = F.sum("e").over(Window.partitionBy(*kcols).orderBy("__d")
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    disjoint = events.withColumn("__ended", ended).agg(F.sum(F.col("s") * F.col("__ended")).cast("long").alias("q"))
    # Each part is one row; a union of them with one global aggregate combines them without a join.
    names = ["multi_current_keys", "p", "q", "bad_ranges", "current_closed", "expired_open"]
    parts = [multi, all_pairs, disjoint, flags]
    aligned = [part.select(*[(F.col(n) if n in part.columns else F.lit(None)).cast("long").alias(n) for n in names])
               for part in parts]
    combined = reduce(DataFrame.unionByName, aligned).agg(
        *[F.coalesce(F.max(n), F.lit(0)).alias(n) for n in names])
    return combined.select(F.lit(label).alias("dimension"),
                           F.col("multi_current_keys"),
                           (F.col("p") - F.col("q")).alias("overlapping_pairs"),
                           "bad_ranges", "current_closed", "expired_open")


def membership_changes(dim: DataFrame, parent: str, member: str,
                       after: Column | None = None) -> DataFrame:
    """Members gained and lost per parent and date, from a pair dimension's history.

    For each (parent, member, date) the net change is rows starting that date minus
    rows ending that date (the open end and NULL are not ends), so a pair closed and
    reopened on one date nets zero. Rows with a NULL member are skipped. Only dates
    after ``after`` (default: the earliest ``Effective_From`` of ``dim``) count.
    """
    if after is None:
        first = dim.agg(F.min("Effective_From").alias("f")).collect()[0]["f"]
        after = date_literal(first) if first is not None else F.lit(None).cast("date")
    rows = dim.filter(F.col(member).isNotNull())
    starts = rows.select(parent, member, F.col("Effective_From").alias("change_date"), F.lit(1).alias("d"))
    ends = (rows.filter(F.col("Effective_To").isNotNull() & (F.col("Effective_To") != date_literal(OPEN_END)))
            .select(parent, member, F.col("Effective_To").alias("change_date"), F.lit(-1).alias("d")))
    net = (starts.unionByName(ends).filter(F.col("change_date") > after)
           .groupBy(parent, member, "change_date").agg(F.sum("d").alias("net")))
    return (net.groupBy(parent, "change_date")
            .agg(F.count_if(F.col("net") > 0).cast("long").alias("gained"),
                 F.count_if(F.col("net") < 0).cast("long").alias("lost"))
            .filter((F.col("gained") > 0) | (F.col("lost") > 0)))


def merged_periods(dim: DataFrame, keys: list[str]) -> DataFrame:
    """Periods in which ``keys`` had a valid version: ``valid_from``, ``valid_to`` and ``versions`` merged.

    Versions of equal keys (NULL equals NULL) that overlap or follow each other without a gap
    form one period. ``valid_to`` is the first date after it, the open date while it lasts.
    Versions that are valid on no date are ignored. Versions are folded per start date
    first, so a key takes part with as many rows as it has dates.
    """
    end = F.coalesce(F.col("Effective_To"), date_literal(OPEN_END))
    starts = (dim.filter(F.col("Effective_From") < end)
              .groupBy(*keys, F.col("Effective_From").alias("__from"))
              .agg(F.max(end).alias("__to"), F.count(F.lit(1)).alias("__n")))
    in_order = Window.partitionBy(*keys).orderBy("__from")
    reached = F.max("__to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("__from") > reached, F.lit(True)).cast("int")
    return (starts.withColumn("__apart", apart).withColumn("__period", F.sum("__apart").over(in_order))
            .groupBy(*keys, "__period")
            .agg(F.min("__from").alias("valid_from"), F.max("__to").alias("valid_to"), F.sum("__n").alias("versions"))
            .drop("__period"))


def holder_changes(dim: DataFrame, item: str, holder: str) -> DataFrame:
    """Items that passed from one holder to another: ``change_date``, ``from_holder``, ``to_holder``, ``items``.

    An item passes on the date on which one holder's period ends and another's begins.
    Versions without an item or a holder are ignored.
    """
    periods = merged_periods(dim.filter(F.col(item).isNotNull() & F.col(holder).isNotNull()), [item, holder])
    lost = periods.select(item, F.col("valid_to").alias("change_date"), F.col(holder).alias("from_holder"))
    won = periods.select(item, F.col("valid_from").alias("change_date"), F.col(holder).alias("to_holder"))
    return (lost.join(won, [item, "change_date"]).groupBy("change_date", "from_holder", "to_holder")
            .agg(F.count(F.lit(1)).alias("items")))
