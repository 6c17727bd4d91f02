"""Declared-constraint checks for tables that Parquet cannot enforce.

Parquet accepts NULL in a NOT NULL column and repeated primary keys, so writers run
these counts first and refuse to write when any is non-zero. Each table is checked
in one aggregation pass, plus one grouped count per uniqueness rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import text_length


@dataclass
class Constraints:
    """Rules for one table: NOT NULL columns, UNIQUE columns and string length limits."""

    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)


class ConstraintViolation(ValueError):
    """A table that breaks its declared constraints."""


def constraint_check(tables: dict[str, tuple[DataFrame, Constraints]]) -> DataFrame:
    """One row per (table_name, rule, column_name) with the number of offending rows.

    ``not_null`` counts NULLs, ``unique`` counts rows whose non-NULL value occurs
    more than once (every copy), ``max_length`` counts strings longer than the limit
    once trailing spaces are removed.
    """
    parts: list[DataFrame] = []
    for name, (df, rules) in tables.items():
        measures = [F.count_if(F.col(c).isNull()).alias(f"not_null|{c}") for c in rules.not_null]
        measures += [F.count_if(text_length(c) > n).alias(f"max_length|{c}")
                     for c, n in rules.max_length.items()]
        if measures:
            wide = df.agg(*measures)
            stack = ", ".join(f"'{m.split('|')[0]}', '{m.split('|')[1]}', `{m}`"
                              for m in wide.columns)
            parts.append(wide.selectExpr(
                f"'{name}' AS table_name",
                f"stack({len(wide.columns)}, {stack}) AS (rule, column_name, violations)"))
        for c in rules.unique:
            dup = (df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations")))
            parts.append(dup.select(F.lit(name).alias("table_name"), F.lit("unique").alias("rule"),
                                    F.lit(c).alias("column_name"), F.col("violations")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "rule", "column_name",
                      F.col("violations").cast("long").alias("violations"))


def first_violations(df: DataFrame, rules: Constraints) -> list[str]:
    """The rules ``df`` breaks, from one aggregation pass.

    A gate needs only whether a count is zero: a column is unique exactly when its
    non-NULL count equals its distinct count, so every rule of the table fits in
    one aggregate with one shuffle.
    """
    measures = [F.count_if(F.col(c).isNull()).alias(f"not_null|{c}") for c in rules.not_null]
    measures += [F.count_if(text_length(c) > n).alias(f"max_length|{c}") for c, n in rules.max_length.items()]
    measures += [(F.count(c) - F.count_distinct(c)).alias(f"unique|{c}") for c in rules.unique]
    if not measures:
        return []
    row = df.agg(*measures).collect()[0].asDict()
    return [f"{name.split('|')[1]} {name.split('|')[0]}={value}" for name, value in row.items() if value]


def require_rules(df: DataFrame, rules: Constraints, table: str) -> None:
    """Raise :class:`ConstraintViolation` when ``df`` breaks any of ``rules``."""
    broken = first_violations(df, rules)
    if broken:
        raise ConstraintViolation(f"refusing to write {table}: " + ", ".join(broken))


def require_valid(report: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` when any count in ``report`` is non-zero."""
    bad = report.filter(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}={r.violations}" for r in bad)
        raise ConstraintViolation(f"refusing to write: {detail}")
