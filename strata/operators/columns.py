"""Column-level rewrites: typed mappings, conditional updates and defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def typed_mapping(df: DataFrame, mapping: dict[str, str], schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: each target takes its mapped source column cast to
    the target type; targets without a mapping are NULL of their type."""
    cols = []
    for field in schema.fields:
        source = mapping.get(field.name)
        value = F.col(source).cast(field.dataType) if source else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rewrite ``assignments`` on the rows where ``predicate`` holds; other rows are unchanged."""
    return df.withColumns({c: F.when(predicate, v).otherwise(F.col(c)) for c, v in assignments.items()})


def column_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add the ``defaults`` for columns ``df`` lacks; a column present, even NULL, stays."""
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df
