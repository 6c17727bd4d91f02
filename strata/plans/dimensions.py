"""Questions about the stored Type 2 dimensions: history, integrity and ownership."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import clean_key
from strata.operators.graph import connected_components
from strata.operators.history import (attribute_transitions, integrity_counts, membership_changes,
                                      point_in_time, version_counts as count_versions)
from strata.plans import model as M

# Default dates of the point-in-time reports.
WELLS_AS_OF = _dt.date(2026, 1, 15)
OPERATORS_AS_OF = _dt.date(2026, 10, 20)


def _ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.table(spark, data_dir, "operator_versions")


def _wells(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.table(spark, data_dir, "well_versions")


def point_in_time_wells(spark: SparkSession, data_dir: str, as_of: _dt.date | str = WELLS_AS_OF) -> DataFrame:
    """Well versions valid on ``as_of``."""
    return point_in_time(_wells(spark, data_dir), as_of)


def point_in_time_operators(spark: SparkSession, data_dir: str,
                            as_of: _dt.date | str = OPERATORS_AS_OF) -> DataFrame:
    """Operator-licensee versions valid on ``as_of``."""
    return point_in_time(_ops(spark, data_dir), as_of)


def wells_per_operator_asof(spark: SparkSession, data_dir: str, as_of: _dt.date | str = WELLS_AS_OF) -> DataFrame:
    """Distinct wells per operator as the well dimension stood on ``as_of``."""
    rows = point_in_time_wells(spark, data_dir, as_of)
    return rows.groupBy("OperatorCode").agg(F.count_distinct(clean_key("WellID")).alias("wells"))


def version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, current and expired versions of both Type 2 dimensions."""
    return count_versions(_ops(spark, data_dir), "operator").unionByName(
        count_versions(_wells(spark, data_dir), "well"))


def scd_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate current rows, overlapping validity and inconsistent flags of both dimensions."""
    ops = integrity_counts(_ops(spark, data_dir), [F.col("OperatorCode"), F.col("LicenseeCode")], "operator")
    wells = integrity_counts(_wells(spark, data_dir), [F.col("WellID")], "well")
    return ops.unionByName(wells)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often consecutive well versions moved from one mode to another."""
    return attribute_transitions(_wells(spark, data_dir), F.col("WellID"), "ModeDesc", "from_mode", "to_mode")


def ownership_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licensees gained and lost per operator and change date after the first load."""
    return membership_changes(_ops(spark, data_dir), "OperatorCode", "LicenseeCode")


def operator_history(spark: SparkSession, data_dir: str, operator: str | None = None) -> DataFrame:
    """Every version of one operator (default the one with most rows), ordered by licensee."""
    ops = _ops(spark, data_dir)
    if operator is None:
        top = (ops.groupBy("OperatorCode").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), F.asc("OperatorCode")).limit(1).collect())
        if not top:
            return ops.select("OperatorCode", "LicenseeCode", "Is_Current", "Effective_From", "Effective_To")
        operator = top[0]["OperatorCode"]
    return (ops.filter(F.col("OperatorCode") == F.lit(operator))
            .select("OperatorCode", "LicenseeCode", "Is_Current", "Effective_From", "Effective_To")
            .orderBy(F.asc_nulls_first("LicenseeCode"), "Effective_From", "Effective_To"))


def corporate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operators grouped into families linked through shared licensees (connected components).

    Nodes are codes; an operator and a licensee with the same text are one node.
    ``group_id`` is the smallest current operator code of the component. Operators
    without any current licensee are in no family and left out.
    """
    cur = _ops(spark, data_dir).filter(F.col("Is_Current"))
    linked = cur.filter(F.col("LicenseeCode").isNotNull())
    comp = connected_components(linked, "OperatorCode", "LicenseeCode")
    operators = linked.select("OperatorCode").distinct()
    labelled = operators.join(comp, operators["OperatorCode"] == comp["node"], "left").select(
        "OperatorCode", F.coalesce(F.col("component"), F.col("OperatorCode")).alias("component"))
    groups = labelled.groupBy("component").agg(F.min("OperatorCode").alias("group_id"),
                                               F.count(F.lit(1)).alias("group_operators"))
    return labelled.join(groups, "component").select("OperatorCode", "group_id", "group_operators")
