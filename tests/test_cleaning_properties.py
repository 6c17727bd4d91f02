"""Routing of random bronze rows agrees with a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as _dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions.parse import date_literal, timestamp_literal
from strata.plans.wells import clean_wells, quarantine_wells
from tests.builders import bronze_rows

IDS = [None, "", "   ", "W1", "W1 ", " W2", "W3"]
ISSUED = [None, "", "1998", "20230101", "20230101 ", " 20230101", "20230230", "00000000", "2023011", "2023-1-1"]
DEPTHS = [None, "abc", "1e3", "-0.005", "-0.004", "12.345", " 845.3", "0", "123456789", "-1", "+5", "5.", ".5",
          "99999999.994", "n/a"]
FLUIDS = [None, "N/A", " N/A", "N/A ", "", "   ", "GAS", " GAS "]


def py_depth(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal("100000000") else None


def py_date(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text.strip(" ")):
        return None
    try:
        return _dt.datetime.strptime(text.strip(" "), "%Y%m%d").date()
    except ValueError:
        return None


def py_route(uwi, issued, depth_text, fluid):
    null_uwi = uwi is None or uwi.rstrip(" ") == ""
    length = None if issued is None else len(issued.rstrip(" "))
    depth = py_depth(depth_text)
    invalid = issued is not None and length != 8
    negative = depth is not None and depth < 0
    keep = not null_uwi and length == 8 and depth is not None and depth >= 0
    reason = None
    if null_uwi:
        reason = "NULL_UWI"
    elif invalid:
        reason = "INVALID_DATE"
    elif negative:
        reason = "NEGATIVE_DEPTH"
    desc = None if fluid is None or fluid.rstrip(" ") == "N/A" else fluid.strip(" ")
    return keep, reason, depth, py_date(issued), desc


rows = st.lists(st.tuples(st.sampled_from(IDS), st.sampled_from(ISSUED), st.sampled_from(DEPTHS),
                          st.sampled_from(FLUIDS)), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_routing_matches_plain_rules(spark, sample):
    day = _dt.date(2026, 11, 2)
    now = timestamp_literal(_dt.datetime(2026, 11, 2, 1))
    overrides = [{"UWI_DISPLAY_FORMAT": u, "LICENSE_ISSUE_DATE": i, "WELL_TOTAL_DEPTH": d, "FLUID_SHORT_DESC": f,
                  "KEY_LIST_OF_WELLS": str(n)} for n, (u, i, d, f) in enumerate(sample)]
    bronze = bronze_rows(spark, overrides)
    silver = {int(r.WellKeyID): r for r in clean_wells(bronze, date_literal(day), now).collect()}
    quarantine = sorted(r.RejectReason for r in quarantine_wells(bronze, now).collect())
    want_reasons = []
    for n, (u, i, d, f) in enumerate(sample):
        keep, reason, depth, issued, desc = py_route(u, i, d, f)
        assert (n in silver) == keep, (u, i, d)
        if keep:
            assert (silver[n].WellTotalDepth, silver[n].LicenceIssueDate, silver[n].FluidDesc) == (depth, issued, desc)
        if reason:
            want_reasons.append(reason)
    assert quarantine == sorted(want_reasons)
