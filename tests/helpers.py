"""Builders of small panels for the tests."""

from __future__ import annotations

import datetime as dt
import re

from wellcast.schema import PANEL_COLUMNS, PANEL_SCHEMA

# An invented well-month row; the tests vary single fields of it.
BASE = {
    "well_id": "W1",
    "production_date": dt.date(2015, 1, 1),
    "month_no": 1.0,
    "oil": 240.0,
    "gas": 90.0,
    "water": 35.0,
    "boe": 255.0,
    "days": 30.0,
    "oil_per_perf_ft": 0.01,
    "production_type": "OIL",
    "well_status": "ACTIVE",
    "reservoir": "MIDDLE KESTREL",
    "landing_zone": "KESTREL",
    "total_proppant": 6.1e6,
    "total_fluid": 7.1e4,
    "perf_interval": 7300.0,
    "lateral_length": 7750.0,
    "operator": "TEST OPERATOR",
    "county": "TEST",
    "reported_at": dt.datetime(2015, 2, 1),
    "remarks": None,
}


def row(**kw):
    r = dict(BASE)
    r.update(kw)
    return tuple(r[c] for c in PANEL_COLUMNS)


def exchanges(df):
    """How each exchange of the plan deals out its rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange (hashpartitioning\(.*?\))", re.sub(r"#\d+L?", "", plan))


def panel(spark, rows):
    return spark.createDataFrame(rows, PANEL_SCHEMA)


# A made-up history: output peaks in the second month.
MONTHLY_OIL = [2100.0, 3300.0, 3000.0, 2400.0, 2000.0, 1500.0, 1250.0, 1100.0, 900.0, 850.0, 700.0, 600.0,
               550.0, 500.0, 450.0]


def well_months(well: str, months: int, oil=lambda m: MONTHLY_OIL[m - 1], **kw):
    out = []
    for m in range(1, months + 1):
        date = dt.date(2015 + (m - 1) // 12, (m - 1) % 12 + 1, 1)
        o = oil(m)
        out.append(row(well_id=well, month_no=float(m), production_date=date, oil=o, gas=3 * o,
                       water=o / 4, boe=1.5 * o, reported_at=dt.datetime(2015, 1, 1) + dt.timedelta(days=31 * m),
                       oil_per_perf_ft=o / 420 if m == 1 else None, **kw))
    return out
