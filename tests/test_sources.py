"""Typed reading of a monthly CSV export with the export's own headers."""

from __future__ import annotations

import datetime as dt
import os

from wellcast.schema import PANEL_COLUMNS
from wellcast.sources.tables import read_monthly_csv

HEADER = ("API/UWI,Monthly Production Date,Producing Month Number,Monthly Oil,Monthly Gas,Monthly Water,"
          "Monthly BOE,Days,Monthly Oil Per perforated Ft,Production Type,Well Status,Reservoir,DI Landing Zone,"
          "Total Proppant,Total Fluid,Gross Perforated Interval,DI Lateral Length,Operator Company Name")
# Export rows made up for the tests: one clean, one with missing-value tokens, NaN and text in numeric cells.
ROWS = [
    'KX-204,2017-08-09,1,3120,4680,1404,3900,28,0.52," o&g ",SHUT IN,GREY HERON SHALE,LOWER HERON,6350000,71200,6000,'
    '7425,"GULL, INC"',
    "KX-31,11/2/2019,7,NaN,N/A,,n.a.,12,,GAS,TA,,NULL,,,,,GULL",
]


def test_csv_export_is_typed(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as f:
        f.write(HEADER + "\n" + "\n".join(ROWS) + "\n")
    df = read_monthly_csv(spark, path)
    assert df.columns == PANEL_COLUMNS
    rows = {r["well_id"]: r for r in df.collect()}
    a, b = rows["KX-204"], rows["KX-31"]
    assert a["production_date"] == dt.date(2017, 8, 1) and b["production_date"] == dt.date(2019, 11, 1)
    assert a["boe"] == a["oil"] + a["gas"] / 6 == 3900.0 and a["oil_per_perf_ft"] == 0.52
    assert a["production_type"] == " o&g " and a["operator"] == "GULL, INC"
    assert b["oil"] is None and b["gas"] is None and b["water"] is None and b["boe"] is None
    assert b["landing_zone"] is None and b["reservoir"] is None
    assert df.schema["month_no"].dataType.simpleString() == "double"
    assert a["county"] is None and a["reported_at"] is None
