"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is a query over the input tables registered as views under
their names (``well_months``, ``advisor_requests``, ``model_runs``,
``run_importances``).  The tests run them next to the Spark jobs and compare
results.  They restate the rules plainly and are not used by the jobs.
"""

from __future__ import annotations

from wellcast.schema import WELL_FEATURE_COLUMNS

_WS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_STRIP = rf"^{_WS}+|{_WS}+$"


def _norm(expr: str) -> str:
    return f"upper(regexp_replace({expr}, '{_STRIP}', '', 'g'))"


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


_DOUBLES = ["month_no", "oil", "gas", "water", "boe", "days", "oil_per_perf_ft", "total_proppant",
            "total_fluid", "perf_interval", "lateral_length"]
_ALL = ["well_id", "production_date", "month_no", "oil", "gas", "water", "boe", "days", "oil_per_perf_ft",
        "production_type", "well_status", "reservoir", "landing_zone", "total_proppant", "total_fluid",
        "perf_interval", "lateral_length", "operator", "county", "reported_at", "remarks"]
_OIL_TYPES = "('OIL', 'O&G', 'OIL & GAS')"

# The panel with NaN read as NULL.
PANEL_CTE = "p AS (SELECT " + ", ".join(_nn(c) if c in _DOUBLES else c for c in _ALL) + " FROM well_months)"

# Rows kept by the exploration's rules.
KEPT_CTE = (
    "k AS (SELECT * FROM p WHERE oil >= 0 AND gas >= 0 AND water >= 0 AND boe >= 0 AND days > 0 "
    f"AND {_norm('production_type')} IN {_OIL_TYPES})"
)

_COHORT_STATICS = ["total_proppant", "total_fluid", "perf_interval", "lateral_length", "reservoir",
                   "landing_zone", "production_type", "well_status"]

COHORT_CTE = (
    KEPT_CTE + ", kz AS (SELECT * REPLACE (coalesce(landing_zone, 'UNKNOWN') AS landing_zone) FROM k), "
    "cohort AS (SELECT well_id, "
    "sum(oil) FILTER (WHERE month_no BETWEEN 1 AND 12) AS cum_oil_12mo, "
    + ", ".join(
        f"first({c} ORDER BY month_no NULLS LAST, reported_at, {c}) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in _COHORT_STATICS
    )
    + " FROM kz GROUP BY well_id HAVING count(*) FILTER (WHERE month_no BETWEEN 1 AND 12) >= 12)"
)

# The pipeline's cleaning: type, sequential negative rule, days, month number.
CLEAN_CTE = (
    f"t AS (SELECT * REPLACE ({_norm('production_type')} AS production_type) FROM p "
    f"WHERE {_norm('production_type')} IN {_OIL_TYPES}), "
    "f1 AS (SELECT coalesce(bool_or(oil < 0), false) AS f FROM t), "
    "t1 AS (SELECT t.* FROM t, f1 WHERE NOT f1.f OR (oil IS NOT NULL AND oil >= 0)), "
    "f2 AS (SELECT coalesce(bool_or(gas < 0), false) AS f FROM t1), "
    "t2 AS (SELECT t1.* FROM t1, f2 WHERE NOT f2.f OR (gas IS NOT NULL AND gas >= 0)), "
    "f3 AS (SELECT coalesce(bool_or(water < 0), false) AS f FROM t2), "
    "t3 AS (SELECT t2.* FROM t2, f3 WHERE NOT f3.f OR (water IS NOT NULL AND water >= 0)), "
    "f4 AS (SELECT coalesce(bool_or(boe < 0), false) AS f FROM t3), "
    "t4 AS (SELECT t3.* FROM t3, f4 WHERE NOT f4.f OR (boe IS NOT NULL AND boe >= 0)), "
    "t5 AS (SELECT * FROM t4 WHERE days > 0), "
    "clean AS (SELECT * FROM t5 WHERE month_no IS NOT NULL AND month_no >= 1)"
)

_CELL = "first({v} ORDER BY reported_at, {v}) FILTER (WHERE month_no = {m} AND {v} IS NOT NULL)"
_WIDE_COLS = (
    [f"{_CELL.format(v='oil', m=m)} AS oil_month_{m}" for m in range(1, 13)]
    + [f"{_CELL.format(v='gas', m=m)} AS gas_month_{m}" for m in range(1, 13)]
    + [f"{_CELL.format(v='oil_per_perf_ft', m=1)} AS oil_per_perf_ft_m1"]
)
_STATICS = ["total_proppant", "total_fluid", "perf_interval", "lateral_length", "reservoir", "landing_zone",
            "production_type", "well_status", "operator"]
WIDE_CTE = (
    CLEAN_CTE + ", wa AS (SELECT well_id, max(month_no) AS mx, " + ", ".join(_WIDE_COLS) + ", "
    + ", ".join(
        f"first({c} ORDER BY month_no, reported_at, {c}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _STATICS
    )
    + ", CAST(year(min(production_date) FILTER (WHERE month_no = 1)) AS INTEGER) AS vintage_year"
    + " FROM clean GROUP BY well_id), wide AS (SELECT * FROM wa WHERE mx >= 12 AND ("
    + " OR ".join(f"oil_month_{m} IS NOT NULL OR gas_month_{m} IS NOT NULL" for m in range(1, 13))
    + "))"
)


def _sum_nn(cols: list[str]) -> str:
    anyv = " OR ".join(f"{c} IS NOT NULL" for c in cols)
    total = " + ".join(f"coalesce({c}, 0)" for c in cols)
    return f"CASE WHEN {anyv} THEN {total} END"


def _clip(e: str, lo: float, hi: float) -> str:
    return f"CASE WHEN ({e}) < {lo} THEN {lo} WHEN ({e}) > {hi} THEN {hi} ELSE ({e}) END"


_OIL = [f"oil_month_{m}" for m in range(1, 13)]
_GAS = [f"gas_month_{m}" for m in range(1, 13)]
FEATURES_CTE = (
    WIDE_CTE + ", feat AS (SELECT well_id, oil_month_1, oil_month_2, oil_month_3, "
    f"{_sum_nn(_OIL[:3])} AS cum_oil_3mo, {_sum_nn(_OIL[:6])} AS cum_oil_6mo, {_sum_nn(_OIL)} AS cum_oil_12mo, "
    f"greatest({', '.join(_OIL)}) AS peak_monthly_oil, "
    "CASE WHEN oil_month_1 IS NOT NULL AND oil_month_1 <> 0 AND oil_month_6 IS NOT NULL THEN "
    f"{_clip('(oil_month_1 - oil_month_6) / oil_month_1', -1.0, 1.0)} END AS decline_rate_m1_to_m6, "
    f"CASE WHEN ({_sum_nn(_GAS)}) IS NOT NULL AND ({_sum_nn(_OIL)}) IS NOT NULL AND ({_sum_nn(_OIL)}) <> 0 THEN "
    f"{_clip(f'({_sum_nn(_GAS)}) / ({_sum_nn(_OIL)})', 0.0, 50000.0)} END AS avg_gor_12mo, "
    "oil_per_perf_ft_m1, " + ", ".join(_STATICS) + ", vintage_year FROM wide)"
)

CLEAN_PANEL_SQL = f"WITH {PANEL_CTE}, {CLEAN_CTE} SELECT " + ", ".join(_ALL) + " FROM clean"

INGEST_MONTHLY_EXPORT_SQL = f"WITH {PANEL_CTE} SELECT * FROM p"

_REPORTED = ", ".join(c for c in _ALL if c not in ("oil", "reported_at"))
CURRENT_PANEL_SQL = (
    f"WITH {PANEL_CTE}, c AS (SELECT {_REPORTED}, first(oil ORDER BY reported_at DESC, oil DESC NULLS LAST) AS oil, "
    f"max(reported_at) AS reported_at FROM p GROUP BY {_REPORTED}) SELECT " + ", ".join(_ALL) + " FROM c"
)

_CURRENT_ROWS = CURRENT_PANEL_SQL[len(f"WITH {PANEL_CTE}, "):]

PRODUCTION_REPORT_SQL = (
    f"WITH {PANEL_CTE}, cur AS (WITH {_CURRENT_ROWS}), {CLEAN_CTE.replace('FROM p ', 'FROM cur ')}, "
    "d AS (SELECT *, CAST(date_trunc('month', production_date) AS DATE) AS month FROM clean WHERE production_date IS NOT NULL), "
    "l AS (SELECT *, 'basin' AS level, 'ALL' AS name FROM d "
    f"UNION ALL SELECT *, 'county', coalesce({_norm('county')}, 'UNKNOWN') FROM d "
    f"UNION ALL SELECT *, 'reservoir', coalesce({_norm('reservoir')}, 'UNKNOWN') FROM d "
    "UNION ALL SELECT *, 'operator', coalesce(trim(regexp_replace(replace(upper(operator), ',', ''), "
    f"'{_WS}+', ' ', 'g')), 'UNKNOWN') FROM d), "
    "g AS (SELECT month, level, name, count(DISTINCT well_id) AS wells, coalesce(sum(oil), 0) AS oil, "
    "coalesce(sum(gas), 0) AS gas, coalesce(sum(water), 0) AS water FROM l GROUP BY ALL) "
    "SELECT g.month, g.level, g.name, g.wells, g.oil, g.gas, g.water, g.oil / nullif(b.oil, 0) AS oil_share, "
    "y.oil AS oil_year_ago FROM g JOIN g b ON b.month = g.month AND b.level = 'basin' "
    "LEFT JOIN g y ON y.level = g.level AND y.name = g.name AND y.month = g.month - INTERVAL 12 MONTH"
)

_HEADER = ["reservoir", "landing_zone", "county", "total_proppant", "total_fluid", "perf_interval", "lateral_length"]
MERGE_WELL_HEADERS_SQL = (
    f"WITH {PANEL_CTE}, f AS (SELECT * REPLACE (CASE WHEN regexp_full_match(well_id, '[0-9]{{2}}-[0-9]{{3}}-[0-9]{{5}}') "
    "THEN well_id || '-00-00' ELSE well_id END AS well_id) FROM p), h AS (SELECT well_id, "
    + ", ".join(f"first({c} ORDER BY month_no NULLS LAST, reported_at, {c}) FILTER ({c} IS NOT NULL) AS h_{c}" for c in _HEADER)
    + " FROM f WHERE well_id <> '96-000-00000-00-00' GROUP BY well_id), m AS (SELECT f.* REPLACE ("
    + ", ".join(f"coalesce({c}, h_{c}) AS {c}" for c in _HEADER)
    + ") FROM f LEFT JOIN h USING (well_id)) SELECT * REPLACE (coalesce(oil_per_perf_ft, CASE WHEN perf_interval > 0 "
    "AND well_id <> '96-000-00000-00-00' THEN oil / perf_interval END) AS oil_per_perf_ft) FROM m"
)

RESTATEMENT_AUDIT_SQL = (
    f"WITH {PANEL_CTE} SELECT well_id, production_date, count(*) AS reports, count(DISTINCT oil) AS distinct_oil, "
    "first(oil ORDER BY reported_at, oil NULLS FIRST) AS first_oil, "
    "first(oil ORDER BY reported_at DESC, oil DESC NULLS LAST) AS latest_oil, "
    "first(oil ORDER BY reported_at DESC, oil DESC NULLS LAST) - first(oil ORDER BY reported_at, oil NULLS FIRST) "
    "AS oil_change, min(reported_at) AS first_reported_at, max(reported_at) AS latest_reported_at "
    "FROM p WHERE production_date IS NOT NULL GROUP BY well_id, production_date HAVING count(*) > 1"
)

PREVIEW_ROWS_SQL = (
    "SELECT * FROM well_months WHERE days = 0 AND NOT isnan(days) "
    "ORDER BY well_id, production_date NULLS LAST, month_no NULLS LAST, reported_at LIMIT 5"
)

CLEANING_FUNNEL_SQL = (
    f"WITH {PANEL_CTE}, {CLEAN_CTE}, "
    "short AS (SELECT * FROM clean WHERE well_id IN "
    "(SELECT well_id FROM clean GROUP BY well_id HAVING max(month_no) >= 12)), "
    "c AS (SELECT 0 AS s, count(*) AS r, count(DISTINCT well_id) AS w FROM p "
    "UNION ALL SELECT 1, count(*), count(DISTINCT well_id) FROM t "
    "UNION ALL SELECT 2, count(*), count(DISTINCT well_id) FROM t4 "
    "UNION ALL SELECT 3, count(*), count(DISTINCT well_id) FROM t5 "
    "UNION ALL SELECT 4, count(*), count(DISTINCT well_id) FROM clean "
    "UNION ALL SELECT 5, count(*), count(DISTINCT well_id) FROM short) "
    "SELECT CAST(a.s AS INTEGER) AS step, "
    "['production_type', 'negative_volumes', 'producing_days', 'month_number', 'short_wells'][a.s] AS rule, "
    "b.r AS rows_before, b.r - a.r AS rows_removed, a.r AS rows_after, a.w AS wells_after "
    "FROM c a JOIN c b ON b.s = a.s - 1 ORDER BY step"
)

FIRST_YEAR_COHORT_SQL = (
    f"WITH {PANEL_CTE}, {COHORT_CTE} SELECT well_id, cum_oil_12mo, "
    + ", ".join(_COHORT_STATICS) + " FROM cohort"
)

MONTHLY_WIDE_TABLE_SQL = (
    f"WITH {PANEL_CTE}, {WIDE_CTE} SELECT well_id, " + ", ".join(_OIL + _GAS) + ", oil_per_perf_ft_m1 FROM wide"
)

WELL_FEATURE_TABLE_SQL = f"WITH {PANEL_CTE}, {FEATURES_CTE} SELECT * FROM feat"

_EARLIER = WELL_FEATURE_TABLE_SQL.replace("FROM well_months)", "FROM well_months WHERE reported_at < TIMESTAMP '2020-01-01')")
_NUMBERS = [c for c in WELL_FEATURE_COLUMNS if c not in ("well_id", "reservoir", "landing_zone", "production_type",
                                                         "well_status", "operator")]
_TEXTS = ["reservoir", "landing_zone", "production_type", "well_status", "operator"]
_DIFFERENT = " OR ".join(
    [f"a.{c} IS DISTINCT FROM b.{c}" for c in _TEXTS]
    + [f"coalesce(abs(a.{c} - b.{c}) > 1e-9 * greatest(abs(a.{c}), abs(b.{c})), (a.{c} IS NULL) <> (b.{c} IS NULL))"
       for c in _NUMBERS])
APPLY_MONTHLY_DELIVERY_SQL = (
    f"WITH b AS ({_EARLIER}), a AS ({WELL_FEATURE_TABLE_SQL}), c AS (SELECT coalesce(a.well_id, b.well_id) AS well_id, "
    "CASE WHEN b.well_id IS NULL THEN 'new' WHEN a.well_id IS NULL THEN 'removed' "
    f"WHEN {_DIFFERENT} THEN 'changed' END AS change, b.cum_oil_12mo AS cum_oil_12mo_before, "
    "a.cum_oil_12mo AS cum_oil_12mo_after FROM a FULL JOIN b ON a.well_id = b.well_id) SELECT * FROM c WHERE change IS NOT NULL"
)

DATASET_OVERVIEW_SQL = (
    "SELECT count(*) AS n_rows, CAST(21 AS INTEGER) AS n_columns, count(DISTINCT well_id) AS n_wells, "
    "min(production_date) AS first_date, max(production_date) AS last_date FROM well_months"
)

_TYPES = {c: "double" for c in _DOUBLES}
_TYPES.update({"production_date": "date", "reported_at": "timestamp"})


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"{c} IS NULL"


_NULL_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_TYPES.get(c, 'string')}' AS data_type, "
    f"count(*) FILTER (WHERE {_missing(c)}) AS missing, count(*) AS n FROM well_months"
    for c in _ALL
)
NULL_PROFILE_SQL = (
    f"WITH l AS ({_NULL_LONG}) SELECT CAST(row_number() OVER (ORDER BY missing DESC, column_name) AS INTEGER) "
    "AS rank, column_name, data_type, n - missing AS non_null, round_even(100.0 * missing / n, 1) AS null_pct, "
    "sum(missing) OVER () AS total_missing FROM l"
)

TOP_MISSING_COLUMNS_SQL = (
    f"WITH l AS ({_NULL_LONG}), pr AS (SELECT row_number() OVER (ORDER BY missing DESC, column_name) AS r, "
    "column_name, round_even(100.0 * missing / n, 1) AS null_pct FROM l) "
    "SELECT CAST(row_number() OVER (ORDER BY r) AS INTEGER) AS rank, column_name, null_pct, "
    "null_pct > 50 AS above_half FROM pr WHERE null_pct > 0 ORDER BY r LIMIT 20"
)

DUPLICATE_ROWS_SQL = (
    "WITH g AS (SELECT count(*) AS k FROM well_months GROUP BY ALL_COLUMNS_PLACEHOLDER) "
    "SELECT sum(k) AS n_rows, sum(k - 1) AS duplicate_rows, 100.0 * sum(k - 1) / sum(k) AS duplicate_pct FROM g"
).replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(_ALL))

DESCRIBE_NUMERIC_SQL = f"WITH {PANEL_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
    f"max({c}) AS max FROM p"
    for c in _DOUBLES
)

NEGATIVE_AUDIT_SQL = f"WITH {PANEL_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0) AS negatives, "
    f"100.0 * count(*) FILTER (WHERE {c} < 0) / count(*) AS negative_pct FROM p"
    for c in ["oil", "gas", "water", "boe"]
)

DAYS_AUDIT_SQL = (
    f"WITH {PANEL_CTE}, v AS (SELECT * FROM p WHERE oil >= 0 AND gas >= 0 AND water >= 0 AND boe >= 0) "
    "SELECT count(*) AS n_rows, count(*) FILTER (WHERE days = 0) AS zero_days, "
    "count(*) FILTER (WHERE days IS NULL) AS null_days, "
    "count(*) FILTER (WHERE days <= 0) + count(*) FILTER (WHERE days IS NULL) AS invalid_days, "
    "CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE days = 0) / count(*) END AS zero_pct FROM v"
)

_TEXT = ["well_id", "production_type", "well_status", "reservoir", "landing_zone", "operator", "county", "remarks"]
_VALID_DAYS = "v AS (SELECT * FROM p WHERE oil >= 0 AND gas >= 0 AND water >= 0 AND boe >= 0 AND days > 0)"
CATEGORICAL_SUMMARY_SQL = (
    f"WITH {PANEL_CTE}, {_VALID_DAYS}, l AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, "
        f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_pct FROM v"
        for c in _TEXT
    )
    + ") SELECT CAST(row_number() OVER (ORDER BY distinct_values DESC, column_name) AS INTEGER) AS rank, "
    "column_name, distinct_values, missing_pct FROM l"
)

VALUE_COUNTS_SQL = (
    f"WITH {PANEL_CTE}, {_VALID_DAYS}, g AS (SELECT reservoir AS value, count(*) AS n FROM v "
    "WHERE reservoir IS NOT NULL GROUP BY reservoir) "
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, n FROM g "
    "ORDER BY n DESC, value LIMIT 15"
)

DECLINE_CURVE_SQL = (
    f"WITH {PANEL_CTE}, {KEPT_CTE} SELECT month_no, count(*) AS n, avg(oil) AS mean, "
    "quantile_cont(oil, 0.5) AS median, quantile_cont(oil, 0.25) AS p25, quantile_cont(oil, 0.75) AS p75 "
    "FROM k WHERE month_no BETWEEN 1 AND 36 GROUP BY month_no"
)

_C = f"WITH {PANEL_CTE}, {COHORT_CTE}"
_FEATS = ["total_proppant", "total_fluid", "perf_interval", "lateral_length"]

AVAILABLE_FEATURES_SQL = _C + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c}) AS non_null, count(*) - count({c}) AS nulls, count({c}) > 0 AS available "
    "FROM cohort"
    for c in _FEATS
)


def _box(value: str, source: str, group: str | None, extra: bool) -> str:
    g = f"{group}, " if group else ""
    gb = f"GROUP BY {group}" if group else ""
    on = f"USING ({group})" if group else "ON true"
    extra_q = (
        f"quantile_cont({value}, 0.05) AS p5, quantile_cont({value}, 0.95) AS p95, " if extra else ""
    )
    return (
        f"q AS (SELECT {g}count({value}) AS n, min({value}) AS min, max({value}) AS max, {extra_q}"
        f"quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median, "
        f"quantile_cont({value}, 0.75) AS q3 FROM {source} WHERE {value} IS NOT NULL {gb}), "
        "f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence "
        "FROM q), "
        f"w AS (SELECT {g}min(s.{value}) FILTER (WHERE s.{value} >= f.lower_fence) AS whisker_low, "
        f"max(s.{value}) FILTER (WHERE s.{value} <= f.upper_fence) AS whisker_high, "
        f"count(*) FILTER (WHERE s.{value} < f.lower_fence OR s.{value} > f.upper_fence) AS outliers "
        f"FROM {source} s JOIN f {on} WHERE s.{value} IS NOT NULL {gb})"
    )


_FEATURE_LONG = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value FROM cohort" for c in _FEATS)
BOX_SUMMARY_SQL = (
    f"{_C}, lf AS ({_FEATURE_LONG}), {_box('value', 'lf', 'feature', True)} "
    "SELECT feature, n, min, p5, q1, median, q3, p95, max, iqr, lower_fence, upper_fence, whisker_low, "
    "whisker_high, outliers FROM f JOIN w USING (feature)"
)

RESERVOIR_RANKING_SQL = (
    f"{_C}, g AS (SELECT reservoir, median(cum_oil_12mo) AS median_cum_oil_12mo, count(*) AS n FROM cohort "
    "WHERE reservoir IS NOT NULL GROUP BY reservoir HAVING count(*) >= 30) "
    "SELECT CAST(row_number() OVER (ORDER BY median_cum_oil_12mo DESC, reservoir) AS INTEGER) AS rank, "
    "reservoir, median_cum_oil_12mo, n FROM g ORDER BY rank LIMIT 15"
)

COHORT_BY_OPERATOR_SQL = (
    f"{_C}, s AS (SELECT *, trim(regexp_replace(replace(upper(operator), ',', ''), '{_WS}+', ' ', 'g')) AS name "
    "FROM k), o AS (SELECT well_id, first(name ORDER BY month_no NULLS LAST, reported_at, name) AS operator "
    "FROM s GROUP BY well_id), g AS (SELECT operator, median(cum_oil_12mo) AS median_cum_oil_12mo, count(*) AS n "
    "FROM cohort JOIN o USING (well_id) GROUP BY operator HAVING count(*) >= 30) "
    "SELECT CAST(row_number() OVER (ORDER BY median_cum_oil_12mo DESC, operator) AS INTEGER) AS rank, "
    "operator, median_cum_oil_12mo, n FROM g ORDER BY rank LIMIT 15"
)

LANDING_ZONE_BOX_SQL = (
    f"{_C}, kept AS (SELECT * FROM cohort WHERE landing_zone IN "
    "(SELECT landing_zone FROM cohort GROUP BY landing_zone HAVING count(*) >= 20)), "
    f"{_box('cum_oil_12mo', 'kept', 'landing_zone', False)} "
    "SELECT landing_zone, n, min, q1, median, q3, max, whisker_low, whisker_high, outliers "
    "FROM f JOIN w USING (landing_zone)"
)

VINTAGE_TREND_SQL = (
    f"{_C}, fy AS (SELECT DISTINCT well_id, CAST(year(production_date) AS INTEGER) AS year FROM k "
    "WHERE month_no = 1 AND production_date IS NOT NULL) "
    "SELECT fy.year, median(c.cum_oil_12mo) AS median_cum_oil_12mo, count(*) AS n "
    "FROM fy JOIN cohort c USING (well_id) WHERE fy.year BETWEEN 2005 AND 2024 GROUP BY fy.year"
)

QUANTILE_BINS_SQL = (
    f"{_C}, pw AS (SELECT * FROM cohort WHERE total_proppant IS NOT NULL), "
    "e AS (SELECT quantile_cont(total_proppant, 0.0) AS e0, quantile_cont(total_proppant, 0.25) AS e1, "
    "quantile_cont(total_proppant, 0.5) AS e2, quantile_cont(total_proppant, 0.75) AS e3, "
    "quantile_cont(total_proppant, 1.0) AS e4 FROM pw), "
    "b AS (SELECT CASE WHEN total_proppant <= e1 THEN 'Q1 (Low)' WHEN total_proppant <= e2 THEN 'Q2' "
    "WHEN total_proppant <= e3 THEN 'Q3' ELSE 'Q4 (High)' END AS bin, "
    "CASE WHEN total_proppant <= e1 THEN e0 WHEN total_proppant <= e2 THEN e1 WHEN total_proppant <= e3 THEN e2 "
    "ELSE e3 END AS edge_low, "
    "CASE WHEN total_proppant <= e1 THEN e1 WHEN total_proppant <= e2 THEN e2 WHEN total_proppant <= e3 THEN e3 "
    "ELSE e4 END AS edge_high, cum_oil_12mo FROM pw, e), "
    f"{_box('cum_oil_12mo', 'b', 'bin', False)}, "
    "ed AS (SELECT DISTINCT bin, edge_low, edge_high FROM b) "
    "SELECT bin, edge_low, edge_high, n, min, q1, median, q3, max, whisker_low, whisker_high "
    "FROM f JOIN w USING (bin) JOIN ed USING (bin)"
)

HISTOGRAM_SQL = (
    f"{_C}, s AS (SELECT 'raw' AS series, cum_oil_12mo AS v FROM cohort WHERE cum_oil_12mo IS NOT NULL "
    "UNION ALL SELECT 'log', ln(1 + cum_oil_12mo) FROM cohort WHERE cum_oil_12mo IS NOT NULL), "
    "r0 AS (SELECT series, min(v) AS lo0, max(v) AS hi0 FROM s GROUP BY series), "
    "r AS (SELECT series, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, "
    "CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0), "
    "c AS (SELECT s.series, CAST(CASE WHEN v >= hi THEN 79 ELSE least(floor((v - lo) / (hi - lo) * 80), 79) END "
    "AS INTEGER) AS bin, count(*) AS n FROM s JOIN r USING (series) GROUP BY ALL), "
    "g AS (SELECT series, lo, hi, CAST(b AS INTEGER) AS bin FROM r, range(80) t(b)) "
    "SELECT g.series, g.bin, lo + g.bin * (hi - lo) / 80 AS bin_low, lo + (g.bin + 1) * (hi - lo) / 80 AS bin_high, "
    "coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (series, bin)"
)


def _skew(e: str) -> str:
    return (
        "CASE WHEN count(*) < 3 THEN NULL "
        f"WHEN var_pop({e}) = 0 THEN 0.0 "
        f"ELSE sqrt(count(*) * (count(*) - 1)) / (count(*) - 2) * "
        f"(avg(power({e} - m, 3)) / power(var_pop({e}), 1.5)) END"
    )


SKEWNESS_REPORT_SQL = (
    f"{_C}, x AS (SELECT cum_oil_12mo AS v, ln(1 + cum_oil_12mo) AS lv FROM cohort WHERE cum_oil_12mo IS NOT NULL), "
    "mm AS (SELECT avg(v) AS mv, avg(lv) AS mlv FROM x), "
    "s AS (SELECT count(*) AS n, "
    + _skew("v").replace(" - m,", " - mv,") + " AS raw_skew, "
    + _skew("lv").replace(" - m,", " - mlv,")
    + " AS log_skew FROM x, mm) "
    "SELECT n, raw_skew, log_skew, abs(raw_skew) > 1 AS raw_highly_skewed, abs(log_skew) < 0.5 AS log_near_normal "
    "FROM s"
)

IQR_OUTLIERS_SQL = (
    f"{_C}, q AS (SELECT quantile_cont(cum_oil_12mo, 0.25) AS q1, quantile_cont(cum_oil_12mo, 0.75) AS q3, "
    "count(*) AS nc FROM cohort), "
    "f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, nc FROM q), "
    "o AS (SELECT c.well_id, c.cum_oil_12mo, CASE WHEN c.cum_oil_12mo < lower_fence THEN 'low' ELSE 'high' END "
    "AS side, lower_fence, upper_fence, nc FROM cohort c, f "
    "WHERE c.cum_oil_12mo < lower_fence OR c.cum_oil_12mo > upper_fence) "
    "SELECT well_id, cum_oil_12mo, side, lower_fence, upper_fence, count(*) OVER () AS n_outliers, "
    "100.0 * count(*) OVER () / nc AS outlier_pct FROM o"
)

_CC = ("cc AS (SELECT * FROM cohort WHERE total_proppant IS NOT NULL AND total_fluid IS NOT NULL AND "
       "perf_interval IS NOT NULL AND lateral_length IS NOT NULL AND cum_oil_12mo IS NOT NULL)")


def _corr(a: str, b: str) -> str:
    return (f"CASE WHEN count(*) >= 2 AND stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 "
            f"THEN corr({a}, {b}) END")


TARGET_CORRELATION_SQL = (
    f"{_C}, {_CC}, l AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS feature, count(*) AS n, {_corr(c, 'cum_oil_12mo')} AS r FROM cc"
                         for c in _FEATS)
    + ") SELECT CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS rank, feature, n, r "
    "FROM l"
)

_MCOLS = _FEATS + ["cum_oil_12mo"]
CORRELATION_MATRIX_SQL = (
    f"{_C}, {_CC}, l AS ("
    + " UNION ALL ".join(
        f"SELECT '{_MCOLS[j]}' AS column_a, '{_MCOLS[i]}' AS column_b, {_corr(_MCOLS[j], _MCOLS[i])} AS r FROM cc"
        for i in range(5) for j in range(i + 1, 5)
    )
    + ") SELECT column_a, column_b, r, coalesce(abs(r) > 0.85, false) AS high FROM l"
)

TOP_WELLS_SQL = (
    f"{_C} SELECT CAST(row_number() OVER (ORDER BY cum_oil_12mo DESC NULLS LAST, well_id) AS INTEGER) AS rank, "
    "well_id, cum_oil_12mo FROM cohort ORDER BY rank LIMIT 10"
)

COHORT_BENCHMARKS_SQL = (
    f"{_C} SELECT count(cum_oil_12mo) AS n, avg(cum_oil_12mo) AS mean, quantile_cont(cum_oil_12mo, 0.25) AS p25, "
    "quantile_cont(cum_oil_12mo, 0.5) AS p50, quantile_cont(cum_oil_12mo, 0.75) AS p75, "
    "quantile_cont(cum_oil_12mo, 0.9) AS p90, max(cum_oil_12mo) AS max FROM cohort"
)

LINEAR_TREND_SQL = (
    f"{_C}, x AS (SELECT total_proppant AS x, cum_oil_12mo AS y FROM cohort "
    "WHERE total_proppant IS NOT NULL AND cum_oil_12mo IS NOT NULL), "
    "fit AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, "
    "CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope, "
    "CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_intercept(y, x) END AS intercept FROM x) "
    "SELECT CAST(s AS INTEGER) AS step, lo + s * (hi - lo) / 99 AS x, intercept + slope * (lo + s * (hi - lo) / 99) "
    "AS y_hat, slope, intercept, n FROM fit, range(100) t(s)"
)

_STANDIN = (
    f"WITH {PANEL_CTE}, {FEATURES_CTE}, sp AS (SELECT well_id, cum_oil_12mo AS actual, 2 * cum_oil_6mo AS predicted "
    "FROM feat WHERE cum_oil_12mo IS NOT NULL AND cum_oil_6mo IS NOT NULL), "
    "m AS (SELECT count(*) AS n, avg(abs(actual - predicted)) AS mae, sqrt(avg(power(actual - predicted, 2))) AS rmse, "
    "sum(power(actual - predicted, 2)) AS ss_res, var_pop(actual) * count(*) AS ss_tot, "
    "100.0 * avg(abs(actual - predicted) / actual) FILTER (WHERE actual > 0) AS mape, avg(actual) AS mean_actual "
    "FROM sp), "
    "r AS (SELECT *, CASE WHEN n < 2 THEN NULL WHEN ss_tot = 0 THEN CASE WHEN ss_res = 0 THEN 1.0 ELSE 0.0 END "
    "ELSE 1 - ss_res / ss_tot END AS r2 FROM m)"
)

REGRESSION_METRICS_SQL = (
    _STANDIN + " SELECT n, round_even(mae, 2) AS mae, round_even(rmse, 2) AS rmse, round_even(r2, 4) AS r2, "
    "round_even(mape, 2) AS mape FROM r"
)

RESIDUALS_SQL = (
    _STANDIN + " SELECT well_id, actual, predicted, predicted - actual AS residual, actual / 1000 AS actual_k, "
    "predicted / 1000 AS predicted_k, (predicted - actual) / 1000 AS residual_k FROM sp"
)

QUALITY_GATE_SQL = (
    _STANDIN + ", g AS (SELECT round_even(r2, 4) AS r2, round_even(mape, 2) AS mape, rmse / mean_actual AS rmse_ratio "
    "FROM r) SELECT r2, mape, rmse_ratio, coalesce(r2 >= 0.60 AND rmse_ratio <= 0.40, false) AS passes_config, "
    "coalesce(r2 >= 0.50 AND mape <= 40, false) AS passes_tests FROM g"
)


def _metric(key: str) -> str:
    return f"list_filter(metrics, lambda e: e.key = '{key}')[1].value"


_RUN_METRICS = ["test_r2", "test_mae", "test_rmse", "test_mape", "train_r2", "train_mae", "train_rmse",
                "train_mape", "fit_time_sec"]

BEST_RUN_SQL = (
    f"SELECT run_id, model_name, algorithm, {_metric('test_r2')} AS metric_value, start_time FROM model_runs "
    f"WHERE experiment = 'first_year_oil' AND status = 'FINISHED' AND {_metric('test_r2')} IS NOT NULL "
    f"AND NOT isnan({_metric('test_r2')}) "
    f"ORDER BY {_metric('test_r2')} DESC, start_time DESC, run_id LIMIT 1"
)

RUN_COMPARISON_SQL = (
    f"WITH f AS (SELECT *, CASE WHEN NOT isnan({_metric('test_r2')}) THEN {_metric('test_r2')} END AS mv "
    "FROM model_runs WHERE experiment = 'first_year_oil' AND status = 'FINISHED') "
    "SELECT CAST(row_number() OVER (ORDER BY mv IS NULL, mv DESC, start_time DESC, run_id) AS INTEGER) AS rank, "
    "run_id, model_name, algorithm, " + ", ".join(f"{_metric(k)} AS {k}" for k in _RUN_METRICS) + " FROM f"
)

TAG_BEST_RUN_SQL = (
    f"WITH c AS (SELECT *, status = 'FINISHED' AND {_metric('test_r2')} IS NOT NULL "
    f"AND NOT isnan({_metric('test_r2')}) AS cand FROM model_runs) "
    "SELECT run_id, experiment, cand AND row_number() OVER (PARTITION BY experiment ORDER BY cand DESC, "
    f"CASE WHEN cand THEN {_metric('test_r2')} END DESC NULLS LAST, start_time DESC, run_id) = 1 AS best_model "
    "FROM c"
)

TOP_FEATURES_SQL = (
    "WITH d AS (SELECT DISTINCT run_id, feature, importance FROM run_importances), "
    "r AS (SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature) AS INTEGER) "
    "AS rank, feature, importance FROM d) SELECT * FROM r WHERE rank <= 10"
)

IMPORTANCE_LOG_SQL = (
    "WITH d AS (SELECT DISTINCT run_id, feature, importance FROM run_importances), "
    "r AS (SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature) AS rank, "
    "feature, importance FROM d) SELECT run_id, 'fi_' || translate(feature, ' /', '__') AS metric_key, "
    "round_even(importance, 6) AS value FROM r WHERE rank <= 10"
)


# --- advisor requests ---------------------------------------------------------

_REPLY = f"regexp_replace(regexp_replace(reply, '```(json)?', '', 'g'), '{_STRIP}', '', 'g')"
_NUM_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'UINTEGER', 'HUGEINT')"


def _jt(key: str) -> str:
    return f"json_type(j, '$.\"{key}\"')"


def _truthy(key: str) -> str:
    t = _jt(key)
    path = f"'$.\"{key}\"'"
    return (
        f"coalesce(CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract(j, {path}) AS BOOLEAN) "
        f"WHEN {t} IN {_NUM_TYPES} THEN CAST(json_extract(j, {path}) AS DOUBLE) <> 0 "
        f"WHEN {t} = 'VARCHAR' THEN length(json_extract_string(j, {path})) > 0 "
        f"WHEN {t} IN ('ARRAY', 'OBJECT') THEN true ELSE false END, false)"
    )


def _number(key: str) -> str:
    t = _jt(key)
    path = f"'$.\"{key}\"'"
    s = f"regexp_replace(json_extract_string(j, {path}), '{_STRIP}', '', 'g')"
    return (
        f"CASE WHEN {t} IN {_NUM_TYPES} THEN CAST(json_extract(j, {path}) AS DOUBLE) "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) END"
    )


def _category(key: str) -> str:
    t = _jt(key)
    text = f"json_extract_string(j, '$.\"{key}\"')"
    return f"CASE WHEN {t} = 'VARCHAR' OR {t} IN {_NUM_TYPES} THEN {_norm(text)} END"


_FIELD_KEYS = [("DI Lateral Length", "lateral_length"), ("Total Proppant", "total_proppant"),
               ("Total Fluid", "total_fluid"), ("Gross Perforated Interval", "perf_interval")]
_MONTH_KEYS = [(f"oil_month_{m}", f"oil_month_{m}") for m in (1, 2, 3)]
_GIVEN = ["cum_oil_3mo", "cum_oil_6mo", "peak_monthly_oil", "decline_rate_m1_to_m6", "oil_per_perf_ft_m1"]

PARSED_CTE = (
    "r AS (SELECT DISTINCT ON (request_id) request_id, reply FROM advisor_requests ORDER BY request_id), "
    f"c AS (SELECT request_id, CASE WHEN json_valid({_REPLY}) THEN CAST({_REPLY} AS JSON) END AS j FROM r), "
    "fl AS (SELECT request_id, j, j IS NULL OR json_type(j) <> 'OBJECT' AS parse_error FROM c), "
    f"f2 AS (SELECT *, NOT parse_error AND {_truthy('off_topic')} AS off_topic FROM fl), "
    f"f3 AS (SELECT *, NOT parse_error AND NOT off_topic AND {_truthy('greeting')} AS greeting FROM f2), "
    "parsed AS (SELECT request_id, parse_error, off_topic, greeting, "
    + ", ".join(f"CASE WHEN NOT (parse_error OR off_topic OR greeting) THEN {_number(k)} END AS {n}"
                for k, n in _FIELD_KEYS)
    + ", "
    + ", ".join(f"CASE WHEN NOT (parse_error OR off_topic OR greeting) THEN {_category(k)} END AS {n}"
                for k, n in [("Reservoir", "reservoir"), ("DI Landing Zone", "landing_zone")])
    + ", "
    + ", ".join(f"CASE WHEN NOT (parse_error OR off_topic OR greeting) THEN {_number(k)} END AS {n}"
                for k, n in _MONTH_KEYS)
    + ", "
    + ", ".join(f"CASE WHEN NOT (parse_error OR off_topic OR greeting) THEN {_number(k)} END AS given_{k}"
                for k in _GIVEN)
    + " FROM f3)"
)

PARSE_REQUEST_JSON_SQL = (
    f"WITH {PARSED_CTE} SELECT request_id, parse_error, off_topic, greeting, lateral_length, total_proppant, "
    "total_fluid, perf_interval, reservoir, landing_zone, oil_month_1, oil_month_2, oil_month_3 FROM parsed"
)

ROUTE_REQUESTS_SQL = (
    f"WITH {PARSED_CTE}, m AS (SELECT *, list_filter([CASE WHEN lateral_length IS NULL THEN 'DI Lateral Length (ft)' END, "
    "CASE WHEN total_proppant IS NULL THEN 'Total Proppant (lbs)' END, "
    "CASE WHEN reservoir IS NULL THEN 'Reservoir (category)' END], lambda x: x IS NOT NULL) AS absent FROM parsed) "
    "SELECT request_id, CASE WHEN parse_error OR off_topic THEN 'clarify' WHEN greeting THEN 'greeting' "
    "WHEN len(absent) > 0 THEN 'missing' ELSE 'predict' END AS status, "
    "CASE WHEN NOT (parse_error OR off_topic OR greeting) AND len(absent) > 0 THEN absent "
    "ELSE CAST([] AS VARCHAR[]) END AS missing FROM m"
)

DERIVE_EARLY_FEATURES_SQL = (
    f"WITH {PARSED_CTE}, u AS (SELECT *, coalesce(oil_month_1, 0) AS m1, coalesce(oil_month_2, 0) AS m2, "
    "coalesce(oil_month_3, 0) AS m3 FROM parsed WHERE NOT (parse_error OR off_topic OR greeting)), "
    "d4 AS (SELECT *, CASE WHEN m3 > 0 THEN m3 * 0.85 ELSE m2 * 0.85 * 0.85 END AS m4, "
    "coalesce(given_cum_oil_3mo, m1 + m2 + m3) AS c3 FROM u), "
    "d6 AS (SELECT *, coalesce(given_cum_oil_6mo, c3 + m4 + m4 * 0.85 + m4 * 0.85 * 0.85) AS c6 FROM d4) "
    "SELECT request_id, "
    "CASE WHEN m1 > 0 THEN c3 ELSE given_cum_oil_3mo END AS cum_oil_3mo, "
    "CASE WHEN m1 > 0 THEN c6 ELSE given_cum_oil_6mo END AS cum_oil_6mo, "
    "CASE WHEN m1 > 0 THEN coalesce(given_peak_monthly_oil, greatest(m1, m2, m3)) ELSE given_peak_monthly_oil END "
    "AS peak_monthly_oil, "
    "CASE WHEN m1 > 0 THEN coalesce(given_decline_rate_m1_to_m6, greatest(0.0, least(1.0, (m1 - (c6 - c3) / 3) / m1))) "
    "ELSE given_decline_rate_m1_to_m6 END AS decline_rate_m1_to_m6, "
    "CASE WHEN m1 > 0 THEN coalesce(given_oil_per_perf_ft_m1, CASE WHEN perf_interval > 0 THEN m1 / perf_interval END) "
    "ELSE given_oil_per_perf_ft_m1 END AS oil_per_perf_ft_m1 FROM d6"
)


# --- preparation --------------------------------------------------------------

_NUMERIC = ["total_proppant", "total_fluid", "perf_interval", "lateral_length", "oil_month_1", "oil_month_2",
            "oil_month_3", "cum_oil_3mo", "cum_oil_6mo", "peak_monthly_oil", "decline_rate_m1_to_m6",
            "avg_gor_12mo", "oil_per_perf_ft_m1", "vintage_year"]
_IMPUTED = _NUMERIC + ["cum_oil_12mo"]
_CATS = ["reservoir", "landing_zone", "production_type", "well_status"]

PREP_CTE = (
    FEATURES_CTE
    + ", med AS (SELECT " + ", ".join(f"median(CAST({c} AS DOUBLE)) AS med_{c}" for c in _IMPUTED) + " FROM feat), "
    + "imp AS (SELECT well_id, operator, "
    + ", ".join(f"coalesce(CAST({c} AS DOUBLE), med_{c}) AS {c}" for c in _IMPUTED) + ", "
    + ", ".join(f"{_norm(f'coalesce({c}, ' + chr(39) + 'UNKNOWN' + chr(39) + ')')} AS {c}" for c in _CATS)
    + " FROM feat, med), "
    + "vocab AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS col, label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code "
        f"FROM (SELECT DISTINCT {c} AS label FROM imp)" for c in _CATS) + "), "
    + "mom AS (SELECT " + ", ".join(f"avg({c}) AS mean_{c}, stddev_pop({c}) AS sd_{c}" for c in _NUMERIC)
    + " FROM imp)"
)

TRANSFORM_STATE_SQL = (
    f"WITH {PANEL_CTE}, {PREP_CTE} "
    "SELECT col AS \"column\", 'code' AS kind, label, CAST(code AS DOUBLE) AS value FROM vocab UNION ALL "
    + " UNION ALL ".join(f"SELECT '{c}', 'median', NULL, med_{c} FROM med" for c in _IMPUTED) + " UNION ALL "
    + " UNION ALL ".join(f"SELECT '{c}', 'mean', NULL, mean_{c} FROM mom" for c in _NUMERIC) + " UNION ALL "
    + " UNION ALL ".join(f"SELECT '{c}', 'scale', NULL, CASE WHEN sd_{c} = 0 THEN 1.0 ELSE sd_{c} END FROM mom"
                         for c in _NUMERIC)
)

_ML_SELECT = (
    "SELECT imp.well_id, "
    + ", ".join(
        f"(imp.{c} - mean_{c}) / CASE WHEN sd_{c} = 0 THEN 1.0 ELSE sd_{c} END AS {c}" if c in _NUMERIC else f"imp.{c}"
        for c in ["oil_month_1", "oil_month_2", "oil_month_3", "cum_oil_3mo", "cum_oil_6mo", "cum_oil_12mo",
                  "peak_monthly_oil", "decline_rate_m1_to_m6", "avg_gor_12mo", "oil_per_perf_ft_m1",
                  "total_proppant", "total_fluid", "perf_interval", "lateral_length"]
    )
    + ", " + ", ".join(f"v_{c}.code AS {c}" for c in _CATS)
    + ", imp.operator, (imp.vintage_year - mean_vintage_year) / CASE WHEN sd_vintage_year = 0 THEN 1.0 "
    "ELSE sd_vintage_year END AS vintage_year FROM imp, mom "
    + " ".join(f"JOIN vocab v_{c} ON v_{c}.col = '{c}' AND v_{c}.label = imp.{c}" for c in _CATS)
    + " WHERE imp.cum_oil_12mo > 0"
)

BUILD_ML_READY_TABLE_SQL = f"WITH {PANEL_CTE}, {PREP_CTE} {_ML_SELECT}"

TRIM_TARGET_QUANTILE_SQL = (
    f"WITH {PANEL_CTE}, {PREP_CTE}, ml AS ({_ML_SELECT}), "
    "cap AS (SELECT quantile_cont(cum_oil_12mo, 0.99) AS cap FROM ml) "
    "SELECT well_id, cum_oil_12mo, cap FROM ml, cap WHERE cum_oil_12mo <= cap"
)


# --- streams: their final results equal the batch definitions -------------------

STREAM_CLEAN_PANEL_SQL = CLEAN_PANEL_SQL

STREAM_FIRST_YEAR_TARGET_SQL = f"WITH {PANEL_CTE}, {COHORT_CTE} SELECT well_id, cum_oil_12mo FROM cohort"

STREAM_PANEL_AUDIT_SQL = (
    f"WITH {PANEL_CTE} SELECT production_date AS month, count(*) AS n_rows, "
    "count(*) FILTER (WHERE oil < 0) AS negative_oil, count(*) FILTER (WHERE gas < 0) AS negative_gas, "
    "count(*) FILTER (WHERE water < 0) AS negative_water, count(*) FILTER (WHERE boe < 0) AS negative_boe, "
    "count(*) FILTER (WHERE days IS NULL OR days <= 0) AS invalid_days FROM p GROUP BY production_date"
)

# --- a new batch prepared with the state fitted on an earlier one -------------

_FIT_CTE = (
    "fitb AS (SELECT * FROM feat WHERE vintage_year < 2018), newb AS (SELECT * FROM feat WHERE vintage_year >= 2018), "
    "fmed AS (SELECT " + ", ".join(f"median(CAST({c} AS DOUBLE)) AS med_{c}" for c in _IMPUTED) + " FROM fitb), "
    "nmed AS (SELECT " + ", ".join(f"median(CAST({c} AS DOUBLE)) AS med_{c}" for c in _IMPUTED) + " FROM newb), "
    "fimp AS (SELECT " + ", ".join(f"coalesce(CAST({c} AS DOUBLE), med_{c}) AS {c}" for c in _IMPUTED) + ", "
    + ", ".join(f"{_norm(f'coalesce({c}, ' + chr(39) + 'UNKNOWN' + chr(39) + ')')} AS {c}" for c in _CATS)
    + " FROM fitb, fmed), "
    "vocab AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS col, label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code "
        f"FROM (SELECT DISTINCT {c} AS label FROM fimp)" for c in _CATS) + "), "
    "mom AS (SELECT " + ", ".join(f"avg({c}) AS mean_{c}, stddev_pop({c}) AS sd_{c}" for c in _NUMERIC)
    + " FROM fimp), "
    "imp0 AS (SELECT well_id, operator, "
    + ", ".join(f"coalesce(CAST({c} AS DOUBLE), med_{c}) AS {c}" for c in _IMPUTED) + ", "
    + ", ".join(f"{_norm(f'coalesce({c}, ' + chr(39) + 'UNKNOWN' + chr(39) + ')')} AS {c}" for c in _CATS)
    + " FROM newb, nmed), "
    "imp AS (SELECT * REPLACE ("
    + ", ".join(
        f"CASE WHEN {c} IN (SELECT label FROM vocab WHERE col = '{c}') THEN {c} ELSE 'UNKNOWN' END AS {c}"
        for c in _CATS)
    + ") FROM imp0)"
)

APPLY_ML_READY_TABLE_SQL = f"WITH {PANEL_CTE}, {FEATURES_CTE}, {_FIT_CTE} {_ML_SELECT}"


# --- normal Q-Q points -------------------------------------------------------------


def _poly_sql(coefs: list[float], x: str) -> str:
    acc = repr(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = f"({acc}) * ({x}) + {c!r}"
    return acc


def _inv_normal_sql(p: str) -> str:
    from wellcast.functions.stats import _A, _B, _C, _D, _E, _F

    q = f"(({p}) - 0.5)"
    rc = f"(0.180625 - {q} * {q})"
    rt = f"sqrt(-ln(CASE WHEN {q} < 0 THEN ({p}) ELSE 1 - ({p}) END))"
    near = f"({_poly_sql(_C, rt + ' - 1.6')}) / ({_poly_sql(_D, rt + ' - 1.6')})"
    far = f"({_poly_sql(_E, rt + ' - 5.0')}) / ({_poly_sql(_F, rt + ' - 5.0')})"
    tail = f"(CASE WHEN {rt} <= 5.0 THEN {near} ELSE {far} END)"
    return (f"CASE WHEN abs({q}) <= 0.425 THEN {q} * ({_poly_sql(_A, rc)}) / ({_poly_sql(_B, rc)}) "
            f"WHEN {q} < 0 THEN -{tail} ELSE {tail} END")


QQ_NORMAL_SQL = (
    f"{_C}, y AS (SELECT well_id, ln(1 + cum_oil_12mo) AS ordered FROM cohort WHERE cum_oil_12mo IS NOT NULL), "
    "r AS (SELECT row_number() OVER (ORDER BY ordered, well_id) AS i, count(*) OVER () AS n, ordered FROM y), "
    "m AS (SELECT i, ordered, CASE WHEN i = n THEN power(0.5, 1.0 / n) WHEN i = 1 THEN 1 - power(0.5, 1.0 / n) "
    "ELSE (i - 0.3175) / (n + 0.365) END AS pos FROM r), "
    f"t AS (SELECT i, ordered, {_inv_normal_sql('pos')} AS theoretical FROM m), "
    "fit AS (SELECT regr_slope(ordered, theoretical) AS slope, regr_intercept(ordered, theoretical) AS intercept, "
    "corr(ordered, theoretical) AS r FROM t) "
    "SELECT i, theoretical, ordered, slope, intercept, r FROM t, fit"
)


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL, for the queries that have one."""
    return {
        "cohort_by_operator": COHORT_BY_OPERATOR_SQL,
        "preview_rows": PREVIEW_ROWS_SQL,
        "restatement_audit": RESTATEMENT_AUDIT_SQL,
        "dataset_overview": DATASET_OVERVIEW_SQL,
        "null_profile": NULL_PROFILE_SQL,
        "top_missing_columns": TOP_MISSING_COLUMNS_SQL,
        "duplicate_rows": DUPLICATE_ROWS_SQL,
        "describe_numeric": DESCRIBE_NUMERIC_SQL,
        "negative_audit": NEGATIVE_AUDIT_SQL,
        "days_audit": DAYS_AUDIT_SQL,
        "categorical_summary": CATEGORICAL_SUMMARY_SQL,
        "value_counts": VALUE_COUNTS_SQL,
        "decline_curve": DECLINE_CURVE_SQL,
        "available_features": AVAILABLE_FEATURES_SQL,
        "box_summary": BOX_SUMMARY_SQL,
        "reservoir_ranking": RESERVOIR_RANKING_SQL,
        "landing_zone_box": LANDING_ZONE_BOX_SQL,
        "vintage_trend": VINTAGE_TREND_SQL,
        "quantile_bins": QUANTILE_BINS_SQL,
        "histogram": HISTOGRAM_SQL,
        "skewness_report": SKEWNESS_REPORT_SQL,
        "iqr_outliers": IQR_OUTLIERS_SQL,
        "target_correlation": TARGET_CORRELATION_SQL,
        "correlation_matrix": CORRELATION_MATRIX_SQL,
        "top_wells": TOP_WELLS_SQL,
        "cohort_benchmarks": COHORT_BENCHMARKS_SQL,
        "linear_trend": LINEAR_TREND_SQL,
        "regression_metrics": REGRESSION_METRICS_SQL,
        "residuals": RESIDUALS_SQL,
        "quality_gate": QUALITY_GATE_SQL,
        "best_run": BEST_RUN_SQL,
        "run_comparison": RUN_COMPARISON_SQL,
        "tag_best_run": TAG_BEST_RUN_SQL,
        "top_features": TOP_FEATURES_SQL,
        "importance_log": IMPORTANCE_LOG_SQL,
        "parse_request_json": PARSE_REQUEST_JSON_SQL,
        "route_requests": ROUTE_REQUESTS_SQL,
        "derive_early_features": DERIVE_EARLY_FEATURES_SQL,
        "transform_state": TRANSFORM_STATE_SQL,
        "build_ml_ready_table": BUILD_ML_READY_TABLE_SQL,
        "trim_target_quantile": TRIM_TARGET_QUANTILE_SQL,
        "stream_clean_panel": STREAM_CLEAN_PANEL_SQL,
        "stream_first_year_target": STREAM_FIRST_YEAR_TARGET_SQL,
        "stream_panel_audit": STREAM_PANEL_AUDIT_SQL,
        "apply_ml_ready_table": APPLY_ML_READY_TABLE_SQL,
        "qq_normal": QQ_NORMAL_SQL,
    }
