"""Batch advisor: parse, route, derive, vectorise and explain logged requests.

A request carries a free-text message and the extractor's reply, a JSON
object keyed by the export's field names.  Replies are parsed with Spark's
VARIANT type, which keeps JSON types (so ``"0"`` and ``0`` differ, as flag
truthiness needs) and never fails a row: bad JSON is a parse error, not an
exception.  Everything is a projection or a small lookup join, so requests
are scored independently of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.text import norm, strip_ws
from wellcast.operators import transforms
from wellcast.schema import NUMERIC_FEATURES, UNKNOWN

# Reply keys of the numeric well fields and the parsed column they fill.
NUMERIC_FIELDS = {
    "DI Lateral Length": "lateral_length",
    "Total Proppant": "total_proppant",
    "Total Fluid": "total_fluid",
    "Gross Perforated Interval": "perf_interval",
    "oil_month_1": "oil_month_1",
    "oil_month_2": "oil_month_2",
    "oil_month_3": "oil_month_3",
}
TEXT_FIELDS = {"Reservoir": "reservoir", "DI Landing Zone": "landing_zone"}
DERIVED_FIELDS = ["cum_oil_3mo", "cum_oil_6mo", "peak_monthly_oil", "decline_rate_m1_to_m6", "oil_per_perf_ft_m1"]

PARSED_COLUMNS = [
    "request_id", "parse_error", "off_topic", "greeting", "lateral_length", "total_proppant", "total_fluid",
    "perf_interval", "reservoir", "landing_zone", "oil_month_1", "oil_month_2", "oil_month_3",
]

# Required fields in the order they are asked for, with their units.
REQUIRED_FIELDS = [
    ("lateral_length", "DI Lateral Length (ft)"),
    ("total_proppant", "Total Proppant (lbs)"),
    ("reservoir", "Reservoir (category)"),
]

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DECAY = 0.85


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f'$["{key}"]', "variant")


def _type(x: Column) -> Column:
    return F.schema_of_variant(x)


def _is_number_type(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def truthy(x: Column) -> Column:
    """Python-style truth of a JSON value (absent and null are false)."""
    t = _type(x)
    return (
        F.when(x.isNull(), F.lit(False))
        .when(t == "BOOLEAN", F.coalesce(F.try_variant_get(x, "$", "boolean"), F.lit(False)))
        .when(_is_number_type(t), F.coalesce(F.try_variant_get(x, "$", "double") != 0, F.lit(False)))
        .when(t == "STRING", F.coalesce(F.length(F.try_variant_get(x, "$", "string")) > 0, F.lit(False)))
        .when(t.startswith("ARRAY") | t.startswith("OBJECT"), ~F.to_json(x).isin("[]", "{}"))
        .otherwise(F.lit(False))
    )


def number(x: Column) -> Column:
    """A JSON number, or a string holding a plain decimal number; otherwise null."""
    t = _type(x)
    s = strip_ws(F.try_variant_get(x, "$", "string"))
    as_num = F.try_variant_get(x, "$", "double")
    from_text = F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))
    value = F.when(_is_number_type(t), as_num).when(t == "STRING", from_text)
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(None).cast("double")).otherwise(value)


def category(x: Column) -> Column:
    t = _type(x)
    return F.when((t == "STRING") | _is_number_type(t), norm(F.try_variant_get(x, "$", "string")))


def clean_reply(reply: Column) -> Column:
    return strip_ws(F.regexp_replace(reply, r"```(json)?", ""))


def _parsed_json(rows: DataFrame, text: Column, *keep: str) -> DataFrame:
    """``keep`` and ``_v``, the JSON value of ``text``; the last of repeated keys counts."""
    conf, name = rows.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(name)
    conf.set(name, "true")  # read when the expression is analysed
    try:
        return rows.select(*keep, F.try_parse_json(text).alias("_v"))
    finally:
        conf.set(name, before)


def parse_replies(requests: DataFrame, keep_extra: bool = True) -> DataFrame:
    """Flags and typed fields of each request's reply (one row per request_id).

    A reply that is not strict JSON, such as one with a bare ``NaN``, is a parse error as a whole.
    """
    with_v = _parsed_json(requests, clean_reply(F.col("reply")), "request_id", "message")
    v = F.col("_v")
    numbers = dict(NUMERIC_FIELDS)
    if keep_extra:
        numbers |= {k: f"_given_{k}" for k in DERIVED_FIELDS}
    is_object = F.coalesce(_type(v).startswith("OBJECT"), F.lit(False))
    read = with_v.select(
        "request_id", "message", (~is_object).alias("parse_error"),
        *[(is_object & truthy(_field(v, flag))).alias(flag) for flag in ("off_topic", "greeting")],
        F.transform(F.array(*[_field(v, key) for key in numbers]), number).alias("_numbers"),
        *[category(_field(v, key)).alias(name) for key, name in TEXT_FIELDS.items()],
    ).withColumn("greeting", F.col("greeting") & ~F.col("off_topic"))
    usable = ~F.col("parse_error") & ~F.col("off_topic") & ~F.col("greeting")
    fields = {name: F.col("_numbers")[i] for i, name in enumerate(numbers.values())}
    fields |= {name: F.col(name) for name in TEXT_FIELDS.values()}
    extra = [name for name in fields if name not in PARSED_COLUMNS]
    typed = read.withColumns({name: F.when(usable, value) for name, value in fields.items()})
    # Copies go last: later filters then stop here instead of parsing again.
    return typed.select(*PARSED_COLUMNS, *extra, *(["message"] if keep_extra else [])).dropDuplicates(["request_id"])


def parsed_view(parsed: DataFrame) -> DataFrame:
    return parsed.select(*PARSED_COLUMNS)


def route(parsed: DataFrame) -> DataFrame:
    """status (clarify, greeting, missing, predict) and the missing required fields."""
    absent = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(label)) for c, label in REQUIRED_FIELDS])
    )
    status = (
        F.when(F.col("parse_error") | F.col("off_topic"), F.lit("clarify"))
        .when(F.col("greeting"), F.lit("greeting"))
        .when(F.size(absent) > 0, F.lit("missing"))
        .otherwise(F.lit("predict"))
    )
    empty = F.array().cast("array<string>")
    return parsed.withColumn("status", status).withColumn(
        "missing", F.when(F.col("status") == "missing", absent).otherwise(empty)
    )


def derive_early(parsed: DataFrame) -> DataFrame:
    """Early-production estimates from months 1-3 by the advisor's decay rules.

    Applies only when month 1 is above zero; absent months count as 0, and a
    value the reply supplies under the feature's own name is kept.
    """
    m1, m2, m3 = (F.coalesce(F.col(f"oil_month_{m}"), F.lit(0.0)) for m in (1, 2, 3))
    on = m1 > 0
    given = {k: F.col(f"_given_{k}") if f"_given_{k}" in parsed.columns else F.lit(None).cast("double")
             for k in DERIVED_FIELDS}
    cum3 = F.coalesce(given["cum_oil_3mo"], m1 + m2 + m3)
    m4 = F.when(m3 > 0, m3 * DECAY).otherwise(m2 * DECAY * DECAY)
    m5 = m4 * DECAY
    m6 = m5 * DECAY
    cum6 = F.coalesce(given["cum_oil_6mo"], cum3 + m4 + m5 + m6)
    peak = F.coalesce(given["peak_monthly_oil"], F.greatest(m1, m2, m3))
    raw_decline = (m1 - (cum6 - cum3) / 3.0) / m1
    decline = F.coalesce(
        given["decline_rate_m1_to_m6"],
        F.when(raw_decline < 0, F.lit(0.0)).when(raw_decline > 1, F.lit(1.0)).otherwise(raw_decline),
    )
    perf = F.col("perf_interval")
    per_ft = F.coalesce(given["oil_per_perf_ft_m1"], F.when(perf > 0, m1 / perf))
    derived = {
        "cum_oil_3mo": cum3, "cum_oil_6mo": cum6, "peak_monthly_oil": peak,
        "decline_rate_m1_to_m6": decline, "oil_per_perf_ft_m1": per_ft,
    }
    out = parsed
    for k, expr in derived.items():
        out = out.withColumn(k, F.when(on, expr).otherwise(given[k]))
    return out


def request_features(
    ready: DataFrame,
    medians: dict[str, float | None],
    moments: dict[str, tuple[float | None, float | None]],
    vocab: DataFrame,
    fill: str = "zero",
    keep: Sequence[str] = (),
) -> DataFrame:
    """The 18 scaled and encoded model features of each ready request, after the ``keep`` columns.

    A numeric feature neither supplied nor derived is 0.0 before scaling, or
    the stored median with ``fill="median"``.  Vintage year and gas-oil ratio
    are never supplied.  Labels missing from the vocabulary become UNKNOWN,
    and code 0 when UNKNOWN is missing too.
    """
    supplied = {c: F.col(c) for c in NUMERIC_FEATURES if c in ready.columns}
    supplied.pop("vintage_year", None)
    supplied.pop("avg_gor_12mo", None)
    cols = [F.col(c) for c in ("request_id", *keep)]
    for c in NUMERIC_FEATURES:
        default = F.lit(0.0)
        if fill == "median" and medians.get(c) is not None:
            default = F.lit(float(medians[c]))
        raw = F.coalesce(supplied[c].cast("double"), default) if c in supplied else default
        mean, sc = moments.get(c, (None, None))
        if mean is not None and sc is not None:
            raw = (raw - F.lit(float(mean))) / F.lit(float(sc))
        cols.append(raw.alias(c))
    labels = {
        "reservoir": F.coalesce(F.col("reservoir"), F.lit(UNKNOWN)),
        "landing_zone": F.coalesce(F.col("landing_zone"), F.lit(UNKNOWN)),
        "production_type": F.lit(UNKNOWN),
        "well_status": F.lit(UNKNOWN),
    }
    for c, expr in labels.items():
        cols.append(norm(expr).alias(f"_lab_{c}"))
    out = ready.select(*cols).select(
        "request_id", *keep, *NUMERIC_FEATURES, *[F.col(f"_lab_{c}").alias(c) for c in labels]
    )
    out = transforms.encode_labels(out, vocab, list(labels), transforms.unknown_codes(vocab))
    return out.select("request_id", *keep, *NUMERIC_FEATURES, *labels.keys())


# ---------------------------------------------------------------------------
# Replies
# ---------------------------------------------------------------------------

GREETING_TEXT = (
    "Welcome. Send the design of a planned well, and this service returns the oil "
    "it should make in its first twelve months."
)
CLARIFY_TEXT = (
    "No well design was found in that message. State how long the lateral is, how much "
    "proppant goes in and which formation the well drains."
)


def response_text(scored: DataFrame) -> DataFrame:
    """One plain reply message per request from its status, missing fields and prediction."""
    missing = F.array_join(F.col("missing"), ", ")
    predicted = F.format_string(
        "Predicted first-year oil: %s BBL (%sK BBL).",
        F.format_number(F.col("prediction_bbl"), 0),
        F.format_number(F.col("prediction_kbbl"), 1),
    )
    text = (
        F.when(F.col("status") == "greeting", F.lit(GREETING_TEXT))
        .when(F.col("status") == "clarify", F.lit(CLARIFY_TEXT))
        .when(F.col("status") == "missing", F.concat(
            F.lit("The forecast is waiting for: "), missing, F.lit(".")))
        .otherwise(predicted)
    )
    return scored.select("request_id", "status", text.alias("response"))


# ---------------------------------------------------------------------------
# Rule-based extraction straight from the message text
# ---------------------------------------------------------------------------

_NUM = r"(\d[\d,]*(?:\.\d+)?)"


def _num(text: Column, pattern: str, idx: int = 1) -> Column:
    s = F.regexp_extract(text, pattern, idx)
    return F.when(s != "", F.regexp_replace(s, ",", "").try_cast("double"))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.upper(text), r"[^\p{L}\p{N}+&#]+"), "")


def named_in(texts: DataFrame, key: str, text: str, names: DataFrame) -> DataFrame:
    """``key`` and the ``name`` of ``names`` that its text holds as whole words.

    The name of most words wins, then the one that comes first.  Every run of words is
    joined with the names, whose number is not limited; texts without a name are absent.
    """
    known = names.select("name", _words(F.col("name")).alias("_w")).where(F.size("_w") > 0)
    known = known.groupBy(F.array_join("_w", " ").alias("_run")).agg(
        F.min("name").alias("name"), F.max(F.size("_w")).alias("_n"))
    longest = known.agg(F.max("_n")).first()[0] or 1
    words = texts.select(key, _words(F.col(text)).alias("_w")).where(F.size("_w") > 0)
    w = F.col("_w")

    def runs(n: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - n + 1), lambda at: F.struct(
            at.alias("_at"), F.array_join(F.slice(w, at, n), " ").alias("_run")))

    lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.size(w)))
    found = words.select(key, F.inline(F.flatten(F.transform(lengths, runs)))).join(known, "_run")
    return found.groupBy(key).agg(F.max_by("name", F.struct("_n", -F.col("_at"))).alias("name"))


def extract_fields(requests: DataFrame, reservoirs: DataFrame) -> DataFrame:
    """Nine well fields and greeting / off-topic flags read from the free text.

    Million-pound proppant (``MM`` or ``million``) is converted to pounds.
    The reservoir is the longest ``name`` of ``reservoirs`` in the text; the landing
    zone is the name after "landing in".
    """
    landing = r"(?i)landing in (?:the )?[A-Za-z][A-Za-z ]*"
    once = requests.dropDuplicates(["request_id"]).withColumn(
        "_body", F.regexp_replace(F.coalesce("message", F.lit("")), landing, " . "))
    once = once.join(named_in(once, "request_id", "_body", reservoirs), "request_id", "left")
    msg = F.coalesce(F.col("message"), F.lit(""))
    reservoir = F.col("name")
    lateral = F.coalesce(
        _num(msg, rf"(?i){_NUM}\s*(?:ft|foot|feet)?\s*lateral"),
        _num(msg, rf"(?i)lateral\s+(?:of\s+)?{_NUM}"),
    )
    mm = _num(msg, rf"(?i){_NUM}\s*(?:MM|million)\b")
    lbs = _num(msg, rf"(?i){_NUM}\s*(?:lbs|pounds)\b")
    proppant = F.coalesce(F.round(mm * 1e6, 0), lbs)
    fluid = _num(msg, rf"(?i){_NUM}\s*(?:BBL|barrels)\s+(?:of\s+)?fluid")
    perf = _num(msg, rf"(?i){_NUM}\s*(?:ft|feet)\s+perforated")
    zone_txt = F.regexp_extract(msg, r"(?i)landing in (?:the )?([A-Za-z][A-Za-z ]*[A-Za-z])", 1)
    zone = F.when(zone_txt != "", norm(zone_txt))
    months3 = rf"(?i)first three months came in at {_NUM},?\s+{_NUM},?\s+(?:and\s+)?{_NUM}"
    m1 = F.coalesce(_num(msg, months3, 1), _num(msg, rf"(?i)month one was {_NUM}"))
    m2 = _num(msg, months3, 2)
    m3 = _num(msg, months3, 3)
    any_field = F.coalesce(lateral, proppant, fluid, perf, m1).isNotNull() | reservoir.isNotNull()
    greet = msg.rlike(r"(?i)^\W*(hi|hello|hey|good (morning|afternoon|evening)|hola|guten (morgen|tag)|hallo|hei|god morgen)\b")
    return once.select(
        "request_id",
        lateral.alias("lateral_length"),
        proppant.alias("total_proppant"),
        fluid.alias("total_fluid"),
        perf.alias("perf_interval"),
        reservoir.alias("reservoir"),
        zone.alias("landing_zone"),
        m1.alias("oil_month_1"),
        m2.alias("oil_month_2"),
        m3.alias("oil_month_3"),
        (greet & ~any_field).alias("greeting"),
        (~greet & ~any_field).alias("off_topic"),
    )


def replies_from_extractor(requests: DataFrame, extractor) -> DataFrame:
    """Fill ``reply`` by a caller's batch extractor, run inside the tasks on Arrow batches.

    ``extractor`` takes a pandas Series of messages and returns a Series of
    reply strings (JSON objects as the advisor expects, or anything else,
    which then routes as a parse error).  Spark partitions the requests; the
    extractor sees one batch at a time.
    """
    out_schema = requests.schema

    def run(batches):
        for pdf in batches:
            replies = extractor(pdf["message"].fillna(""))
            pdf = pdf.copy()
            pdf["reply"] = list(replies)
            yield pdf

    return requests.mapInPandas(run, out_schema)
