"""Reply parsing, routing, early-feature derivation and request vectors."""

from __future__ import annotations

import datetime as dt

import pytest

from wellcast.operators import requests as rq
from wellcast.schema import REQUEST_SCHEMA

# Extractor replies made up for the tests, covering the documented cases.
REPLIES = {
    1: '{"DI Lateral Length": 7350, "Total Proppant": 5400000, "Total Fluid": 61000, '
       '"Gross Perforated Interval": 6900, "Reservoir": "SAGE CREEK LIME", "DI Landing Zone": "THREE RAVENS"}',
    2: '{"DI Lateral Length": 11200, "Total Proppant": 9100000, "Reservoir": "AMBER SAND"}',
    3: '{"Reservoir": "  grey heron shale\u00a0", "Total Proppant": 5125000, "DI Lateral Length": 6480}',
    4: '{"pad": ["north", 4], "Reservoir": "Q2", "Total Proppant": 10460000, "DI Lateral Length": 12050}',
    5: '{"off_topic": true}',
    6: '{"greeting": true}',
    7: "Sure! It sounds like a lateral of about 7k feet.",
    8: '{"DI Landing Zone": "LOWER HERON", "Total Proppant": 7150000, "Total Fluid": 58300}',
    9: '[1, 2]',
    10: '{"off_topic": true, "greeting": true}',
    11: '{"off_topic": false, "greeting": 0, "DI Lateral Length": "9,640 ft", "Total Proppant": "6930000", '
        '"Reservoir": null}',
    12: '```json\n{"DI Lateral Length": 8500, "Total Proppant": 9e6, "Reservoir": "", '
        '"oil_month_1": 8500, "oil_month_2": 6200, "oil_month_3": 5100}\n```',
    13: None,
    14: '{"off_topic": "no"}',
    15: '{"DI Lateral Length": true, "Total Proppant": 7725000, "Reservoir": 12, "oil_month_1": 100, '
        '"cum_oil_3mo": 999}',
    16: '{"off_topic": [], "greeting": {}, "DI Lateral Length": 8000}',
    17: '{"off_topic": [0]}',
    18: '{"Reservoir": "FIRST", "DI Lateral Length": 7100, "Total Proppant": 6200000, "Reservoir": "LAST"}',
}


@pytest.fixture(scope="module")
def parsed(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(k, t, "s", "m", v) for k, v in REPLIES.items()] + [(1, t, "s", "m", REPLIES[1])]
    return {r["request_id"]: r for r in rq.derive_early(rq.route(rq.parse_replies(
        spark.createDataFrame(rows, REQUEST_SCHEMA)))).collect()}


def test_one_row_per_request(parsed):
    assert sorted(parsed) == sorted(REPLIES)


def test_full_and_coerced_fields(parsed):
    r = parsed[1]
    assert (r["lateral_length"], r["total_proppant"], r["total_fluid"], r["perf_interval"]) == (
        7350.0, 5.4e6, 61000.0, 6900.0)
    assert (r["reservoir"], r["landing_zone"], r["status"], r["missing"]) == ("SAGE CREEK LIME", "THREE RAVENS", "predict", [])


def test_categories_are_normalised(parsed):
    assert parsed[3]["reservoir"] == "GREY HERON SHALE"
    assert parsed[4]["status"] == "predict"


def test_the_last_of_repeated_keys_counts(parsed):
    assert (parsed[18]["parse_error"], parsed[18]["reservoir"], parsed[18]["status"]) == (False, "LAST", "predict")


def test_flags_and_parse_errors(parsed):
    assert parsed[5]["status"] == "clarify" and parsed[5]["off_topic"]
    assert parsed[6]["status"] == "greeting"
    assert parsed[7]["parse_error"] and parsed[7]["status"] == "clarify"
    assert parsed[9]["parse_error"]
    assert parsed[13]["parse_error"]
    assert parsed[10]["off_topic"] and not parsed[10]["greeting"] and parsed[10]["status"] == "clarify"
    assert parsed[14]["off_topic"] and parsed[17]["off_topic"]
    assert parsed[16]["status"] == "missing"  # empty lists and objects are false


def test_missing_fields_in_order(parsed):
    assert parsed[8]["status"] == "missing"
    assert parsed[8]["missing"] == ["DI Lateral Length (ft)", "Reservoir (category)"]


def test_false_flags_and_bad_numbers(parsed):
    r = parsed[11]
    assert not r["off_topic"] and not r["greeting"] and not r["parse_error"]
    assert r["lateral_length"] is None and r["total_proppant"] == 6.93e6 and r["reservoir"] is None
    assert r["missing"] == ["DI Lateral Length (ft)", "Reservoir (category)"]


def test_fenced_reply_and_decay_rules(parsed):
    r = parsed[12]
    assert r["reservoir"] == "" and r["status"] == "predict"
    assert r["cum_oil_3mo"] == pytest.approx(19800)
    assert r["cum_oil_6mo"] == pytest.approx(30951.7875)
    assert r["peak_monthly_oil"] == pytest.approx(8500)
    assert r["decline_rate_m1_to_m6"] == pytest.approx(0.562675, abs=1e-6)
    assert r["oil_per_perf_ft_m1"] is None


def test_supplied_feature_is_kept_and_types_are_checked(parsed):
    r = parsed[15]
    assert r["lateral_length"] is None and r["reservoir"] == "12"
    assert r["cum_oil_3mo"] == 999.0


def test_no_month_one_gives_no_derived_values(parsed):
    assert all(parsed[2][k] is None for k in rq.DERIVED_FIELDS)


def _vocab(spark, labels):
    rows = [(c, lab, i) for c, labs in labels.items() for i, lab in enumerate(sorted(labs))]
    return spark.createDataFrame(rows, "column string, label string, code int")


def test_request_vector_codes_and_defaults(spark, parsed):
    vocab = _vocab(spark, {"reservoir": ["AMBER SAND", "SAGE CREEK LIME", "UNKNOWN"],
                           "landing_zone": ["THREE RAVENS", "UNKNOWN", "UPPER AMBER"],
                           "production_type": ["O&G", "OIL", "UNKNOWN"], "well_status": ["ACTIVE", "P & A"]})
    t = dt.datetime(2025, 1, 1)
    reqs = spark.createDataFrame([(k, t, "s", "m", REPLIES[k]) for k in (1, 4)], REQUEST_SCHEMA)
    ready = rq.derive_early(rq.route(rq.parse_replies(reqs)))
    moments = {"lateral_length": (7000.0, 350.0)}
    out = {r["request_id"]: r for r in rq.request_features(ready, {}, moments, vocab).collect()}
    assert out[1]["reservoir"] == 1 and out[1]["landing_zone"] == 0
    assert out[4]["reservoir"] == 2 and out[4]["landing_zone"] == 1
    assert out[1]["production_type"] == 2 and out[1]["well_status"] == 0
    assert out[1]["lateral_length"] == pytest.approx(1.0)
    assert out[1]["vintage_year"] == 0.0 and out[1]["avg_gor_12mo"] == 0.0


def test_extractor_reads_documented_phrasings(spark):
    t = dt.datetime(2025, 1, 1)
    # Invented request messages in the documented phrasings.
    msgs = {
        1: "Planning a 8,550 ft lateral in the Sage Creek Lime with 4.1 MM lbs of proppant, 72,500 BBL fluid and "
           "8,122 ft perforated, landing in Three Ravens. First three months came in at 3,721, 3,810 and 2,959 BBL.",
        2: "10650 foot lateral, 8.6 million lbs sand, Middle Kestrel",
        3: "hi there",
        4: "What is the price of crude today?",
    }
    reqs = spark.createDataFrame([(k, t, "s", m, None) for k, m in msgs.items()], REQUEST_SCHEMA)
    names = spark.createDataFrame(
        [(n,) for n in ("SAGE CREEK LIME", "MIDDLE KESTREL", "THREE RAVENS", "UPPER (A", "C+")], "name string")
    out = {r["request_id"]: r for r in rq.extract_fields(reqs, names).collect()}
    assert (out[1]["lateral_length"], out[1]["total_proppant"], out[1]["total_fluid"], out[1]["perf_interval"]) == (
        8550.0, 4.1e6, 72500.0, 8122.0)
    assert out[1]["reservoir"] == "SAGE CREEK LIME" and out[1]["landing_zone"] == "THREE RAVENS"
    assert (out[1]["oil_month_1"], out[1]["oil_month_2"], out[1]["oil_month_3"]) == (3721.0, 3810.0, 2959.0)
    assert out[2]["total_proppant"] == pytest.approx(8.6e6) and out[2]["reservoir"] == "MIDDLE KESTREL"
    assert out[3]["greeting"] and not out[3]["off_topic"]
    assert out[4]["off_topic"] and not out[4]["greeting"]


def test_caller_extractor_fills_replies(spark):
    import json

    t = dt.datetime(2025, 1, 1)
    # Invented messages; the extractor below stands in for a caller's model.
    reqs = spark.createDataFrame([(1, t, "s", "9000 ft lateral, 8 MM lbs, Amber Sand", None),
                                  (2, t, "s", "hello", None)], REQUEST_SCHEMA)

    def extractor(messages):
        return messages.map(lambda m: json.dumps({"greeting": True}) if m == "hello" else json.dumps(
            {"DI Lateral Length": 9000, "Total Proppant": 8e6, "Reservoir": "AMBER SAND"}))

    routed = {r["request_id"]: r["status"] for r in rq.route(rq.parse_replies(
        rq.replies_from_extractor(reqs, extractor))).collect()}
    assert routed == {1: "predict", 2: "greeting"}


def test_longest_of_many_names_is_found(spark):
    # Made-up formation names.
    names = spark.range(100_000).selectExpr("concat('LAYER ', id) name").union(
        spark.createDataFrame([("HERON",), ("LOWER HERON",), ("LOWER HERON SHALE",), ("C+",), ("",), (None,)], "name string"))
    texts = {1: "Heron or the lower heron?", 2: "layer 99999, then Layer 7", 3: "herons", 4: "into the C+.", 5: "", 6: None,
             7: "c " * 3000 + "lower-heron shale"}
    got = rq.named_in(spark.createDataFrame(list(texts.items()), "id long, text string"), "id", "text", names)
    assert {r["id"]: r["name"] for r in got.collect()} == {
        1: "LOWER HERON", 2: "LAYER 99999", 4: "C+", 7: "LOWER HERON SHALE"}
