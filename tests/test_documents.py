"""Landing documents → delivery rows, checked against a plain-Python parser.

All documents, names and ids below are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from crease.sources import documents
from crease.sources.tables import BRONZE_COLUMNS
from crease.streaming.ingest import MATCH_FILES_SCHEMA

REGISTRY = {"A Alpha": "aaaa0001", "B Beta": "bbbb0002", "N D'Souza": "dddd0003", "N D'souza": "dddd0004", "C Gamma": "cccc0005"}


def ball(batter, bowler, non_striker, rb=0, extras=None, wickets=None):
    d = {"batter": batter, "bowler": bowler, "non_striker": non_striker}
    ex = sum((extras or {}).values())
    d["runs"] = {"batter": rb, "extras": ex, "total": rb + ex}
    if extras:
        d["extras"] = extras
    if wickets:
        d["wickets"] = wickets
    return d


def normal_doc():
    return {
        "meta": {"revision": 1},
        "info": {
            "dates": ["2023-04-01", "2023-04-02"],
            "season": 2023,
            "gender": "male",
            "match_type": "T20",
            "venue": "Test Oval",
            "teams": ["Reds", "Blues"],
            "toss": {"winner": "Blues", "decision": "field"},
            "outcome": {"winner": "Reds", "method": "D/L"},
            "registry": {"people": REGISTRY},
        },
        "innings": [
            {
                "team": "Reds",
                "overs": [
                    {"over": 0, "deliveries": [
                        ball("A Alpha", "C Gamma", "N D'Souza", 4),
                        ball("A Alpha", "C Gamma", "N D'Souza", 0, {"wides": 1}),
                        ball("A Alpha", "C Gamma", "N D'Souza", 0, {"legbyes": 2}),
                    ]},
                    {"over": 1, "deliveries": []},
                    {"over": 2, "deliveries": [
                        ball("N D'Souza", "Unknown Bowler", "A Alpha", 1, {"noballs": 1}),
                        ball("N D'souza", "Unknown Bowler", "A Alpha", 0, None,
                             [{"player_out": "A Alpha", "kind": "run out"}, {"player_out": "N D'souza", "kind": "caught"}]),
                        ball("N D'souza", "C Gamma", "B Beta", 0, None, [{"player_out": "N D'souza"}]),
                    ]},
                ],
            },
            {"team": "Blues", "super_over": True, "overs": [{"over": 0, "deliveries": [ball("B Beta", "A Alpha", "C Gamma", 6)]}]},
        ],
    }


def sparse_doc():
    # No dates, city, event, outcome or teams; "missing" set; season text.
    return {"info": {"season": "2019/20", "missing": {"kind": "balls"}, "registry": {"people": {}}},
            "innings": [{"team": "X", "overs": [{"deliveries": [ball("P One", "Q Two", "R Three", 2)]}]}]}


def python_rows(match_id, doc):
    """Brute-force reading of one document, written independently of Spark."""
    info = doc.get("info", {})
    people = info.get("registry", {}).get("people", {})
    dates = info.get("dates")
    teams = info.get("teams", [])
    out = []
    for i, inn in enumerate(doc.get("innings", [])):
        for o, over in enumerate(inn.get("overs", [])):
            for b, d in enumerate(over.get("deliveries", [])):
                ex = d.get("extras", {})
                wk = d.get("wickets", [])
                runs = d.get("runs", {})
                season = info.get("season", "")
                out.append({
                    "match_id": match_id,
                    "match_date": dates[0] if dates else None,
                    "season": str(season),
                    "gender": info.get("gender", ""),
                    "match_type": info.get("match_type", ""),
                    "venue": info.get("venue", "Unknown"),
                    "city": info.get("city", "Unknown"),
                    "event_name": info.get("event", {}).get("name", ""),
                    "team_home": teams[0] if len(teams) > 0 else None,
                    "team_away": teams[1] if len(teams) > 1 else None,
                    "toss_winner": info.get("toss", {}).get("winner"),
                    "toss_decision": info.get("toss", {}).get("decision"),
                    "match_winner": info.get("outcome", {}).get("winner"),
                    "outcome_result": info.get("outcome", {}).get("result"),
                    "is_dl_match": info.get("outcome", {}).get("method") == "D/L",
                    "data_missing_flag": "missing" in info,
                    "innings_number": i,
                    "team_batting": inn.get("team"),
                    "is_super_over": inn.get("super_over", False),
                    "over_number": o,
                    "ball_index": b,
                    "batter": d.get("batter"),
                    "batter_id": people.get(d.get("batter")),
                    "bowler": d.get("bowler"),
                    "bowler_id": people.get(d.get("bowler")),
                    "non_striker": d.get("non_striker"),
                    "runs_batter": runs.get("batter", 0),
                    "runs_extras": runs.get("extras", 0),
                    "runs_total": runs.get("total", 0),
                    "extras_wides": ex.get("wides"),
                    "extras_noballs": ex.get("noballs"),
                    "extras_byes": ex.get("byes"),
                    "extras_legbyes": ex.get("legbyes"),
                    "is_wicket": len(wk) > 0,
                    "wicket_kind": wk[0].get("kind") if wk else None,
                    "player_out": wk[0].get("player_out") if wk else None,
                })
    return out


T0 = dt.datetime(2024, 7, 1, 10, 0, 0)


def listing():
    """(path, modification_time, content) rows of a made-up landing folder."""
    old = normal_doc()
    old["info"]["venue"] = "Old Oval"
    new = normal_doc()
    pretty = json.dumps(new, indent=2, ensure_ascii=True)
    rows = [
        ("/landing/m/500.json", T0, json.dumps(old)),  # superseded by the correction
        ("/landing/m/corrections/500.json", T0 + dt.timedelta(days=3), pretty),
        ("/landing/m/corrections/500.json", T0 + dt.timedelta(days=3), pretty),  # listed twice
        ("/landing/m/501.json", T0, json.dumps(sparse_doc(), ensure_ascii=False)),
        ("/landing/m/502.json", T0, json.dumps(normal_doc())[:300]),  # truncated
        ("/landing/m/503.json", T0, json.dumps({"info": {"dates": []}, "innings": []})),
        ("/landing/m/504.json", T0, json.dumps({"info": {"dates": ["2024-01-01"]}})),  # no innings
        ("/landing/m/empty/505.json", T0, ""),
        ("/landing/m/README_1.txt", T0, "not a match"),
        ("/landing/m/506.json.tmp", T0, "{"),
        # A later but malformed version of 501 does not replace the readable one.
        ("/landing/m/late/501.json", T0 + dt.timedelta(days=9), "{\"info\": "),
    ]
    return [(p, t, len(c.encode()), bytearray(c.encode())) for p, t, c in rows]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(listing(), MATCH_FILES_SCHEMA)


def as_dicts(df):
    return sorted([r.asDict() for r in df.collect()], key=lambda r: (r["match_id"], r["innings_number"], r["over_number"], r["ball_index"]))


def test_ingest_matches_python_parser(files):
    got = documents.ingest(files)
    assert got.columns == BRONZE_COLUMNS
    expected = python_rows("500", normal_doc()) + python_rows("501", sparse_doc())
    expected = sorted(expected, key=lambda r: (r["match_id"], r["innings_number"], r["over_number"], r["ball_index"]))
    assert as_dicts(got) == expected


def test_case_variant_names_keep_their_own_ids(files):
    rows = {(r.batter, r.batter_id) for r in documents.ingest(files).collect()}
    assert ("N D'Souza", "dddd0003") in rows and ("N D'souza", "dddd0004") in rows


def test_quarantine_lists_unreadable_json_only(files):
    q = {(r.path, r.reason, r.length) for r in documents.quarantine(documents.index(files)).collect()}
    assert q == {
        ("/landing/m/502.json", "malformed_json", 300),
        ("/landing/m/503.json", "empty_dates", len(json.dumps({"info": {"dates": []}, "innings": []}))),
        ("/landing/m/empty/505.json", "malformed_json", 0),
        ("/landing/m/late/501.json", "malformed_json", len("{\"info\": ")),
    }


def test_file_audit_accounts_for_every_version(files):
    audit = {(r.path, r.status, r.delivery_rows) for r in documents.file_audit(files).collect()}
    assert audit == {
        ("/landing/m/500.json", "superseded", 0),
        ("/landing/m/corrections/500.json", "loaded", 7),
        ("/landing/m/501.json", "loaded", 1),
        ("/landing/m/502.json", "quarantined", 0),
        ("/landing/m/503.json", "quarantined", 0),
        ("/landing/m/504.json", "loaded", 0),
        ("/landing/m/empty/505.json", "quarantined", 0),
        ("/landing/m/README_1.txt", "ignored", 0),
        ("/landing/m/506.json.tmp", "ignored", 0),
        ("/landing/m/late/501.json", "quarantined", 0),
    }


def test_upsert_replaces_whole_matches(spark, files):
    old_rows = python_rows("500", normal_doc())[:2] + python_rows("504", normal_doc())[:3] + python_rows("777", normal_doc())[:2]
    # "777" has no new version and keeps its rows (both copies of a repeated row);
    # "504" is re-delivered without innings and so loses all its old rows.
    old_rows.append(dict(old_rows[-1]))
    base = spark.createDataFrame(old_rows, schema=_bronze_struct())
    merged = documents.upsert(base, files)
    ids = [r.match_id for r in merged.collect()]
    assert ids.count("777") == 3 and ids.count("504") == 0 and ids.count("500") == 7 and ids.count("501") == 1


def _bronze_struct():
    from crease.sources.tables import BRONZE_SCHEMA

    return T.StructType(BRONZE_SCHEMA.fields)
