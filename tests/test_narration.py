"""Reply parsing and routing decisions on hand-made anomaly rows.

Player names, ids and reply texts are made up for the test."""

import datetime as dt
import re

from pyspark.sql import types as T

from crease.operators import anomaly, narration

FEED_SCHEMA = T.StructType(
    [
        T.StructField("player", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("entity_type", T.StringType()),
        T.StructField("career_matches", T.LongType()),
        T.StructField("recent_matches", T.LongType()),
        T.StructField("career_metric", T.DoubleType()),
        T.StructField("recent_metric", T.DoubleType()),
        T.StructField("sr_delta", T.DoubleType()),
        T.StructField("sr_zscore", T.DoubleType()),
        T.StructField("career_dot_pct", T.DoubleType()),
        T.StructField("recent_dot_pct", T.DoubleType()),
        T.StructField("dot_delta", T.DoubleType()),
        T.StructField("consistency_score", T.DoubleType()),
        T.StructField("consistency_label", T.StringType()),
        T.StructField("anomaly_flag", T.BooleanType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("checked_at", T.StringType()),
    ]
)
REPLY_SCHEMA = "reply_id long, player_id string, player string, entity_type string, model string, requested_at timestamp, reply string"

REPLIES = {
    "p1": "INSIGHT: Scoring faster.  RECOMMENDED ACTION: Keep at three. ",
    "p2": "INSIGHT:\nLine one.\r\nLine two.\n\nRECOMMENDED ACTION:\n  Rest him\nfor two games.\n",
    "p3": "No markers at all.",
    "p4": "Insight: lower case. Recommended action: ignored.",
    "p5": "RECOMMENDED ACTION: only an action",
    "p6": "INSIGHT: first INSIGHT: second RECOMMENDED ACTION: a RECOMMENDED ACTION: b",
    "p7": None,
}


def py_insight(text):
    if text is None:
        return None
    m = re.search(r"INSIGHT:[ \t\n\r\f\v]*(.*?)[ \t\n\r\f\v]*RECOMMENDED ACTION:", text, re.S)
    return m.group(1) if m else ""


def py_action(text):
    if text is None:
        return None
    m = re.search(r"RECOMMENDED ACTION:[ \t\n\r\f\v]*(.*)", text, re.S)
    return m.group(1) if m else ""


def feed_rows():
    # z at the routing edges, a null z flagged by the dot rule, and one unflagged row.
    zs = {"p1": 2.5, "p2": -2.49, "p3": 1.5, "p4": -1.49, "p5": 3.0, "p6": 0.4, "p7": None, "p8": 0.2}
    rows = []
    for pid, z in zs.items():
        a = None if z is None else abs(z)
        sev = "NORMAL" if a is None else ("HIGH" if a >= 3 else "MEDIUM" if a >= 2 else "LOW" if a >= 1.5 else "NORMAL")
        flagged = pid != "p8"
        rows.append((f"Name {pid}", pid, "batter", 30, 10, 120.0, 130.0, 10.0, z, 30.0, 41.0, 11.0, None, None, flagged, "X", sev, "t"))
    return rows


def replies(spark):
    t = dt.datetime(2024, 6, 1)
    rows = [(i, pid, f"Name {pid}", "batter", "m1", t, text) for i, (pid, text) in enumerate(REPLIES.items())]
    # An older reply for p1 and a same-time reply with a smaller id lose to the one above.
    rows.append((100, "p1", "Name p1", "batter", "m0", t - dt.timedelta(days=1), "INSIGHT: old RECOMMENDED ACTION: old"))
    rows.append((-1, "p2", "Name p2", "batter", "m0", t, "INSIGHT: tie RECOMMENDED ACTION: tie"))
    return spark.createDataFrame(rows, REPLY_SCHEMA)


def test_parse_and_route(spark):
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    narr = narration.narrate(feed, replies(spark))
    got = {r.player_id: r for r in narr.collect()}
    assert set(got) == {"p1", "p2", "p3", "p4", "p5", "p6", "p7"}
    for pid, text in REPLIES.items():
        assert got[pid].ai_narrative == py_insight(text), pid
        assert got[pid].recommended_action == py_action(text), pid
    assert got["p1"].model_used == "m1" and got["p7"].model_used == "m1"

    acts = {r.player_id: r for r in narration.actions(narr, "2024-07-01T06:00:00").collect()}
    assert {k: v.action_taken for k, v in acts.items()} == {
        "p1": "ALERT", "p2": "WATCHLIST", "p3": "WATCHLIST", "p4": "LOG", "p5": "ALERT", "p6": "LOG", "p7": "LOG"
    }
    assert acts["p1"].action_reason == "Z-score 2.50 exceeds HIGH threshold (2.5). Immediate attention required."
    assert acts["p2"].action_reason == "Z-score -2.49 exceeds MEDIUM threshold (1.5). Monitor closely over next 3 matches."
    assert acts["p7"].action_reason == "Z-score n/a below thresholds. Logging for historical record."

    summary = narration.run_summary(narration.actions(narr, "r"), "r").collect()[0]
    assert (summary.decided, summary.alerts, summary.watchlist, summary.logged) == (7, 2, 2, 3)


def test_empty_flagged_set_gives_zero_rows_and_zero_counts(spark):
    feed = spark.createDataFrame([r for r in feed_rows() if r[1] == "p8"], FEED_SCHEMA)
    narr = narration.narrate(feed, replies(spark))
    assert narr.count() == 0
    assert narration.routed(narr, "ALERT", "r").count() == 0
    s = narration.run_summary(narration.actions(narr, "r"), "r").collect()[0]
    assert (s.decided, s.alerts, s.watchlist, s.logged) == (0, 0, 0, 0)
    c = anomaly.flag_counts(feed).collect()[0]
    assert tuple(c) == (0, 0, 0, 0, 0, 0)
