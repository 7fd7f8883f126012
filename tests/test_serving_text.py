"""Display labels and text boxes on made-up players."""

from crease.plans import serving

NARR = (
    "player string, player_id string, entity_type string, anomaly_type string, severity string, career_metric double, "
    "recent_metric double, sr_delta double, sr_zscore double, recent_matches bigint, career_matches bigint, "
    "ai_narrative string, recommended_action string, model_used string"
)


def test_verdict_headline(spark):
    rows = [
        ("A One", "a1", "batter", "SR_SPIKE", "LOW", 120.0, 150.0, 30.0, 1.6, 10, 40, "i", "Keep him.", "m"),
        ("B Two", "b2", "bowler", "DOT_DROP", "NORMAL", 8.0, 8.1, 0.1, -0.3, 10, 40, "i", "Watch.", "m"),
        ("C Three", "c3", "batter", "DOT_SPIKE", "NORMAL", 0.0, 10.0, 10.0, None, 10, 40, None, None, None),
    ]
    got = {r.player_id: r for r in serving.verdict_headline(spark.createDataFrame(rows, NARR)).collect()}
    assert (got["a1"].pct_change, got["a1"].headline, got["a1"].metric_label, got["a1"].type_label, got["a1"].verdict_class) == (
        25, "+25%", "STRIKE RATE", "Sr Spike", "verdict-green")
    assert (got["b2"].pct_change, got["b2"].headline, got["b2"].metric_label, got["b2"].verdict_class) == (1, "0.3σ", "ECONOMY", "verdict-amber")
    assert (got["c3"].pct_change, got["c3"].headline, got["c3"].verdict_class) == (0, "0.0σ", "verdict-blue")


def test_form_summary_and_brief(spark):
    career = spark.createDataFrame(
        [("A One", "a1", 40, 1200, 131.25, "Rising ↑"), ("a one", "a9", 12, 300, None, "Stable →"), ("D Four", "d4", 20, 500, 110.0, "Stable →")],
        "batter string, batter_id string, matches bigint, runs bigint, strike_rate double, form_trajectory string",
    )
    narr = spark.createDataFrame(
        [("A One", "a1", "batter", "SR_SPIKE", "LOW", 120.0, 150.0, 30.0, 1.6, 10, 40, "i", "Keep him.", "m")], NARR
    )
    got = {r.batter_id: (r.text, r.verdict_class) for r in serving.form_summary_text(career, narr).collect()}
    assert got["a1"] == ("Keep him.", "verdict-green")
    assert got["a9"] == ("Keep him.", "verdict-green")  # case-variant namesake shares the lookup
    assert got["d4"] == (
        "D Four has played 20 T20 internationals, scoring 500 runs at a career strike rate of 110.0. Current form is stable →.",
        "verdict-blue",
    )
    h2h = spark.createDataFrame(
        [("A One", "X Bowl", 30, 45, 1, 3, 150.0, 45.0, 20.0, 30.0, 3.3, "BATTER ADVANTAGE")],
        "batter string, bowler string, balls bigint, runs bigint, dismissals bigint, matches_faced bigint, strike_rate double, "
        "batting_avg double, dot_pct double, boundary_pct double, dismissal_pct double, advantage string",
    )
    brief = serving.matchup_brief(h2h).collect()[0].brief
    assert brief == (
        "A One dominates this matchup with a strike rate of 150.0 and only 3.3% dismissal rate. "
        "Consider using X Bowl only in non-critical overs, or set a defensive field to limit boundaries."
    )
