"""Bronze and silver quality checks against counts computed with pandas."""

import pandas as pd

from crease.plans import jobs

RUN_TS = "2024-07-01T06:00:00"


def test_bronze_checks_match_pandas(spark, data_root):
    base = f"{data_root}/odd"
    d = pd.read_parquet(f"{base}/deliveries.parquet")
    expected = {
        "total_rows": len(d),
        "distinct_matches": d["match_id"].nunique(),
        "null_batters": int(d["batter"].isna().sum()),
        "null_bowlers": int(d["bowler"].isna().sum()),
        "null_match_id": int(d["match_id"].isna().sum()),
        "null_innings_number": int(d["innings_number"].isna().sum()),
        "bad_runs_over_36": int((d["runs_total"] > 36).sum()),
        "bad_overs_over_19": int(((d["over_number"] > 19) & (~d["is_super_over"].astype("boolean").fillna(True))).sum()),
    }
    got = {r.check_name: (r.value, r.status, r.run_ts, r.table_name) for r in jobs.bronze_quality_checks(spark, base, RUN_TS).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    for name, (value, status, run_ts, table) in got.items():
        assert run_ts == RUN_TS and table == "bronze"
        if name in ("total_rows", "distinct_matches"):
            assert status == ("PASS" if value > 0 else "FAIL")
        else:
            assert status == ("PASS" if value == 0 else "WARN")


def test_silver_checks_match_pandas(spark, data_root):
    base = f"{data_root}/odd"
    d = pd.read_parquet(f"{base}/deliveries.parquet")
    s = d[(d["gender"] == "male") & (d["match_type"] == "T20") & (~d["is_super_over"].astype("boolean").fillna(True))].drop_duplicates()
    got = {r.check_name: r.value for r in jobs.silver_quality_checks(spark, base, RUN_TS).collect()}
    assert got["total_rows"] == len(s)
    assert got["distinct_matches"] == s["match_id"].nunique()
    assert got["distinct_players"] == s["batter"].nunique()
    assert got["null_batter"] == int(s["batter"].isna().sum())
    assert got["silver_lte_bronze_male"] == (0 if len(s) <= int((d["gender"] == "male").sum()) else 1)
    assert got["female_rows_leaked"] == 0 and got["super_over_rows_leaked"] == 0
    assert got["all_phases_present"] == 0
