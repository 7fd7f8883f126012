"""Thresholds and fixed label texts shared by the jobs.

Every number a job compares against lives here so that callers can pass a
different :class:`Thresholds` without touching the job code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Phase names in match order, with the last over (0-based) of each phase.
PHASES = ("Powerplay", "Middle", "Death")
POWERPLAY_LAST_OVER = 5
MIDDLE_LAST_OVER = 14

# Dismissal kinds that are not credited to the bowler.
NOT_BOWLER_CREDITED = ("run out",)

# Routing decisions, most severe first.
ACTIONS = ("ALERT", "WATCHLIST", "LOG")

# Trajectory labels; the arrows are part of the stored text.
RISING = "Rising ↑"
DECLINING = "Declining ↓"
STABLE = "Stable →"
IMPROVING = "Improving ↑"


@dataclass(frozen=True)
class Thresholds:
    """Minimum sample sizes and scoring cut-offs used by the gold jobs."""

    recent_dates: int = 10  # most recent match dates that make "recent form"
    rolling_rows: int = 10  # innings in the rolling form window
    momentum_seasons: int = 3  # seasons in the rolling phase strike rate
    z_flag: float = 1.5  # |z| that flags an anomaly
    dot_flag: float = 10.0  # |dot-share delta| that flags an anomaly
    severity_high: float = 3.0
    severity_medium: float = 2.0
    severity_low: float = 1.5
    alert_z: float = 2.5  # routing: ALERT at or above
    watch_z: float = 1.5  # routing: WATCHLIST at or above
    min_batter_innings: int = 10
    min_bowler_balls: int = 60
    min_phase_balls: int = 30
    min_momentum_balls: int = 12
    min_matchup_balls: int = 6
    batter_sd_floor: float = 1.0  # below this the z-score uses 20% of the mean
    batter_sd_fallback: float = 0.20
    bowler_sd_floor: float = 0.1  # below this the z-score uses 15% of the mean
    bowler_sd_fallback: float = 0.15
    form_band: float = 10.0  # strike-rate points for Rising / Declining
    economy_band: float = 0.5  # economy points for Improving / Declining


DEFAULT = Thresholds()
