"""Column expressions for every rate, score and label.

This module is the only place a formula lives: the batting, bowling, anomaly
and serving jobs all call these functions, so a definition never drifts
between tables.  Every function returns a :class:`pyspark.sql.Column` built
from Spark built-ins, so it stays inside whole-stage code generation.

Ratios are rounded half up at each step and are null when the denominator is
zero or null (ANSI division would otherwise raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease import config

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: ColumnOrName, den: ColumnOrName, scale: float | None = None, digits: int = 2) -> Column:
    """round(num / den [* scale], digits); null when den is 0 or null."""
    n, d = col(num), col(den)
    value = n / d
    if scale is not None:
        value = value * F.lit(scale)
    return F.when(d != 0, F.round(value, digits))


def strike_rate(runs: ColumnOrName, balls: ColumnOrName) -> Column:
    """Runs per hundred balls, two decimals."""
    return ratio(runs, balls, 100.0)


def pct(n: ColumnOrName, balls: ColumnOrName) -> Column:
    """Share of balls in percent, two decimals (dot %, boundary %)."""
    return ratio(n, balls, 100.0)


def economy(runs: ColumnOrName, balls: ColumnOrName) -> Column:
    """Runs conceded per six legal balls, two decimals."""
    return ratio(runs, balls, 6.0)


def overs_decimal(balls: ColumnOrName) -> Column:
    """Balls / 6 as a decimal with one digit (not overs.balls notation)."""
    return F.round(col(balls) / F.lit(6.0), 1)


def overs_notation(balls: ColumnOrName) -> Column:
    """Cricket notation 'overs.balls', for example 19.4 for 118 legal balls."""
    b = col(balls)
    return F.concat(F.floor(b / 6).cast("string"), F.lit("."), (b % 6).cast("string"))


def batting_average(runs: ColumnOrName, dismissals: ColumnOrName, digits: int = 2) -> Column:
    """Runs per dismissal; the runs themselves when never dismissed."""
    r, d = col(runs), col(dismissals)
    return F.when(d > 0, F.round(r / d, digits)).otherwise(r.cast("double"))


def per_wicket(value: ColumnOrName, wickets: ColumnOrName) -> Column:
    """Bowling average or strike rate: value per wicket, null without wickets."""
    return F.when(col(wickets) > 0, F.round(col(value) / col(wickets), 2))


def phase(over_number: ColumnOrName) -> Column:
    """Powerplay for overs 0-5, Middle for 6-14, Death after."""
    o = col(over_number)
    return (
        F.when(o <= config.POWERPLAY_LAST_OVER, F.lit(config.PHASES[0]))
        .when(o <= config.MIDDLE_LAST_OVER, F.lit(config.PHASES[1]))
        .otherwise(F.lit(config.PHASES[2]))
    )


def phase_order(phase_col: ColumnOrName) -> Column:
    """Sort key that puts phases in match order."""
    p = col(phase_col)
    return F.when(p == config.PHASES[0], 1).when(p == config.PHASES[1], 2).when(p == config.PHASES[2], 3).otherwise(4)


def consistency_score(stddev: ColumnOrName, mean: ColumnOrName) -> Column:
    """1 - coefficient of variation, floored at 0, three decimals."""
    s, m = col(stddev), col(mean)
    return F.when(s.isNotNull() & (m > 0), F.round(F.greatest(F.lit(0.0), F.lit(1.0) - s / m), 3))


def consistency_label(score: ColumnOrName) -> Column:
    s = col(score)
    return (
        F.when(s >= 0.85, F.lit("Very Consistent"))
        .when(s >= 0.70, F.lit("Consistent"))
        .when(s >= 0.55, F.lit("Moderate"))
        .when(s.isNotNull(), F.lit("Boom or Bust"))
    )


def batting_trajectory(delta: ColumnOrName, band: float = config.DEFAULT.form_band) -> Column:
    d = col(delta)
    return F.when(d > band, F.lit(config.RISING)).when(d < -band, F.lit(config.DECLINING)).otherwise(F.lit(config.STABLE))


def bowling_trajectory(delta: ColumnOrName, band: float = config.DEFAULT.economy_band) -> Column:
    d = col(delta)
    return F.when(d < -band, F.lit(config.IMPROVING)).when(d > band, F.lit(config.DECLINING)).otherwise(F.lit(config.STABLE))


def batter_impact(sr: ColumnOrName, avg: ColumnOrName, boundary_pct: ColumnOrName, dot_pct: ColumnOrName) -> Column:
    """Weighted batting score capped at 99; 0 without a strike rate."""
    s, a, b, d = col(sr), col(avg), col(boundary_pct), col(dot_pct)
    raw = s / 150 * 35 + a / 35 * 30 + b / 40 * 20 + (F.lit(1.0) - d / 40) * 15
    return F.when(s.isNull() | a.isNull(), F.lit(0.0)).otherwise(F.round(F.least(F.lit(99.0), raw), 1))


def bowler_impact(econ: ColumnOrName, wickets: ColumnOrName, overs: ColumnOrName, dot_pct: ColumnOrName, boundary_pct: ColumnOrName) -> Column:
    """Weighted bowling score within [0, 99]; 0 without economy or overs."""
    e, w, o, d, b = col(econ), col(wickets), col(overs), col(dot_pct), col(boundary_pct)
    raw = (F.lit(1.0) - e / 9) * 35 + w / o * 30 + d / 50 * 20 + (F.lit(1.0) - b / 20) * 15
    return F.when(e.isNull() | (o == 0) | o.isNull(), F.lit(0.0)).otherwise(
        F.round(F.least(F.lit(99.0), F.greatest(F.lit(0.0), raw)), 1)
    )


def deviations(delta: ColumnOrName, stddev: ColumnOrName, mean: ColumnOrName, sd_floor: float, fallback_share: float) -> Column:
    """Deviation in standard deviations, with a share of the mean as the
    spread when the player's own spread is too small to trust."""
    dl, s, m = col(delta), col(stddev), col(mean)
    return F.when(s > sd_floor, dl / s).when(m > 0, dl / (F.lit(fallback_share) * m)).otherwise(F.lit(0.0))


def zscore(delta: ColumnOrName, stddev: ColumnOrName, mean: ColumnOrName, sd_floor: float, fallback_share: float) -> Column:
    """:func:`deviations` to two decimals."""
    return F.round(deviations(delta, stddev, mean, sd_floor, fallback_share), 2)


def anomaly_flag(z: ColumnOrName, dot_delta: ColumnOrName, t: config.Thresholds = config.DEFAULT) -> Column:
    return (F.abs(col(z)) >= t.z_flag) | (F.abs(col(dot_delta)) >= t.dot_flag)


def severity(z: ColumnOrName, t: config.Thresholds = config.DEFAULT) -> Column:
    a = F.abs(col(z))
    return (
        F.when(a >= t.severity_high, F.lit("HIGH"))
        .when(a >= t.severity_medium, F.lit("MEDIUM"))
        .when(a >= t.severity_low, F.lit("LOW"))
        .otherwise(F.lit("NORMAL"))
    )


def batting_role(position: ColumnOrName) -> Column:
    """Role implied by the usual batting position."""
    p = col(position)
    return (
        F.when(p <= 2, F.lit("Opener"))
        .when(p == 3, F.lit("Top Order"))
        .when(p <= 5, F.lit("Middle Order"))
        .when(p <= 7, F.lit("Finisher"))
        .when(p.isNotNull(), F.lit("Lower Order"))
        .otherwise(F.lit("Unknown"))
    )


def verdict_class(z: ColumnOrName) -> Column:
    """Colour class of a verdict box from the signed z-score."""
    v = col(z)
    return (
        F.when(v > 0.5, F.lit("verdict-green"))
        .when(v < -0.5, F.lit("verdict-red"))
        .when(v.isNotNull(), F.lit("verdict-amber"))
        .otherwise(F.lit("verdict-blue"))
    )


def fixed(value: ColumnOrName, digits: int, null_text: str | None = None) -> Column:
    """Number printed with a fixed count of decimals (half up), optional text for null."""
    v = col(value)
    # format_string prints null as text, so nulls are handled before formatting.
    text = F.when(v.isNotNull(), F.format_string(f"%.{digits}f", F.round(v, digits)))
    return text if null_text is None else F.coalesce(text, F.lit(null_text))


def direction(change: ColumnOrName, lower_is_better: bool = False) -> Column:
    """``up``, ``down`` or ``flat``: whether a change is for the better, for economy rates with ``lower_is_better``."""
    gain = -col(change) if lower_is_better else col(change)
    return F.when(gain > 0, F.lit("up")).when(gain < 0, F.lit("down")).when(gain.isNotNull(), F.lit("flat"))
