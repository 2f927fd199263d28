"""Look-back alert features per vehicle, code, calendar day and window.

For calendar day d the anchor is a = E - d days (midnight). Two window modes:

* rolling (default): window 1 = (a - W, a), window 2 = (a - 2W, a - W), W = 15 days;
* expanding: window 1 = (E - d, E), window 2 = (E - 2d, E - d).

Ends are open. Features, with status 'Y' for the odd and 'I' for the even numbers:
f1/f2 alerts in the window, f3/f4 seconds to the next alert over alerts whose next alert is also in
the window and whose time is not before the in-service date, f5/f6 = f3/f4 per such pair (0.0 if
none), f7/f8 alerts with road speed 0.

An alert lies in the window of a contiguous range of days, and so does a pair, so every feature is
an interval contribution (see `intervals.interval_sums`). With u = (E - ts) in days:

* rolling: alert days [floor(u) - W + 1, ceil(u) - 1], pair days up to ceil(u_next) - 1; window 2
  is shifted by W days;
* expanding: window 1 alert days [floor(u) + 1, m - 1] (ts < E), window 2 [floor(u/2) + 1,
  ceil(u) - 1], pairs bounded by u_next the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.constants import ACTIVE, INTERMITTENT, STUDY_START_TEXT, WINDOW_DAYS
from faultline.functions.times import reference_epoch
from faultline.operators.intervals import interval_sums

FEATURE_TYPES = {
    "f1": "int",
    "f2": "int",
    "f3": "bigint",
    "f4": "bigint",
    "f5": "double",
    "f6": "double",
    "f7": "int",
    "f8": "int",
}

_DAY = 86400


def _floor_days(seconds: Column, per: int = _DAY) -> Column:
    return F.floor(seconds / F.lit(float(per)))


def _ceil_days(seconds: Column, per: int = _DAY) -> Column:
    return F.ceil(seconds / F.lit(float(per)))


def _clamp(lo: Column, hi: Column, last_day: Column) -> tuple[Column, Column]:
    """Intersect [lo, hi] with [0, last_day]; a NULL bound (empty span) stays NULL."""
    return (
        F.when(lo.isNotNull(), F.greatest(lo, F.lit(0))),
        F.when(hi.isNotNull(), F.least(hi, last_day)),
    )


def window_spans(mode: str, window_days: int = WINDOW_DAYS):
    """(window, alert lo, alert hi, pair hi) expressions over columns _u, _un (seconds before E) and m."""
    u, un, last = F.col("_u"), F.col("_un"), F.col("m") - 1
    if mode == "rolling":
        out = []
        for w in (1, 2):
            shift = (w - 1) * window_days
            lo = _floor_days(u) - (window_days - 1) - shift
            out.append((w, lo, _ceil_days(u) - 1 - shift, _ceil_days(un) - 1 - shift))
        return out
    if mode == "expanding":
        w1_lo = F.when(u > 0, _floor_days(u) + 1)
        w1_pair_hi = F.when(un > 0, last)
        w2_lo = _floor_days(u, 2 * _DAY) + 1
        return [
            (1, w1_lo, F.when(u > 0, last), w1_pair_hi),
            (2, w2_lo, _ceil_days(u) - 1, _ceil_days(un) - 1),
        ]
    raise ValueError(f"unknown window mode {mode!r}")


def window_features(
    paired: DataFrame, service: DataFrame, mode: str = "rolling", window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Long feature table (vin, dtc, calendar_day, window, f1..f8), only cells holding an alert.

    `paired` holds paired alerts (vin, dtc, ts, status, road_speed, next_ts, gap_s); `service`
    holds (vin, ins_date, m) of the population vehicles. Alerts match vehicles on exact vin text.
    """
    e = reference_epoch()
    start = F.coalesce(F.col("ins_date"), F.to_date(F.lit(STUDY_START_TEXT))).cast("timestamp")
    base = paired.join(service.select("vin", "ins_date", "m"), "vin").select(
        "vin",
        "dtc",
        "m",
        (e - F.unix_timestamp("ts")).alias("_u"),
        (e - F.unix_timestamp("next_ts")).alias("_un"),
        (F.col("status") == ACTIVE).alias("_y"),
        (F.col("status") == INTERMITTENT).alias("_i"),
        (F.col("road_speed") == 0).alias("_zero"),
        (F.col("next_ts").isNotNull() & (F.col("ts") >= start)).alias("_pair_ok"),
        "gap_s",
    )

    def flag(c: Column) -> Column:
        return F.when(c, F.lit(1)).otherwise(F.lit(0))

    y, i, zero, ok = F.col("_y"), F.col("_i"), F.coalesce(F.col("_zero"), F.lit(False)), F.col("_pair_ok")
    alert_values = {"n": F.lit(1), "c1": flag(y), "c2": flag(i), "z1": flag(y & zero), "z2": flag(i & zero)}
    pair_values = {
        "d1": F.when(y & ok, F.col("gap_s")).otherwise(0),
        "d2": F.when(i & ok, F.col("gap_s")).otherwise(0),
        "p1": flag(y & ok),
        "p2": flag(i & ok),
    }
    names = ["n", "c1", "c2", "z1", "z2", "d1", "d2", "p1", "p2"]

    bounds = []
    for w, lo, hi, pair_hi in window_spans(mode, window_days):
        alo, ahi = _clamp(lo, hi, F.col("m") - 1)
        _, phi = _clamp(lo, pair_hi, F.col("m") - 1)
        bounds.append(
            F.struct(
                F.lit(w).alias("window"),
                alo.cast("int").alias("_lo"),
                ahi.cast("int").alias("_hi"),
                phi.cast("int").alias("_phi"),
            )
        )
    per_window = base.where(F.col("m") > 0).select("*", F.explode(F.array(*bounds)).alias("_w")).select("*", "_w.*")
    spans = [(F.col("_lo"), F.col("_hi"), alert_values), (F.col("_lo"), F.col("_phi"), pair_values)]
    both = interval_sums(per_window, ["vin", "dtc", "window"], spans, names, presence="n")

    def mean(d: str, p: str) -> Column:
        return F.when(F.col(p) > 0, F.col(d) / F.col(p)).otherwise(F.lit(0.0))

    return both.select(
        "vin",
        "dtc",
        F.col("day").cast("int").alias("calendar_day"),
        F.col("window").cast("int").alias("window"),
        F.col("c1").cast("int").alias("f1"),
        F.col("c2").cast("int").alias("f2"),
        F.col("d1").cast("bigint").alias("f3"),
        F.col("d2").cast("bigint").alias("f4"),
        mean("d1", "p1").cast("double").alias("f5"),
        mean("d2", "p2").cast("double").alias("f6"),
        F.col("z1").cast("int").alias("f7"),
        F.col("z2").cast("int").alias("f8"),
    )


def lookback_summary(paired: DataFrame, lo: str, hi: str) -> DataFrame:
    """Per (vin, dtc) with an alert in the open window (lo, hi): counts, durations, means, zero speeds.

    A duration counts when the next alert (paired over all alerts) has ts < hi.
    """
    lo_ts, hi_ts = F.to_timestamp(F.lit(lo)), F.to_timestamp(F.lit(hi))
    inside = paired.where((F.col("ts") > lo_ts) & (F.col("ts") < hi_ts))
    pair_in = F.col("next_ts").isNotNull() & (F.col("next_ts") < hi_ts)
    zero = F.coalesce(F.col("road_speed") == 0, F.lit(False))
    aggs = []
    for prefix, status in (("active", ACTIVE), ("intermittent", INTERMITTENT)):
        s = F.col("status") == status
        aggs += [
            F.count_if(s).alias(f"{prefix}_count"),
            F.coalesce(F.sum(F.when(s & pair_in, F.col("gap_s"))), F.lit(0)).alias(f"{prefix}_dur_s"),
            F.count_if(s & pair_in).alias(f"_{prefix}_pairs"),
            F.count_if(s & zero).alias(f"{prefix}_zero_speed"),
        ]
    g = inside.groupBy("vin", "dtc").agg(*aggs)
    means = {
        p: F.when(F.col(f"_{p}_pairs") > 0, F.col(f"{p}_dur_s") / F.col(f"_{p}_pairs")).otherwise(F.lit(0.0))
        for p in ("active", "intermittent")
    }
    return g.select(
        "vin",
        "dtc",
        F.col("active_count").cast("bigint"),
        F.col("intermittent_count").cast("bigint"),
        F.col("active_dur_s").cast("bigint"),
        F.col("intermittent_dur_s").cast("bigint"),
        means["active"].cast("double").alias("active_mean_s"),
        means["intermittent"].cast("double").alias("intermittent_mean_s"),
        F.col("active_zero_speed").cast("bigint"),
        F.col("intermittent_zero_speed").cast("bigint"),
    )
