"""Window features on hand-built alerts, checked against a direct per-day computation in Python."""

import datetime as dt
import random

import pytest

from faultline.operators.pairing import pair_next
from faultline.operators.windows import window_features
from faultline.sources.faults import clean_faults
from faultline.sources.vehicles import service_days

E = dt.datetime(2021, 12, 31)
RAW = "dtc string, row_id bigint, message_id string, vin string, fault_date_time string, fault_status string, road_speed_mph string"
# Vehicle ids and alerts in this module are made up for the test.
VIN_A = "1M1AAAAAAAAAAAAA1"
VIN_B = "1M1BBBBBBBBBBBBB2"


def text(ts: dt.datetime, dtc: str) -> str:
    return f"{ts.month}/{ts.day}/{ts.year} {ts:%H:%M}" if dtc == "38" else ts.strftime("%Y-%m-%d %H:%M:%S")


def brute(alerts, ins, mode, w=15):
    """{(vin, dtc, day, window): (f1..f8)} straight from the definitions."""
    out = {}
    by_key = {}
    for a in alerts:
        by_key.setdefault((a["vin"], a["dtc"]), []).append(a)
    for (vin, dtc), rows in by_key.items():
        rows.sort(key=lambda r: (r["ts"], r["row_id"]))
        m = ins[vin]
        start = E - dt.timedelta(days=m) if m < 2557 else dt.datetime(2014, 12, 31)
        for i, r in enumerate(rows):
            r["next"] = rows[i + 1]["ts"] if i + 1 < len(rows) else None
        for d in range(m):
            for win in (1, 2):
                if mode == "rolling":
                    hi = E - dt.timedelta(days=d + w * (win - 1))
                    lo = E - dt.timedelta(days=d + w * win)
                else:
                    hi = E - dt.timedelta(days=d * (win - 1))
                    lo = E - dt.timedelta(days=d * win)
                inside = [r for r in rows if lo < r["ts"] < hi]
                if not inside:
                    continue
                f = []
                for s in ("Y", "I"):
                    f.append(sum(1 for r in inside if r["status"] == s))
                for s in ("Y", "I"):
                    gaps = [
                        int((r["next"] - r["ts"]).total_seconds())
                        for r in inside
                        if r["status"] == s and r["next"] is not None and r["next"] < hi and r["ts"] >= start
                    ]
                    f.append((sum(gaps), len(gaps)))
                zero = [sum(1 for r in inside if r["status"] == s and r["speed"] == 0) for s in ("Y", "I")]
                (f1, f2, (d1, p1), (d2, p2)) = f
                out[(vin, dtc, d, win)] = (f1, f2, d1, d2, d1 / p1 if p1 else 0.0, d2 / p2 if p2 else 0.0, *zero)
    return out


def make_alerts(seed: int):
    rng = random.Random(seed)
    rows, typed = [], []
    rid = 0
    for vin in (VIN_A, VIN_B):
        for dtc in ("38", "75"):
            t = E - dt.timedelta(days=70)
            for _ in range(60):
                step = rng.choice([0, 60, 3600, 86400, 86400 * 3, 86400 * 7])
                t = t + dt.timedelta(seconds=step)
                if rng.random() < 0.1:
                    t = t.replace(hour=0, minute=0, second=0)
                if dtc == "38":
                    t = t.replace(second=0)
                status = rng.choice(["Y", "Y", "I", "N"])
                speed = rng.choice(["0", "0.0", "12,5", "40"])
                rid += 1
                rows.append((dtc, rid, f"m{rid}", vin, text(t, dtc), status, speed))
                typed.append({"vin": vin, "dtc": dtc, "row_id": rid, "ts": t, "status": status,
                              "speed": float(speed.replace(",", "."))})
    return rows, typed


@pytest.mark.parametrize("mode", ["rolling", "expanding"])
def test_window_features_match_direct_computation(spark, mode):
    raw_rows, typed = make_alerts(7)
    raw = spark.createDataFrame(raw_rows, RAW)
    # Vehicle A entered service 40 days before the reference date; B has no usable date.
    vehicles = spark.createDataFrame(
        [(VIN_A, (E - dt.timedelta(days=40)).strftime("%Y-%m-%d")), (VIN_B, "unknown")], "vin string, ins_date string"
    )
    svc = service_days(vehicles)
    paired = pair_next(clean_faults(raw, {"38": "M/d/yyyy H:mm"}))
    got = {
        (r.vin, r.dtc, r.calendar_day, r.window): (r.f1, r.f2, r.f3, r.f4, r.f5, r.f6, r.f7, r.f8)
        for r in window_features(paired, svc, mode=mode).collect()
    }
    ins = {VIN_A: 40, VIN_B: 2557}
    # Limit the direct computation of B to the days its alerts can reach.
    want = brute(typed, {VIN_A: 40, VIN_B: 120}, mode) if mode == "rolling" else None
    if mode == "rolling":
        got_b = {k: v for k, v in got.items() if k[0] == VIN_A or k[2] < 120}
        assert got_b.keys() == want.keys()
        for k in want:
            assert got_b[k][:4] == want[k][:4] and got_b[k][6:] == want[k][6:], k
            assert got_b[k][4] == pytest.approx(want[k][4]) and got_b[k][5] == pytest.approx(want[k][5]), k
    else:
        want = brute([a for a in typed if a["vin"] == VIN_A], ins, mode)
        got_a = {k: v for k, v in got.items() if k[0] == VIN_A}
        assert got_a.keys() == want.keys()
        for k in want:
            assert got_a[k][:4] == want[k][:4] and got_a[k][6:] == want[k][6:], k
            assert got_a[k][4] == pytest.approx(want[k][4]) and got_a[k][5] == pytest.approx(want[k][5]), k


def test_edge_rows(spark):
    """Midnight boundary, equal timestamps, a lone alert, a last 'Y' alert and a straddling pair."""
    vin = VIN_A
    rows = [
        # exactly at the midnight that ends window 1 of day 1 and starts it for day 0: counts in neither
        ("75", 1, "m1", vin, "2021-12-30 00:00:00", "Y", "0"),
        # two alerts at one time, ordered by row id: the first pairs with the second (gap 0)
        ("75", 3, "m3", vin, "2021-12-20 10:00:00", "I", "5"),
        ("75", 2, "m2", vin, "2021-12-20 10:00:00", "Y", "5"),
        # a lone alert of another code; its window holds one alert, no pair
        ("38", 4, "m4", vin, "12/10/2021 08:30", "Y", "0"),
    ]
    raw = spark.createDataFrame(rows, RAW)
    svc = service_days(spark.createDataFrame([(vin, "2021-01-01")], "vin string, ins_date string"))
    paired = pair_next(clean_faults(raw, {"38": "M/d/yyyy H:mm"}))
    pairs = {r.row_id: (r.next_ts, r.gap_s) for r in paired.collect()}
    assert pairs[2][1] == 0 and pairs[3][0] == dt.datetime(2021, 12, 30)
    assert pairs[1] == (None, None)
    got = {(r.dtc, r.calendar_day, r.window): r for r in window_features(paired, svc).collect()}
    # Day 1 (anchor 2021-12-30 00:00): window 1 is (12-15, 12-30) open; the midnight alert is not in it.
    d1 = got[("75", 1, 1)]
    assert (d1.f1, d1.f2) == (1, 1)
    # The 'Y' alert pairs with the 'I' alert at the same instant (0 s); the 'I' alert's successor is
    # the midnight alert, outside the open window, so it adds no duration.
    assert (d1.f3, d1.f5, d1.f4, d1.f6) == (0, 0.0, 0, 0.0)
    # Day 0: window 1 is (12-16, 12-31) and holds all three; the I alert now pairs (9 days 14 h).
    d0 = got[("75", 0, 1)]
    assert (d0.f1, d0.f2, d0.f4, d0.f6) == (2, 1, 9 * 86400 + 14 * 3600, 9 * 86400.0 + 14 * 3600)
    # Lone alert: counted with speed 0, duration 0, mean 0.0.
    lone = got[("38", 10, 1)]
    assert (lone.f1, lone.f3, lone.f5, lone.f7) == (1, 0, 0.0, 1)
    # 2021-12-10 08:30 lies in window 1 of days 6..20 only.
    assert {d for (c, d, w) in got if c == "38" and w == 1} == set(range(6, 21))
