"""Streaming jobs end equal to their batch twins, also when stopped and restarted mid-way."""

import os

import pyarrow.parquet as pq

from faultline.operators.pairing import pair_next
from faultline.operators.windows import window_features
from faultline.sources.faults import alerts
from faultline.sources.vehicles import raw_vehicles, service_days
from faultline.streaming.faults import daily_counts_of, streaming_daily_counts
from faultline.streaming.windows import streaming_window_features
from tests.compare import diff
from tests.conftest import data_root

PARTS = 3


def _stage(tmp_path, upto: int):
    """A table folder whose fault table holds the first `upto` of PARTS files, in file order."""
    src = os.path.join(data_root(), "sf0.001")
    root = tmp_path / "tables"
    (root / "fault_events").mkdir(parents=True, exist_ok=True)
    for name in ("vehicle_population", "dtc_codes"):
        if not (root / f"{name}.parquet").exists():
            pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), root / f"{name}.parquet")
    faults = pq.read_table(os.path.join(src, "fault_events.parquet"))
    size = -(-faults.num_rows // PARTS)
    for i in range(upto):
        target = root / "fault_events" / f"part-{i:03d}.parquet"
        if not target.exists():
            pq.write_table(faults.slice(i * size, size), target)
    return str(root)


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def test_daily_counts_resume_equals_batch(spark, tmp_path):
    work = str(tmp_path / "work")
    root = _stage(tmp_path, 2)
    streaming_daily_counts(spark, root, work, files_per_batch=1).count()
    root = _stage(tmp_path, PARTS)
    got = streaming_daily_counts(spark, root, work, files_per_batch=1)
    want = daily_counts_of(alerts(spark, root))
    cols = ["vin", "dtc", "day", "status", "alerts", "zero_speed"]
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w) and not diff(g, w)


def test_window_features_resume_equals_batch(spark, tmp_path):
    work = str(tmp_path / "work")
    root = _stage(tmp_path, 1)
    streaming_window_features(spark, root, work, files_per_batch=1).count()
    root = _stage(tmp_path, PARTS)
    got = streaming_window_features(spark, root, work, files_per_batch=1)
    want = window_features(pair_next(alerts(spark, root)), service_days(raw_vehicles(spark, root)))
    cols = want.columns
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w) and not diff(g, w)
