"""The watchlist ranks the whole fleet, keeps to its error bound and knows nothing of the future."""

import datetime
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from faultline.plans import watchlist
from tests.compare import duck
from tests.conftest import data_root

TABLES = ["fault_events", "vehicle_population", "warranty_claims", "dtc_codes"]
PARSED_CLAIMS = """
    SELECT vin, CAST(coalesce(try_strptime(claim_reg_date, '%m/%d/%Y'), try_strptime(claim_reg_date, '%Y-%m-%d')) AS DATE) AS day
    FROM warranty_claims WHERE TRY_CAST(replace(tot_claim_payment_usd, ',', '.') AS DOUBLE) > 1000
"""


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def test_list_and_no_look_ahead(spark, root, tmp_path):
    listed = watchlist.fleet_replacement_watchlist(spark, root).toPandas()
    con = duck(root)
    fleet = {v for (v,) in con.sql("SELECT DISTINCT vin FROM vehicle_population").fetchall()}
    assert set(listed["vin"]) == fleet and len(listed) == len(fleet)
    ordered = listed.sort_values(["prob", "vin"], ascending=[False, True])
    assert list(ordered["rank"]) == list(range(1, len(fleet) + 1))
    hit = {v for (v,) in con.sql(f"SELECT vin FROM ({PARSED_CLAIMS}) WHERE day BETWEEN '2021-12-31' AND '2022-01-29'").fetchall()}
    assert set(listed.loc[listed["replaced_30"] == 1, "vin"]) == hit & fleet
    assert listed["prob"].between(0, 1).all() and listed["prob"].nunique() > 1
    assert ((listed["prob"] - listed["replaced_30"]) ** 2).mean() <= listed["replaced_30"].mean() + 0.02

    # The same tables, but every vehicle has an alert and a dear claim on the day of the forecast (made up for the test).
    for name in TABLES:
        table = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "fault_events":
            late = table.where("dtc = '77' AND fault_status = 'Y' AND length(vin) = 17").dropDuplicates(["vin"])
            table = table.union(late.withColumn("fault_date_time", F.lit("2021-12-31 00:00:00")))
        if name == "warranty_claims":
            late = spark.createDataFrame([(v, f"NEW{i}") for i, v in enumerate(sorted(fleet))], "vin string, claim_job_id string")
            late = late.withColumns({"claim_type": F.lit("cca"), "claim_reg_date": F.lit("12/31/2021"), "tot_claim_payment_usd": F.lit("2000.0")})
            table = table.unionByName(late, allowMissingColumns=True)
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    changed = watchlist.fleet_replacement_watchlist(spark, str(tmp_path)).toPandas()
    assert (changed["replaced_30"] == 1).all()
    pd.testing.assert_frame_equal(*(t.sort_values("vin")[["vin", "rank", "prob"]].reset_index(drop=True) for t in (listed, changed)))


def test_histories_count_what_was_known(spark, root):
    day = datetime.date(2021, 6, 1)
    got = watchlist.vehicle_histories(spark, root, [day], lessons=3).toPandas()
    parts = duck(root).sql(f"SELECT DISTINCT vin, day FROM ({PARSED_CLAIMS}) WHERE day IS NOT NULL").fetchall()
    assert set(got["back"]) == {0, 1, 2, 3} and not got.duplicated(["vin", "back"]).any()
    for row in got.itertuples():
        start = day - datetime.timedelta(days=30 * row.back)
        ages = [(d - start).days for v, d in parts if v == row.vin]
        assert row.replaced == any(0 <= a < 30 for a in ages)
        assert row.replaced_90 == sum(-90 <= a < 0 for a in ages)


def test_backtest(spark, root):
    rows = watchlist.watchlist_backtest(spark, root).orderBy("as_of").collect()
    assert [r.as_of for r in rows] == [datetime.date(2021, m, 1) for m in range(1, 13)]
    for r in rows:
        assert r.watched == -(-r.vehicles // 10) and r.caught <= min(r.watched, r.replaced)
        assert r.brier <= r.replaced / r.vehicles + 0.02
