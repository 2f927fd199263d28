"""Ledger state machine on hand-built rows: states NF/UP/FN crossed with new, known and missing results."""

from faultline.plans.ledger import merge_ledger, pending_cells, rebuild_ledger

# Vehicle ids below are made up for the test; "BAD..." breaks the 17-character id rule.
FN, NF, UP, ONLY, NEW = "1M1FN000000000001", "1M1NF000000000002", "1M1UP000000000003", "1M1LD000000000004", "1M1NW000000000005"
BAD = "BADO0000000000006"


def test_merge(spark):
    ledger = spark.createDataFrame(
        [(FN, 10, "FN"), (NF, 0, "NF"), (UP, 3, "UP"), (ONLY, 7, "UP")], "vin string, total_rows int, calculation string"
    )
    written = spark.createDataFrame(
        [(v, d) for v in (FN, NF, UP, NEW, BAD) for d in range(5)], "vin string, calendar_day int"
    )
    got = {r.vin: (r.total_rows, r.calculation) for r in merge_ledger(ledger, written).collect()}
    assert got == {FN: (10, "FN"), NF: (4, "UP"), UP: (4, "UP"), ONLY: (7, "UP"), NEW: (4, "UP")}


def test_rebuild_drops_zero(spark):
    ledger = spark.createDataFrame([(FN, 10, "FN"), (ONLY, 7, "UP")], "vin string, total_rows int, calculation string")
    written = spark.createDataFrame([(FN, 0), (FN, 3)], "vin string, calendar_day int")
    got = {r.vin: (r.total_rows, r.calculation) for r in rebuild_ledger(ledger, written).collect()}
    assert got == {FN: (3, "FN")}


def test_pending_cells(spark):
    ledger = spark.createDataFrame(
        [(FN, 2, "FN"), (NF, 2, "NF"), (UP, 1, "UP"), (ONLY, None, "UP")], "vin string, total_rows int, calculation string"
    )
    grid = spark.createDataFrame([(v, d) for v in (FN, NF, UP, ONLY, NEW) for d in range(3)], "vin string, calendar_day int")
    got = sorted((r.vin, r.calendar_day) for r in pending_cells(grid, ledger).collect())
    want = sorted([(NF, d) for d in range(3)] + [(UP, 2)] + [(ONLY, d) for d in range(3)] + [(NEW, d) for d in range(3)])
    assert got == want
