"""CSV import on small files that the tests write. Their rows, malformed lines included, are made up."""

from faultline.sources.csv_files import CsvFeed, import_csv, import_delivery
from faultline.sources.tables import read_table


def test_values_come_back_and_malformed_lines_are_counted(spark, tmp_path):
    lines = ["vin,note,paid", 'A1," caf\xe9, ""new"" \\ \nsecond line ",10', "A2,,", "A3,short", "A4,one,too,many", 'A2,"",']
    (tmp_path / "feed.csv").write_bytes("\n".join(lines).encode("latin-1"))
    malformed = import_csv(spark, str(tmp_path / "feed.csv"), ["vin", "note", "paid"], str(tmp_path / "claims.parquet"), encoding="ISO-8859-1")
    assert malformed == 2
    rows = read_table(spark, str(tmp_path), "claims").collect()
    assert sorted(map(tuple, rows), key=str) == [("A1", ' caf\xe9, "new" \\ \nsecond line ', "10"), ("A2", None, None), ("A2", None, None)]


def test_columns_go_by_position_without_a_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("V1,5\nV2,6\n")
    (tmp_path / "b.csv").write_text("V3,7\n")
    paths = [str(tmp_path / name) for name in ("a.csv", "b.csv")]
    assert import_csv(spark, paths, ["vin", "total_rows"], str(tmp_path / "ledger.parquet"), header=False) == 0
    assert {tuple(row) for row in read_table(spark, str(tmp_path), "ledger").collect()} == {("V1", "5"), ("V2", "6"), ("V3", "7")}


def test_a_delivery_is_stored_and_profiled(spark, tmp_path):
    values = ["x", ' lead, "q" ', "back\\slash\\", 'end\\"', "two\nlines\r\nand\rmore\n", "#no comment", "''", "caf\xe9", "", None, "x", '"', "\t", " "]
    rows = spark.createDataFrame([(str(i), value, None) for i, value in enumerate(values)], "id string, note string, none string")
    rows.repartition(3).write.csv(str(tmp_path / "notes"), header=True, encoding="ISO-8859-1", quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue="")
    (tmp_path / "notes" / "late.csv").write_bytes(b"id,note,none\n1,short\n1,2,3,4\n")
    (tmp_path / "empty.csv").write_text("a\n")
    report = import_delivery(spark, {"notes": CsvFeed([str(tmp_path / "notes")], ["id", "note", "none"]), "empty": CsvFeed([str(tmp_path / "empty.csv")], ["a"])}, str(tmp_path / "root"))
    stored = {row.id: row.note for row in read_table(spark, str(tmp_path / "root"), "notes").collect()}
    assert stored == {str(i): value or None for i, value in enumerate(values)}
    filled = [value for value in values if value]
    assert {tuple(row) for row in report.collect()} == {
        ("notes", "id", 14, 14, 18, "0", "9", 2),
        ("notes", "note", 14, 12, sum(map(len, filled)), min(filled), max(filled), 2),
        ("notes", "none", 14, 0, 0, None, None, 2),
        ("empty", "a", 0, 0, 0, None, None, 0),
    }
