"""Import of raw CSV files into the stored tables that all jobs read."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MALFORMED = "_malformed"


def read_csv(spark: SparkSession, paths: str | list[str], columns: list[str], header: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """The lines of CSV files as text columns named `columns`, which go by position.

    A line with too few or too many fields has its text in one more column, `_malformed`, that is NULL
    elsewhere. Quoted values may hold commas, doubled quotes and line breaks, and keep their spaces. Empty
    values are NULL. With `header`, the first line of each file is skipped. A file is read by one task,
    since a line break may belong to a value; large feeds should come in several files.
    """
    schema = ", ".join(f"`{name}` string" for name in [*columns, MALFORMED])
    rows = spark.read.csv(
        paths,
        schema=schema,
        header=header,
        enforceSchema=True,
        encoding=encoding,
        multiLine=True,
        lineSep="\n",
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=MALFORMED,
    )
    return rows.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in columns], MALFORMED)


def import_csv(
    spark: SparkSession, paths: str | list[str], columns: list[str], table: str, header: bool = True, encoding: str = "UTF-8"
) -> int:
    """Stores CSV files as a new Parquet table at the path `table`, and returns how many malformed lines were left out.

    Stored as `<root>/<name>.parquet`, the table is found by every job that is given `root`.
    """
    seen = Observation("csv import")
    rows = read_csv(spark, paths, columns, header, encoding).observe(seen, F.count(MALFORMED).alias("malformed"))
    rows.where(F.col(MALFORMED).isNull()).drop(MALFORMED).write.parquet(table)
    return seen.get["malformed"]


@dataclass(frozen=True)
class CsvFeed:
    """CSV files that make up one table: files or folders, and the table's column names by position."""

    paths: list[str]
    columns: list[str]
    header: bool = True
    encoding: str = "ISO-8859-1"


def import_delivery(spark: SparkSession, feeds: dict[str, CsvFeed], root: str) -> DataFrame:
    """Stores each feed as the table of its name below the folder `root`, and reports what arrived.

    One row per table and column: table_name, column_name, row_count, filled (values that aren't NULL), chars
    (their characters), smallest and largest (in binary text order), and malformed, the number of lines of the
    table's files that were left out. All columns are text; repeated lines are kept.
    """
    report = None
    for name, feed in feeds.items():
        path = f"{root.rstrip('/')}/{name}.parquet"
        malformed = import_csv(spark, feed.paths, feed.columns, path, feed.header, feed.encoding)
        profile = column_profile(spark.read.parquet(path)).select(F.lit(name).alias("table_name"), "*", F.lit(malformed).cast("long").alias("malformed"))
        report = profile if report is None else report.union(profile)
    return report


def _profile_batches(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    rows = 0
    found = {name: [0, 0, None, None] for name in names}
    for batch in batches:
        rows += len(batch)
        for name, column in zip(names, batch.columns, strict=True):
            known = found[name]
            known[0] += len(column) - column.null_count
            known[1] += pc.sum(pc.utf8_length(column)).as_py() or 0
            ends = pc.min_max(column.cast(pa.binary())).as_py()
            if ends["min"] is not None:
                known[2] = ends["min"] if known[2] is None else min(known[2], ends["min"])
                known[3] = ends["max"] if known[3] is None else max(known[3], ends["max"])
    text = lambda value: None if value is None else value.decode()
    rows_of = [{"column_name": name, "row_count": rows, "filled": n, "chars": chars, "smallest": text(low), "largest": text(high)} for name, (n, chars, low, high) in found.items()]
    yield pa.RecordBatch.from_pylist(rows_of, schema=pa.schema([("column_name", pa.string()), *[(n, pa.int64()) for n in ("row_count", "filled", "chars")], ("smallest", pa.string()), ("largest", pa.string())]))


def column_profile(table: DataFrame) -> DataFrame:
    """Per text column: row_count, filled, chars, smallest and largest.

    The table is read once, however many columns it has; each task sends one row per column on.
    """
    names = table.columns
    parts = table.mapInArrow(lambda batches: _profile_batches(batches, names), "column_name string, row_count long, filled long, chars long, smallest string, largest string")
    empty = table.sparkSession.createDataFrame([(name, 0, 0, 0, None, None) for name in names], parts.schema)
    return parts.union(empty).groupBy("column_name").agg(*[F.sum(name).alias(name) for name in ("row_count", "filled", "chars")], F.min("smallest").alias("smallest"), F.max("largest").alias("largest"))
