"""CSV files: null tokens, quoting and one-pass type decisions."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest

from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from fidelis.operators import trust as T
from fidelis.sources.csv_files import parse_files, read_csv, read_records


def test_types_and_null_tokens(spark, tmp_path):
    # Made-up upload for the test.
    (tmp_path / "a.csv").write_text(
        "customer_id,revenue,segment,seen\n"
        '1,10.5,"gold, premium",2024-01-02\n'
        "2,NA,n/a,2024-02-30\n"
        "NULL,3,silver,\n"
    )
    df = read_csv(spark, str(tmp_path / "a.csv"))
    types = {f.name: type(f.dataType) for f in df.schema.fields}
    assert types == {"customer_id": LongType, "revenue": DoubleType, "segment": StringType, "seen": StringType}
    rows = df.orderBy("revenue").collect()
    assert [r.customer_id for r in rows] == [2, None, 1]
    assert rows[2].segment == "gold, premium" and rows[0].segment is None
    (tmp_path / "b.csv").write_text("d\n2024-01-02\n\n2024-03-01\n")
    b = read_csv(spark, str(tmp_path / "b.csv"))
    assert isinstance(b.schema["d"].dataType, DateType)
    assert sorted(r.d for r in b.collect() if r.d) == [dt.date(2024, 1, 2), dt.date(2024, 3, 1)]


def test_accuracy_from_checks_overrides_ranges(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 7.0), (2, 1.0)], "g int, v double")
    checks = spark.createDataFrame([(1, True), (1, False), (1, True), (1, True)], "g int, passed boolean")
    cfg = T.TrustConfig(value_ranges={"v": (0.0, 6.0)}, key_columns=["v"])
    out = {r.g: r.accuracy for r in T.trust_score(df, ["g"], cfg, checks=checks).collect()}
    assert out == {1: 75.0, 2: 100.0}


@pytest.fixture
def small_ranges(spark):
    """Files are read in ranges of 64 bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "64")
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


def test_many_ranges_give_the_records_of_one_reader(spark, tmp_path, small_ranges):
    # Made-up rows: quoted commas, quotes and line breaks, some longer than several ranges.
    rnd = random.Random(3)
    for name in ("a", "b"):
        rows = [["id", "note", "place"]]
        for i in range(150):
            note = "".join(rnd.choice(["x", ",", '"', "\n", "é", "word ", "\r\n"]) for _ in range(rnd.choice([0, 3, 3, 8, 200])))
            rows.append([f"{name}{i}", note or "-", f"town {i}"])
        text = io.StringIO(newline="")
        csv.writer(text, lineterminator="\n").writerows(rows)
        (tmp_path / f"{name}.csv").write_text(text.getvalue(), newline="")
        got = parse_files(spark, str(tmp_path / f"{name}.csv")).orderBy("line_no").collect()
        assert [r.fields for r in got] == rows[1:] and {r.status for r in got} == {"data"}
    assert read_csv(spark, str(tmp_path)).count() == 300
    assert read_records(spark, str(tmp_path)).select("file", "line_no").distinct().count() == 302


def test_a_quote_never_closed_leaves_single_lines(spark, tmp_path, small_ranges):
    # A made-up damaged file.
    lines = ["a,b", "1,2", '3,"x\ny"', '4,"open'] + [f"{i},z" for i in range(5, 90)]
    (tmp_path / "c.csv").write_text("\n".join(lines))
    got = sorted((r.line_no, r.line) for r in read_records(spark, str(tmp_path / "c.csv")).collect())
    numbers = [0, 1, 2, *range(4, 4 + len(lines) - 3)]
    assert got == list(zip(numbers, lines))


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("customer_id,revenue\n7,99.5\n")
    (tmp_path / "b.csv").write_text("\ufeffrevenue,customer_id,region\r\n1.5,8,north\r\n2.5,9\r\n")
    got = read_csv(spark, str(tmp_path))
    assert got.columns == ["customer_id", "revenue", "region"]
    assert sorted(map(tuple, got.collect())) == [(7, 99.5, None), (8, 1.5, "north"), (9, 2.5, None)]
