"""Sources and sinks: delimited round trips, overwrite, inferred reads, the run log.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from agroclima.session import RunLog
from agroclima.sources.delimited import read_delimited, read_export, read_inferred, read_records, write_delimited
from agroclima.sources.published import publish_delimited


def test_round_trip_keeps_accents_nulls_and_odd_names(spark, tmp_path):
    df = spark.createDataFrame(
        [("Cananéia", 1.5, None), ("Juquiá", None, 2.0), ("Registro", float("nan"), 0.0)],
        "city string, `H+Al` double, `1_6` double",
    )
    path = str(tmp_path / "out")
    back = publish_delimited(spark, df, path, order_by=("city",))
    rows = back.collect()
    assert [r.city for r in rows] == ["Cananéia", "Juquiá", "Registro"]
    assert rows[0]["H+Al"] == 1.5 and rows[0]["1_6"] is None
    assert rows[1]["H+Al"] is None
    assert math.isnan(rows[2]["H+Al"])
    text = read_delimited(spark, path)
    assert text.columns == ["city", "H+Al", "1_6"]
    # A second write replaces the first.
    publish_delimited(spark, df.limit(1), path)
    assert read_delimited(spark, path).count() == 1


def test_comma_separated_read_and_inferred_types(spark, tmp_path):
    p = tmp_path / "t.csv"
    p.write_text("yr;city;med_temp\n2010;Registro;21.5\n2011;Iguape;NA\n", encoding="utf-8")
    inferred = read_inferred(spark, str(p))
    types = dict(inferred.dtypes)
    assert types["yr"] == "int" and types["med_temp"] == "double"
    assert inferred.filter(F.col("med_temp").isNull()).count() == 1
    c = tmp_path / "w.csv"
    c.write_text("city,prcp\nRegistro,1.2\n", encoding="utf-8")
    assert read_delimited(spark, str(c), sep=",").first().prcp == "1.2"


def test_write_delimited_sorts_on_request(spark, tmp_path):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "yr int, city string")
    path = str(tmp_path / "sorted")
    write_delimited(df, path, order_by=("yr",), single_file=True)
    assert [r.yr for r in read_delimited(spark, path).collect()] == ["1", "2", "3"]


def test_run_log_skips_recorded_steps(spark, tmp_path):
    root = str(tmp_path / "run")
    log = RunLog(spark, root)
    assert not log.done("a")
    log.mark("a")
    again = RunLog(spark, root)
    assert again.done("a") and not again.done("b")
    df = spark.createDataFrame([(1,)], "x int")
    publish_delimited(spark, df, f"{root}/t", log=again)
    changed = spark.createDataFrame([(2,), (3,)], "x int")
    kept = publish_delimited(spark, changed, f"{root}/t", log=RunLog(spark, root))
    assert [r.x for r in kept.collect()] == [1]


def test_run_log_starts_afresh_for_other_inputs_and_after_the_end(spark, tmp_path):
    root = str(tmp_path / "run")
    RunLog(spark, root, "a").mark("x")
    assert RunLog(spark, root, "a").done("x")
    assert not RunLog(spark, root, "b").done("x")
    log = RunLog(spark, root, "b")
    log.mark("x")
    log.finish()
    assert not RunLog(spark, root, "b").done("x")


def test_export_keeps_every_cell_in_any_column_order(spark, tmp_path):
    """City names are made up to hold what delimited text finds hard."""
    cities = ["Registro ", " a,b;c", 'say "hi"', "two\nlines", "cr\rlf\r\n", "back\\", 'end\\"', "", None, "Juquia\u0301", "#x"]
    rows = [(i, c, float("nan") if i % 2 else None, i) for i, c in enumerate(cities)]
    df = spark.createDataFrame(rows, "id long, city string, temp double, hr int").withColumn(
        "at", F.timestamp_micros(F.lit(1_600_000_000_123_456) + F.col("id"))
    )
    path = str(tmp_path / "export")
    write_delimited(df.select("at", "temp", "city", "hr", "id"), path, ",")
    back = read_export(spark, path, df.schema, ",")
    assert back.columns == df.columns
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_export_cells_that_are_no_numbers_are_missing(spark, tmp_path):
    p = tmp_path / "t.csv"
    p.write_text("HR;temp\n7.0;1e1\nx;n/a\n7.5;NA\n", encoding="utf-8")
    rows = read_export(spark, str(p), spark.createDataFrame([], "temp double, hr int").schema).collect()
    assert [tuple(r) for r in rows] == [(10.0, 7), (None, None), (None, None)]
    with pytest.raises(ValueError, match="missing: gust"):
        read_export(spark, str(p), spark.createDataFrame([], "gust double").schema)


@pytest.mark.parametrize("block", [37, 100, 1 << 20])
def test_one_export_file_is_read_by_many_tasks(spark, tmp_path, block):
    """Records of made-up text cross blocks, some of them several, and keep their cells."""
    cells = ["a", 'q"uo"te', "two\nlines", "\n\n", "x" * 90 + "\n" + "y" * 90, "", None, "é;漢", '"', "end\n", " b "]
    rows = [(str(i), cells[i % 11], cells[(i * 7 + i // 11) % 11]) for i in range(300)]
    df = spark.createDataFrame(rows, "`first;id` string, a string, b string")
    path = str(tmp_path / "one")
    write_delimited(df, path, single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        back = read_records(spark, path)
        assert back.columns == df.columns
        assert block > 100 or back.rdd.getNumPartitions() > 50
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_records_of_files_from_elsewhere(spark, tmp_path):
    """Carriage returns, blank lines, a header alone and no end of line."""
    for name, text in {"a": 'x;y\r\n1;"2\r\n3"\r\n\r\n4;5\r\n', "b": "x;y\n6;7", "c": "x;y\n"}.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    rows = sorted(tuple(r) for r in read_records(spark, str(tmp_path)).collect())
    assert rows == [("1", "2\r\n3"), ("4", "5"), ("6", "7")]
