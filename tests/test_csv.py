"""The three CSV read modes and the schema report, on files the tests write."""

from __future__ import annotations

from pathlib import Path

from tessera.sources import csv as csvio
from tessera.sources.logtext import with_positions


def _write(folder: str, name: str, text: str) -> str:
    path = Path(folder) / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_plain_read_keeps_text_exactly(spark, scratch):
    path = _write(scratch, "points.csv", ' 0.5 ,"1,5"\n2.5E+02,x\n,\n"é ""q""",7\n')
    rows = [tuple(r) for r in csvio.read_csv_plain(spark, path).collect()]
    assert rows == [(" 0.5 ", "1,5"), ("2.5E+02", "x"), (None, None), ('é "q"', "7")]
    assert [f.dataType.simpleString() for f in csvio.read_csv_plain(spark, path).schema] == ["string", "string"]


def test_inferred_read_types_plain_decimals_as_double(spark, scratch):
    path = _write(scratch, "plain.csv", "0.1,0.04\n2,-0.23\n0.3000000000000000000000000000001,0.32\n")
    df = csvio.read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in df.schema] == ["double", "double"]
    assert [tuple(r) for r in df.collect()] == [(0.1, 0.04), (2.0, -0.23), (0.3, 0.32)]


def test_header_read_and_schema_report(spark, scratch):
    text = (
        "userId,movieId,rating,rated_at\n"
        "1,10,4.5,2026-03-01T10:00:00.123456Z\n"
        "2,11,,2026-03-02T11:30:00.000001Z\n"
    )
    path = _write(scratch, "ratings.csv", text)
    df = csvio.read_csv_header(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == [
        ("userId", "int"), ("movieId", "int"), ("rating", "double"), ("rated_at", "timestamp")
    ]
    assert df.where("rating IS NULL").count() == 1
    headerless = _write(scratch, "ratings_plain.csv", text.split("\n", 1)[1])
    report = {r.column: (r.plain_type, r.inferred_type) for r in csvio.schema_report(
        csvio.read_csv_plain(spark, headerless), csvio.read_csv_inferred(spark, headerless)).collect()}
    assert report == {"_c0": ("string", "int"), "_c1": ("string", "int"),
                      "_c2": ("string", "double"), "_c3": ("string", "timestamp")}


def test_numbering_rows_leaves_them_where_they_were_read(spark, scratch, capsys):
    spark.range(20).repartition(3).write.csv(f"{scratch}/rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        numbered = with_positions(spark.read.csv(f"{scratch}/rows"), "_c0")
        numbered.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(r.pos for r in numbered.collect()) == list(range(1, 21))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
