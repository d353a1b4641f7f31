import gzip
import hashlib
import re
from pathlib import Path

from pyspark.sql import functions as F

from tessera.llm import warc


def test_round_trip(spark, scratch):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 20
    pages = {1: None, 2: "", 3: "short", 4: "short", 5: long, 6: long, 7: long + "\r\n", 8: "x" * 100, 9: "x" * 100, 10: "\x00😀" * 70_000, 11: long}
    rows = [(i, "http://a.example/\r\nX: 1" if i == 5 else None, html, "clash") for i, html in pages.items()]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3), f"{scratch}/w")
    read = warc.read_warc(spark, f"{scratch}/w")
    got = {int(r.record_id[10:-1]): r for r in read.collect()}
    first = {6: 5, 11: 5, 9: 8}
    for i, html in pages.items():
        payload = (html or "").encode()
        assert got[i].payload_length == len(payload) and got[i].payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert got[i].record_type == ("revisit" if i in first else "response")
        assert got[i].refers_to == (f"<urn:page:{first[i]}>" if i in first else None)
        assert bytes(got[i].payload) == (b"" if i in first else payload)
    revisits = read.filter(F.col("record_type") == "revisit")
    assert revisits.count() == 3
    bare = warc.read_warc(spark, f"{scratch}/w", payload=False).filter(F.col("record_id").isin("<urn:page:5>", "<urn:page:6>"))
    assert {r.payload for r in bare.collect()} == {None}


def test_pushed_filters_are_taken_by_the_reader():
    from pyspark.sql.datasource import EqualTo, GreaterThan, In

    reader = warc.WarcReader({"path": "x"})
    left = GreaterThan(("payload_length",), 5)
    assert list(reader.pushFilters([EqualTo(("record_type",), "revisit"), left, In(("record_type",), ("revisit", "response"))])) == [left]
    assert reader.wanted == {"record_type": {"revisit"}}


def test_no_pages(spark, scratch):
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/w")
    assert warc.read_warc(spark, f"{scratch}/w").count() == 0


def test_archives_of_other_writers(spark, scratch):
    # Made-up records with header names in another case, in a plain file and in one of two compressed members.
    record = lambda i: (
        f"WARC/1.0\r\nwarc-type: response\r\nWarc-Record-Id: <urn:uuid:{i}>\r\nWARC-DATE: 2020-01-01T00:00:00Z\r\ncontent-length: {4 + i}\r\n\r\nbody{'x' * i}\r\n\r\n"
    ).encode()
    folder = Path(scratch) / "w"
    folder.mkdir()
    (folder / "a.warc").write_bytes(record(1) + record(2))
    (folder / "b.warc.gz").write_bytes(gzip.compress(record(3)) + gzip.compress(record(4)))
    got = {r.record_id: (r.record_type, bytes(r.payload)) for r in warc.read_warc(spark, str(folder)).collect()}
    assert got == {f"<urn:uuid:{i}>": ("response", b"body" + b"x" * i) for i in range(1, 5)}
    last = warc.read_warc(spark, str(folder)).filter(F.col("record_id") == "<urn:uuid:4>").collect()
    assert [bytes(r.payload) for r in last] == [b"bodyxxxx"]


def test_records_have_the_mandatory_headers(spark, scratch):
    rows = [(1, "http://a.example/", "x" * 100), (2, "http://b.example/", "x" * 100)]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w")
    text = "".join(f.read_bytes().decode() for f in Path(f"{scratch}/w").glob("part-*"))
    assert len(re.findall(r"WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", text)) == 2
    assert text.count("WARC-Profile: ") == 1
