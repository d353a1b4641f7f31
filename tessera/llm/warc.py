"""Web archives (WARC): written by Spark's text sink, read by a Python data source.

A record is a block of header lines, an empty line, the payload and two line ends. The reader
plans one partition per file, parses headers first, and jumps over the payloads of records that
the pushed-down filters exclude. Files that end in ``.gz`` are unpacked while they are read.
"""

from __future__ import annotations

import gzip
import io
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from tessera.llm.tables import stage

SCHEMA = "record_id string, record_type string, uri string, payload_digest string, refers_to string, payload_length long, payload binary"
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
}
LEAST_REVISITED = 100  # bytes: shorter payloads are always stored
BATCH_BYTES = 16_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class FilePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class WarcReader(DataSourceReader):
    """Options: ``path``, and ``payload`` ("false" leaves all payloads unread)."""

    def __init__(self, options: dict):
        self.path, self.wanted = options["path"], {}
        self.payload = str(options.get("payload", "true")).lower() == "true"

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo | In) else None
            if name not in HEADERS:
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[InputPartition]:
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [FilePartition(f.path) for f in found if f.is_file and f.size and not f.base_name.startswith(("_", "."))] or [FilePartition("")]

    def read(self, partition: FilePartition) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        with store.open_input_file(partition.path) as raw:
            file = io.BufferedReader(gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw, 1 << 20)
            for headers, length in records(file):
                row = [headers.get(h.lower()) for h in HEADERS.values()]
                if all(row[list(HEADERS).index(n)] in values for n, values in self.wanted.items()):
                    payload = file.read(length) if self.payload else None
                    rows.append((*row, int(headers.get("x-payload-length", length)), payload))
                    size += length
                    if size > BATCH_BYTES or len(rows) == 10_000:
                        yield self.batch(rows)
                        rows, size = [], 0
        if rows:
            yield self.batch(rows)

    def batch(self, rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[*HEADERS, "payload_length", "payload"])


def records(file: io.BufferedReader) -> Iterator[tuple[dict[str, str], int]]:
    """Headers (names in lower case) and payload length of each record; the caller may read the payload or leave it."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins at byte {file.tell() - len(line)}")
        headers = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        end = file.tell() + length + 4
        yield headers, length
        file.seek(end)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives below a folder. Turns on filter push-down to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_warc(pages: DataFrame, path: str, records_per_file: int = 50_000) -> None:
    """Archive pages (page_id, url, html), one record each.

    Of pages with equal payloads of ``LEAST_REVISITED`` bytes or more, the one with the smallest
    page_id is stored as a response; the others are revisits that refer to it. Null html is an empty
    payload. Repeated rows are archived each.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha2(html.cast("binary"), 256).alias("digest"))
    stored = stage(
        sized.filter(F.col("size") >= LEAST_REVISITED).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1").drop("times"),
        "stored-payloads",
    )
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    record = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", urn(F.col("page_id"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.translate(F.coalesce("url", F.lit("")), "\r\n", "  ")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, header("WARC-Profile", F.lit(SAME_PAYLOAD))),
        F.when(revisit, header("WARC-Refers-To", urn(F.col("first")))),
        F.when(revisit, header("X-Payload-Length", F.col("size").cast("string"))),
        header("Content-Length", F.octet_length(body).cast("string")),
        F.lit(""),
        body,
    )
    sized.join(stored, "digest", "left").select(record).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(path)


def page_of(urn: Column) -> Column:
    return F.regexp_extract(urn, "<urn:page:(.*)>", 1)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
