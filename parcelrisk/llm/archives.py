"""WARC web archives: written with Spark's text writer, read through a data source of their own.

The source plans partitions from the archive's files, takes over predicates on record headers,
parses headers before payloads and passes over the payloads that nobody asked for.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
                                    IsNull)

from parcelrisk.session import shared_path

SMALLEST_REVISIT = 1000
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
END = "\r\n"
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length long, payload binary"


def _lines(*lines: Column | str) -> Column:
    """Header lines; a null line is left out."""
    return F.concat_ws(END, *[F.lit(x) if isinstance(x, str) else x for x in lines])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one WARC record per row of ``page_id, url, html`` under ``path``.

    Of pages with equal payloads of at least ``SMALLEST_REVISIT`` bytes only the one with the
    largest id is stored whole; the others become revisit records that refer to it.  A null html
    is an empty payload, a null url has no target header, and rows that repeat the largest id are
    all stored whole.  Line breaks in urls are percent-encoded.

    Each file is one gzip stream, to be read from its start; records have no streams of their own.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), body.alias("html"))
    rows = rows.withColumn("size", F.octet_length("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = F.col("size") >= SMALLEST_REVISIT
    stored = (rows.where(large).groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    rows = rows.join(stored, "digest", "left")

    revisit = large & F.col("stored_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id"))
    http = F.concat(_lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                           F.concat(F.lit("Content-Length: "), "size")), F.lit(2 * END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        _lines("WARC/1.1",
               F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
               F.format_string("WARC-Record-ID: <urn:page:%s>", F.coalesce(F.col("page_id").cast("string"), F.lit(""))),
               f"WARC-Date: {written}",
               F.concat(F.lit("WARC-Target-URI: "), uri),
               F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
               F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
               F.when(revisit, F.format_string("WARC-Refers-To: <urn:page:%s>", F.col("stored_id").cast("string"))),
               "Content-Type: application/http;msgtype=response",
               F.concat(F.lit("Content-Length: "), F.octet_length(block))),
        F.lit(2 * END), block)
    # A record ends with two line breaks, which the text writer puts after each row.
    rows.select(record.alias("value")).write.option("lineSep", 2 * END).text(path, compression="gzip")


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    """Reads the files under ``path``; with the option ``payload`` set to false, headers only."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() != "false"
        self.wanted: list[tuple[str, frozenset | None, bool]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over equality, membership and null tests of header columns."""
        for test in filters:
            column = test.attribute[0] if len(getattr(test, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(test, EqualTo):
                self.wanted.append((column, frozenset([test.value]), False))
            elif column in HEADERS and isinstance(test, In):
                self.wanted.append((column, frozenset(test.value), False))
            elif column in HEADERS and isinstance(test, (IsNull, IsNotNull)):
                self.wanted.append((column, None, isinstance(test, IsNull)))
            else:
                yield test

    def partitions(self) -> list[Files]:
        """Whole files, small ones together."""
        system, root = fs.FileSystem.from_uri(self.path)
        planned, held, size = [], [], 0
        for file in system.get_file_info(fs.FileSelector(root, recursive=True)):
            if not file.is_file or file.base_name.startswith(("_", ".")):
                continue
            if held and size + file.size > PARTITION_BYTES:
                planned.append(Files(held))
                held, size = [], 0
            held.append(file.path)
            size += file.size
        return [*planned, Files(held)]

    def accepts(self, record: dict[str, str | None]) -> bool:
        return all((record[column] is None) == null if values is None else record[column] in values
                   for column, values, null in self.wanted)

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        schema = pa.schema([*((name, pa.string()) for name in HEADERS), ("payload_length", pa.int64()),
                            ("payload", pa.binary())])
        rows, size = [], 0
        for path in partition.paths:
            raw = system.open_input_file(path)
            with io.BufferedReader(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, 1 << 20) as file:
                for record in self.records(file):
                    rows.append(record)
                    size += 500 + len(record["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, file: io.BufferedReader) -> Iterator[dict]:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = read_headers(file)
            length = int(headers.get("content-length", 0))
            record: dict = {name: headers.get(header) for name, header in HEADERS.items()}
            if not self.accepts(record):
                file.seek(length, io.SEEK_CUR)
                continue
            end, is_http = file.tell() + length, headers.get("content-type", "").startswith("application/http")
            http = read_headers(file) if is_http else {}
            rest = end - file.tell()
            record["payload_length"] = int(http.get("content-length", rest))
            record["payload"] = None
            if self.payload and record["record_type"] != "revisit":
                record["payload"] = file.read(rest)
            else:
                file.seek(rest, io.SEEK_CUR)
            yield record


def read_headers(file: io.BufferedReader) -> dict[str, str]:
    """Header fields up to the empty line, with lower-case names."""
    found = {}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        name, colon, value = line.decode("utf-8", "replace").rstrip("\r\n").partition(":")
        if colon:
            found[name.lower()] = value.strip()
    return found


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: one row per record, columns as in ``SCHEMA``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives under ``path``; without ``payload`` only headers are read."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back, with sizes and digests of what was read."""
    path = shared_path(spark, "archives", unique=True)
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)

    def page(column: str) -> Column:
        return F.nullif(F.regexp_extract(column, "^<urn:page:(.*)>$", 1), F.lit("")).cast("long")

    digest = F.coalesce(F.sha1("payload"), F.replace(F.col("payload_digest"), F.lit("sha1:"), F.lit("")))
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_length")).alias("payload_bytes"),
        digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
