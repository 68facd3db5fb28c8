"""Web archives: write pages as WARC records and read any WARC text archive back.

Records of equal payload are stored once: the page with the smallest id as a
``response``, the others as ``revisit`` records that refer to it. Archives are
written and read by Spark's own text files, so they can lie in any store and a
large archive is read by many tasks.

Reading cuts a file wherever the mark stands that begins every record of WARC 1.0 and 1.1. Every cut is a candidate
record that names its successor: its own offset plus the length its header
states. A payload may hold the mark too, even with a perfect header behind it,
so a candidate counts only if the chain of successors from the start of the file
reaches it. Pointer jumping finds those in a logarithmic number of rounds, and
what lies between two of them is payload.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.session import run_dir

# Records of either version start with this, the last digit of their version and a line break.
MARK = "WARC/1."
BREAK = "\r\n\r\n"
BASE32HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32: each 5 hex digits are 4 letters."""
    hexed = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), BASE32HEX, BASE32)


def page_records(
    pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", least_bytes: int = 0
) -> DataFrame:
    """``page_id, url, body, payload_bytes, payload_digest, refers_to`` for every page.

    ``refers_to`` is null for the page that keeps its payload. Payloads under
    ``least_bytes`` are always kept. A null body is empty. Rows that repeat an id
    with an equal payload are all responses of that id. A null id refers to the
    smallest id of its group if there is one.
    """
    measured = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(body_col), F.lit("")).alias("body"),
    ).withColumns({"payload_bytes": F.octet_length("body").cast("long"), "payload_digest": sha1_base32(F.col("body"))})
    narrow = measured.select("page_id", "payload_digest").filter(F.col("payload_bytes") >= least_bytes)
    first = narrow.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"))
    # Written out, so that Spark knows its size and moves the bodies only if it is large.
    folder = run_dir(pages.sparkSession, "revisits")
    narrow.join(first, "payload_digest").filter(~F.col("refers_to").eqNullSafe(F.col("page_id"))).distinct().write.parquet(folder)
    revisits = pages.sparkSession.read.parquet(folder).withColumnsRenamed({"page_id": "_id", "payload_digest": "_digest"})
    same = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("payload_digest") == F.col("_digest"))
    return measured.join(revisits, same, "left").drop("_id", "_digest")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null; line breaks inside a value become %0D and %0A."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(records: DataFrame, folder: str, *, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write the records of ``page_records`` as WARC files, one per task, into a new folder."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.col("payload_bytes")),
        F.lit("\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("body")))
    record = F.concat(
        F.lit(f"{MARK}1\r\n"),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", F.coalesce(_page_uri(F.col("page_id")), F.lit("<urn:page:>"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Refers-To", _page_uri(F.col("refers_to"))),
        _header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )
    records.select(record.alias("value")).write.option("lineSep", BREAK).text(folder)


CANDIDATE = "file string, split long, offset long, size long, length long"
CONTENT = "type string, record_id string, target_uri string, refers_to string, payload_digest string, http_headers string, payload binary"
HEADER_LINE = re.compile(rb"^([^\s:]+)[ \t]*:[ \t]*(.*?)[ \t\r]*$", re.M)


def _header_fields(head: bytes) -> dict[bytes, bytes]:
    """Header values by lower-case name; a value may go on in further lines that start with white space."""
    return {k.lower(): v for k, v in HEADER_LINE.findall(re.sub(rb"\r\n[ \t]+", b" ", head))}


def record_length(content: bytes) -> int | None:
    """Bytes from a record's mark to the next, as the text behind the mark states; None if that is no record."""
    head = content.partition(BREAK.encode())[0]
    stated = _header_fields(head).get(b"content-length", b"")
    if not re.match(rb"[0-9]\r\n", head) or not re.fullmatch(rb"[0-9]{1,18}", stated):
        return None
    return len(MARK) + len(head) + int(stated) + 2 * len(BREAK)


def read_record(content: bytes) -> dict:
    """What one record holds, from the text behind its mark; what it does not state is None.

    The payload of an HTTP message is its body, that of any other record the whole
    block. A revisit has none: it states the digest of the one it refers to.
    """
    head, _, block = content.partition(BREAK.encode())
    fields = _header_fields(head)

    def text(name: bytes) -> str | None:
        return fields[name].decode(errors="replace") if name in fields else None

    def uri(name: bytes) -> str | None:
        value = text(name)
        return value[1:-1] if value and value[0] == "<" and value[-1] == ">" else value

    payload, http, kind = block[: int(fields.get(b"content-length", b"0"))], None, text(b"warc-type")
    if fields.get(b"content-type", b"").lower().startswith(b"application/http"):
        http, _, payload = payload.partition(BREAK.encode())
    return {
        "type": kind,
        "record_id": uri(b"warc-record-id"),
        "target_uri": uri(b"warc-target-uri"),
        "refers_to": uri(b"warc-refers-to"),
        "payload_digest": text(b"warc-payload-digest"),
        "http_headers": None if http is None else http.decode(errors="replace"),
        "payload": None if kind == "revisit" else payload,
    }


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """What follows each mark up to the next, in file order within each split."""
    return spark.read.option("lineSep", MARK).text(folder).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("piece"),
    )


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """Pieces with their byte offset, counted from the first piece of their split."""
    at, offset = None, 0
    for batch in batches:
        for file, split, piece in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (file, split) != at:
                at, offset = (file, split), 0
            yield file, split, offset, piece
            offset += len(piece) + len(MARK)


def _rows(rows: Iterator[dict], columns: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in columns.split(", "))])
    ready: list[dict] = []
    held = 0
    for row in rows:
        ready.append(row)
        held += 500 + sum(len(v) for v in row.values() if isinstance(v, bytes))
        if held >= most_bytes:
            yield pa.RecordBatch.from_pylist(ready, schema)
            ready, held = [], 0
    yield pa.RecordBatch.from_pylist(ready, schema)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = (
        {"file": f, "split": s, "offset": o, "size": len(p) + len(MARK), "length": record_length(p)}
        for f, s, o, p in _with_offsets(batches)
    )
    yield from _rows(found, CANDIDATE)


PLACE = "file string, split long, offset long"


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = ({"file": f, "split": s, "offset": o, "piece": p} for f, s, o, p in _with_offsets(batches))
    yield from _rows(found, f"{PLACE}, piece binary")


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = (
        {"file": f, "split": s, "offset": o, **read_record(p)}
        for f, s, o, p in _with_offsets(batches)
        if record_length(p) is not None
    )
    yield from _rows(found, f"{PLACE}, {CONTENT}")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def whole() -> Iterator[dict]:
        for batch in batches:
            for file, start, pieces in zip(*(batch.column(i) for i in range(3))):
                content = MARK.encode().join(p["piece"] for p in pieces.as_py())
                yield {"file": file.as_py(), "start": start.as_py(), **read_record(content)}

    yield from _rows(whole(), f"file string, start long, {CONTENT}")


def reachable(candidates: DataFrame) -> DataFrame:
    """Keep the candidates ``file, start, successor`` that the chain from offset 0 reaches.

    Most candidates lead to the very next one. Such runs count as one link each, so
    pointer jumping only runs over the places where a chain skips candidates.
    """
    ahead = Window.partitionBy("file").orderBy("start")
    behind = Window.partitionBy("file").orderBy(F.desc("start")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    skips = ~F.col("successor").eqNullSafe(F.lead("start").over(ahead))
    runs = (
        candidates.withColumn("skips", skips)
        .withColumn("run", F.last(F.when(F.col("skips"), F.col("start")), ignorenulls=True).over(behind))
        .checkpoint()
    )
    targets = runs.select("file", F.col("start").alias("successor"), F.col("run").alias("next"))
    jumps = (
        runs.filter("skips").select("file", F.col("start").alias("run"), "successor")
        .join(targets, ["file", "successor"]).select("file", "run", "next").checkpoint()
    )
    links = jumps
    reached = runs.filter("start = 0").select("file", "run").checkpoint()
    known = reached.count()
    while True:
        further = reached.join(jumps, ["file", "run"]).select("file", F.col("next").alias("run"))
        reached = reached.union(further).distinct().checkpoint()
        if (count := reached.count()) == known:
            break
        known = count
        onward = jumps.select("file", F.col("run").alias("next"), F.col("next").alias("then"))
        jumps = jumps.join(onward, ["file", "next"]).select("file", "run", F.col("then").alias("next")).checkpoint()
    # Where the chain enters each run: at the file's start, or where a reached run leads.
    entries = (
        runs.filter("skips").select("file", F.col("start").alias("run"), "successor")
        .join(reached, ["file", "run"]).join(links, ["file", "run"])
        .select("file", F.col("next").alias("run"), F.col("successor").alias("entry"))
        .union(runs.filter("start = 0").select("file", "run", "start"))
    )
    return runs.join(entries, ["file", "run"]).filter("start >= entry").select(*candidates.columns)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of WARC 1.0 or 1.1: ``file, start, type, record_id, target_uri, refers_to,
    payload_digest, http_headers, payload``.

    URIs stand without angle brackets and the digest as the record states it. Only
    payloads that hold the mark are put together from several pieces; all others
    are returned where they are read and never move. An empty folder gives no rows.
    """
    work = run_dir(spark, "warc_read")
    _pieces(spark, folder).mapInArrow(_candidates, CANDIDATE).write.parquet(f"{work}/candidates")
    found = spark.read.parquet(f"{work}/candidates")
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    found.groupBy("file", "split").agg(F.sum("size").alias("split_size")).select(
        "file", "split", F.coalesce(F.sum("split_size").over(earlier), F.lit(0)).alias("before")
    ).write.parquet(f"{work}/splits")
    splits = spark.read.parquet(f"{work}/splits")
    start = F.col("before") + F.col("offset") - len(MARK)
    # What stands before a file's first mark would start before the file.
    placed = found.join(splits, ["file", "split"]).withColumn("start", start).filter("start >= 0")
    chain = reachable(placed.select("file", "start", (F.col("start") + F.col("length")).alias("successor")))
    up_to_here = Window.partitionBy("file").orderBy("start")
    placed.join(chain.withColumn("is_record", F.lit(True)), ["file", "start"], "left").withColumn(
        "record", F.last(F.when(F.col("is_record"), F.col("start")), ignorenulls=True).over(up_to_here)
    ).withColumn("pieces", F.count(F.lit(1)).over(Window.partitionBy("file", "record"))).write.parquet(f"{work}/placed")
    # Few, and written out so that Spark knows it: pieces that are not a record each.
    spark.read.parquet(f"{work}/placed").filter("pieces > 1 or record is null").select(
        "file", "split", "offset", "start", "record"
    ).write.parquet(f"{work}/parts")
    parts = spark.read.parquet(f"{work}/parts")
    single = (
        _pieces(spark, folder).mapInArrow(_single, f"{PLACE}, {CONTENT}")
        .join(parts, ["file", "split", "offset"], "left_anti")
        .join(splits, ["file", "split"]).withColumn("start", start).filter("start >= 0")
    )
    several = (
        _pieces(spark, folder).mapInArrow(_texts, f"{PLACE}, piece binary")
        .join(parts.filter("record is not null"), ["file", "split", "offset"])
        .groupBy("file", F.col("record").alias("start"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "piece"))).alias("pieces"))
        .mapInArrow(_joined, f"file string, start long, {CONTENT}")
    )
    return single.select(several.columns).union(several)
