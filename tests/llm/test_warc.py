"""Archives of either version are read whole, whoever wrote them."""

from __future__ import annotations

from profilekit.llm import queries as Q
from profilekit.llm.warc import read_archives


def record(version: str, kind: str, number: int, content_type: str, block: bytes) -> bytes:
    head = (
        f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:0000-{number}>\r\n"
        f"WARC-Target-URI: http://example.org/{number}\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


def test_foreign_archives(spark, tmp_path):
    # Records made up for the test; one payload holds a record itself, one is not UTF-8.
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    inner = record("1.0", "resource", 9, "text/plain", b"inner")
    bodies = [b"<p>one</p>", b"before " + inner + b"after", b"\xff\xfe\r\n\r\nWARC/1. end", b""]
    for version in ("1.0", "1.1"):
        records = [record(version, "response", n, "application/http; msgtype=response", http + b) for n, b in enumerate(bodies)]
        records.append(record(version, "conversion", 4, "text/plain", b"plain\r\n\r\ntext"))
        (tmp_path / f"{version}.warc").write_bytes(b"".join(records))
    want = [(f"urn:uuid:0000-{n}", f"http://example.org/{n}", b) for n, b in enumerate([*bodies, b"plain\r\n\r\ntext"])]
    rows = read_archives(spark, str(tmp_path)).collect()
    for version in ("1.0", "1.1"):
        own = [r for r in rows if r.file == f"{version}.warc"]
        assert sorted((r.record_id, r.target_uri, bytes(r.payload)) for r in own) == want


def test_page_ids_over_the_full_range(spark, tmp_path):
    ids = [-(2**63), 2**63 - 1, 1234567890123456789]
    pages = spark.createDataFrame([(i, "http://example.org", "same") for i in ids], "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    rows = Q.page_archives(spark, str(tmp_path)).collect()
    assert {(r.page_id, r.refers_to) for r in rows} == {(ids[0], None), (ids[1], ids[0]), (ids[2], ids[0])}
