import base64
import gzip
import hashlib

from marketlens.llm.archives import (archive_report, http_message, http_payload, parse_archive,
                                     read_archives, response_records, write_archives)

TEXTS = [None, "", "<p>a</p>", "é😀" * 40_000, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n", "<p>a</p>",
         "x" * 32768, None, "é😀" * 40_000, "\r\n0\r\n\r\n" * 9000]


def test_chunked_framing_round_trip():
    for text in TEXTS:
        payload = (text or "").encode()
        assert http_payload(http_message(payload)) == payload
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain"


def test_pages_round_trip(spark, tmp_path):
    rows = [(i, f"https://example.com/{i}\r\nX: y", t, "z") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows + [(None, None, "no id", "z")],
                          "page_id long, url string, html string, type string").write.parquet(
        str(tmp_path / "pages.parquet"))
    got = {r.page_id: r for r in archive_report(spark, str(tmp_path)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        last = max(j for j, t in enumerate(TEXTS) if (t or "") == (text or ""))
        assert tuple(got[i]) == (
            i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
            "response" if last == i else "revisit", None if last == i else last)


def test_payloads_and_small_ones_stored_each_time(spark, tmp_path):
    folder = str(tmp_path / "archives")
    rows = [(f"urn:x:{i}", None, i, t) for i, t in enumerate(TEXTS)]
    write_archives(spark.createDataFrame(rows, "record_id string, uri string, rank int, text string"),
                   folder, "2024-01-01T00:00:00Z", least_bytes=100)
    got = {r.record_id: r for r in read_archives(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        r = got[f"urn:x:{i}"]
        assert r.type == ("revisit" if i == 3 else "response")
        assert r.payload == (None if i == 3 else (text or "").encode())


def test_missing_segment_is_noticed(spark, tmp_path):
    records = list(response_records("urn:x:1", None, "2024-01-01T00:00:00Z", b"a" * 100_000))
    assert len(records) == 4
    for lost in range(1, 4):
        folder = tmp_path / str(lost)
        folder.mkdir()
        left = [r for i, r in enumerate(records) if i != lost][::-1]
        (folder / "a.gz").write_bytes(gzip.compress("".join(r + "\r\n\r\n" for r in left).encode()))
        assert len(list(parse_archive(gzip.decompress((folder / "a.gz").read_bytes())))) == 3
        assert [r.payload for r in read_archives(spark, str(folder)).collect()] == [None]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    assert archive_report(spark, str(tmp_path)).count() == 0
