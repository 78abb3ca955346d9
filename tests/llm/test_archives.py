import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from snapsight.llm import archives
from snapsight.llm.archive_formats import iter_arc_records
from snapsight.llm.archives import (
    convert_arc_to_warc,
    http_header,
    read_warc,
    resolve_revisits,
)
from tests.helpers import rows_by, values

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload that mimics a record terminator followed by another record's header.
PAYLOAD_WITH_FAKE_HEADERS = b"\xff\0\r\n\r\n\nhttp://fake.test/ 192.0.2.9 20000101000000 text/html 3\nabc\nWARC/1.1"


def arc_record(url: str, date: str, content: bytes, version: int = 1) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def arc_file(version: int, *captures: tuple[str, str, bytes]) -> bytes:
    version_block = (
        "filedesc://old.arc",
        "19990101000000",
        b"%d 0 test\nURL ...\n" % version,
    )
    return b"".join(
        arc_record(*capture, version) for capture in (version_block, *captures)
    )


def convert_and_read_warc(spark, base_dir: Path, files: dict[str, bytes], **options):
    (base_dir / "arc").mkdir()
    for name, content in files.items():
        (base_dir / "arc" / name).write_bytes(content)
    convert_arc_to_warc(spark, str(base_dir / "arc"), str(base_dir / "warc"), **options)
    return read_warc(spark, str(base_dir / "warc"))


def test_version_block_determines_header_format():
    content = arc_file(
        2,
        (
            "http://a.test/with space",
            "200102030405",
            HTTP_HEADER + PAYLOAD_WITH_FAKE_HEADERS,
        ),
    )
    content += arc_file(1, ("dns:a.test", "20011399000000", b"192.0.2.1"))
    assert [(r.record_type, r.url, r.date) for r in iter_arc_records("f", content)] == [
        ("warcinfo", "filedesc://old.arc", "1999-01-01T00:00:00Z"),
        ("response", "http://a.test/with%20space", "2001-02-03T04:05:00Z"),
        ("warcinfo", "filedesc://old.arc", "1999-01-01T00:00:00Z"),
        ("resource", "dns:a.test", "1970-01-01T00:00:00Z"),
    ]


def test_corrupt_input_is_parsed_without_data_loss():
    # Synthetic corruption: an invalid header line and a truncated file.
    valid_record = arc_record("http://a.test/", "20010101000000", HTTP_HEADER + b"page")
    records = list(
        iter_arc_records(
            "f", valid_record + b"no header\n" + valid_record + valid_record[:-3]
        )
    )
    assert [(r.record_type, r.payload, r.truncated) for r in records] == [
        ("response", b"page", False),
        ("metadata", b"no header\n", False),
        ("response", b"page", False),
        ("response", b"pa", True),
    ]
    assert len({r.record_id for r in records}) == 4


def test_round_trip_with_revisits_across_files(spark, tmp_path, like_large_data):
    payloads = [
        PAYLOAD_WITH_FAKE_HEADERS,
        b"",
        b"",
        b"x" * (17 << 20),
        *[b"hot"] * 30,
        PAYLOAD_WITH_FAKE_HEADERS,
    ]
    captures = [
        (f"http://a.test/{i}", f"200101010000{59 - i}", HTTP_HEADER + payload)
        for i, payload in enumerate(payloads)
    ]
    files = {
        "one.arc": arc_file(1, *captures[::2]),
        "two.arc.gz": gzip.compress(arc_file(2, *captures[1::2])),
        "empty.arc": b"",
    }
    records = convert_and_read_warc(spark, tmp_path, files)
    assert records.filter("intact").count() == len(payloads) + 2

    records_by_url = rows_by(
        resolve_revisits(records.dropna(subset="url"), ["url", "payload"]), "url"
    )
    earliest_urls = {
        payload: f"http://a.test/{i}" for i, payload in enumerate(payloads)
    }
    for (url, _, _), payload in zip(captures, payloads):
        row = records_by_url[url]
        assert row.record_type == (
            "response" if url == earliest_urls[payload] else "revisit"
        )
        assert tuple(row.original or (url, row.payload)) == (
            earliest_urls[payload],
            payload,
        )
        assert (
            base64.b32decode(row.payload_digest[5:]) == hashlib.sha1(payload).digest()
        )
        assert row.http_headers == HTTP_HEADER.decode()

    member_count = 0
    for remaining in map(Path.read_bytes, (tmp_path / "warc").glob("part-*")):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            member_count += decompressor.decompress(remaining).startswith(
                b"WARC/1.1\r\n"
            )
            remaining = decompressor.unused_data
    assert member_count == len(payloads) + 2


def test_converts_many_files_in_batches_without_shuffle(
    spark, tmp_path, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1500")
    plans = []
    success_marker_seen = []
    original_write = archives.write_gzip_members

    def write_spy(members, path, **options):
        plans.append(members._jdf.queryExecution().executedPlan().toString())
        success_marker_seen.append(Path(path, "_SUCCESS").exists())
        original_write(members, path, **options)

    monkeypatch.setattr(archives, "write_gzip_members", write_spy)
    http_headers = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"
    files = {
        f"crawl {i} 100%.arc": arc_file(
            1,
            (f"http://a.test/own/{i}", "20010101000000", http_headers + b"page %d" % i),
            (f"http://a.test/same/{i}", f"200101010000{i}", http_headers + b"same"),
        )
        for i in range(10, 26)
    }
    records = convert_and_read_warc(spark, tmp_path, files).dropna(subset="url")
    assert values(records, "url", "record_type") == [
        *((f"http://a.test/own/{i}", "response") for i in range(10, 26)),
        ("http://a.test/same/10", "response"),
        *((f"http://a.test/same/{i}", "revisit") for i in range(11, 26)),
    ]
    assert set(values(records, "http_headers", "intact")) == {
        (http_headers.decode("latin-1"), True)
    }
    assert len(plans) > 2 and not any("hashpartitioning" in plan for plan in plans)
    assert not any(success_marker_seen) and (tmp_path / "warc" / "_SUCCESS").exists()


def test_rejects_existing_output_directory(spark, tmp_path):
    (tmp_path / "warc").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        convert_and_read_warc(spark, tmp_path, {})


def test_deduplicates_identical_records_unless_below_min_revisit_bytes(spark, tmp_path):
    captures = [
        ("http://a.test/", "20010101000000", HTTP_HEADER + payload)
        for payload in (b"abc", b"abcd")
    ]
    files = {"one.arc": arc_file(1, *captures, *captures)}
    records = convert_and_read_warc(
        spark, tmp_path, files, min_revisit_bytes=4, precedence=http_header("None")
    )
    assert values(
        records.filter(http_header("server") == "test"), "payload", "record_type"
    ) == [
        (b"", "revisit"),
        (b"abc", "response"),
        (b"abc", "response"),
        (b"abcd", "response"),
    ]
    assert records.agg(F.max(unix_seconds("date"))).first()[0] == 978_307_200


def test_empty_input_directory(spark, tmp_path):
    assert convert_and_read_warc(spark, tmp_path, {}).count() == 0
