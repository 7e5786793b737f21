"""Test that WARC files round-trip and that archives embedded in payloads are never parsed as records."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

import pytest

from tests.comparing import assert_same_rows
from tests.llm.invented_texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
)
from tickloom.llm import queries, warc, warc_records

CAPTURE_TIME = datetime(2024, 1, 2, tzinfo=UTC)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def expected_summaries(rows, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        original_id = min(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = page_id not in (None, original_id) and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, "revisit" if is_revisit else "response", (
            original_id if is_revisit else None
        )


def resource(record_id, block, gzip_level=None):
    return warc_records.serialize(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, gzip_level
    )


@pytest.mark.parametrize(("gzip_level", "min_bytes"), [(None, 0), (1, 5)])
def test_pages_round_trip(spark, tmp_path, gzip_level, min_bytes):
    rng = random.Random(1)
    # Synthetic data: a page that embeds two complete records, and a URL that attempts header injection.
    embedded_records = (
        resource("fake", b"one") + resource("fake", b"two")
    ).decode() * 30
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate([*EDGE_CASE_TEXTS, embedded_records, "x"])
    ]
    rows += [(page_id, None, "<p>same</p>") for page_id in range(60, 20, -1)]
    rows += [
        (70, "http://example.org/é\r\nContent-Length: 1", generate_prose(rng, 20_000)),
        rows[3],
        rows[-2],
        (None, "", "x"),
    ]
    output_dir = str(tmp_path / "with space")
    options = {
        "gzip_level": gzip_level,
        "min_revisit_bytes": min_bytes,
        "max_file_bytes": 5000,
    }
    written_files = warc.write_warc(
        make_pages_df(spark, rows), output_dir, captured_at=CAPTURE_TIME, **options
    ).collect()
    assert sum(file.records for file in written_files) == len(rows)

    records = warc.read_warc(spark, output_dir, split_bytes=9000)
    assert_same_rows(warc.summarize_pages(records), expected_summaries(rows, min_bytes))
    payloads = {
        bytes(row.payload)
        for row in records.where("record_type = 'response'").collect()
    }
    assert payloads == {(html or "").encode() for *_, html in rows}
    with pytest.raises(FileExistsError):
        warc.write_warc(make_pages_df(spark, rows), output_dir)


@pytest.mark.parametrize("gzip_level", [None, 0])
def test_reads_only_records_reachable_from_file_start(spark, tmp_path, gzip_level):
    # Synthetic data: every payload ends with a chain of valid records, the last of which ends where a real one starts.
    embedded_records = b"".join(
        resource("fake", b"-" * size, gzip_level) for size in range(8)
    ).removesuffix(b"\r\n\r\n")
    records = [
        resource(f"real-{i}", b"." * (37 * i) + embedded_records, gzip_level)
        for i in range(12)
    ]
    (tmp_path / "nested.warc").write_bytes(b"".join(records))
    actual = (
        warc.read_warc(spark, str(tmp_path), split_bytes=1000)
        .orderBy("offset")
        .collect()
    )
    assert [row.record_id for row in actual] == [f"real-{i}" for i in range(12)]
    assert [row.offset for row in actual] == [
        sum(map(len, records[:i])) for i in range(12)
    ]


def test_reports_corruption_at_first_invalid_offset(spark, tmp_path):
    # Synthetic data: deliberately corrupted files.
    valid_record = resource("whole", b"text")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-7])
    (tmp_path / "gap.warc").write_bytes(valid_record + b"junk" + valid_record)
    (tmp_path / "other.warc").write_bytes(b"no archive")
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(valid_record * 2))
    (tmp_path / "empty.warc").write_bytes(b"")
    records = warc.read_warc(spark, str(tmp_path), split_bytes=len(valid_record))
    actual = [
        (row.path.rpartition("/")[2], row.offset, row.problem is None)
        for row in records.collect()
    ]
    assert sorted(actual) == [
        ("cut.warc", 0, True),
        ("cut.warc", len(valid_record), False),
        ("gap.warc", 0, True),
        ("gap.warc", len(valid_record), False),
        ("other.warc", 0, False),
        ("solid.warc.gz", 0, False),
    ]
    with pytest.raises(Exception, match="at byte"):
        warc.summarize_pages(records)


def test_empty_input(spark, tmp_path):
    assert warc.write_warc(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert warc.summarize_pages(warc.read_warc(spark, str(tmp_path))).collect() == []


def test_archived_pages_match_reference(spark, sample_dir):
    rows = (
        queries.load(spark, sample_dir, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
    assert_same_rows(
        queries.archived_pages(spark, sample_dir), expected_summaries(rows)
    )


def test_large_payload_of_fake_headers_is_parsed_once(tmp_path, monkeypatch):
    # Synthetic data: payloads in which every line looks like a record start or a header continuation line.
    blocks = [
        b"a: WARC/1.1\r\n" * 80_000,
        b"WARC/1.1\r\na: b\r\n" + b" WARC/1.1\r\n" * 90_000,
    ]
    file_size = (tmp_path / "false.warc").write_bytes(
        b"".join(resource("real", block) for block in blocks)
    )
    parsed_offsets = []
    parse_header = warc_records._header
    monkeypatch.setattr(
        warc_records,
        "_header",
        lambda source: parsed_offsets.append(source.tell()) or parse_header(source),
    )
    assert (
        len(warc._find_candidate_offsets(str(tmp_path / "false.warc"), 0, file_size))
        == 2
        and len(parsed_offsets) == 3
    )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_reads_huge_header_and_raises_on_oversized_record(spark, tmp_path, gzip_level):
    records = [
        resource("x" * 2**24, b"", gzip_level),
        resource("large", b"-" * 50_000, gzip_level),
    ]
    (tmp_path / "large.warc").write_bytes(b"".join(records))
    assert warc.read_warc(spark, str(tmp_path)).where("problem IS NULL").count() == 2
    with pytest.raises(Exception, match="large has 50000 bytes"):
        warc.read_warc(spark, str(tmp_path), max_block_bytes=49_999).count()
