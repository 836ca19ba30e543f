import gzip
import hashlib
import io
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from fraudsieve.llm import warc, warc_records
from fraudsieve.runtime import create_local_df
from tests.llm import made_up

SCHEMA = "page_id long, url string, html string"
COMMON = "<p>é\r\n\r\nWARC/1.1\r\n" * 20
SHORT = "s" * 99
EXACTLY_100 = "é" * 50
PAGES = [
    *(
        (page_id, f"http://hot.example/{page_id}", COMMON)
        for page_id in range(40, 10, -1)
    ),
    (11, "http://hot.example/11", COMMON),
    (12, "http://hot.example/12", COMMON),
    (None, None, COMMON),
    (1, "http://a.example/", SHORT),
    (2, "http://a.example/", SHORT),
    (4, "http://b.example/", EXACTLY_100),
    (3, "http://b.example/", EXACTLY_100),
    *(
        (100 + i, f"http://odd.example/{i}", text)
        for i, text in enumerate(made_up.EDGE_CASE_TEXTS)
    ),
]


def expected_record(page_id, url, html):
    payload = (html or "").encode()
    canonical_id = min(
        other_id
        for other_id, _, other_html in PAGES
        if other_html == html and other_id is not None
    )
    is_revisit = len(payload) >= 100 and page_id != canonical_id
    record_type, refers_to = (
        ("revisit", canonical_id) if is_revisit else ("response", None)
    )
    return (
        page_id,
        url,
        record_type,
        refers_to,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        payload,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("web archives"))
    pages_df = made_up.with_conflicting_columns(
        create_local_df(spark, PAGES, SCHEMA), "digest", "payload", "original"
    )
    warc.write_archives(
        pages_df.repartition(2),
        output_dir,
        datetime(2020, 1, 2, tzinfo=UTC),
        file_bytes=4000,
    )
    return output_dir


def test_round_trip_preserves_every_page_and_payload(spark, folder):
    index_df = warc.read_index(spark, folder)
    records_df = warc.resolve_revisits(warc.read_records(index_df), index_df).drop(
        "file", "offset", "length"
    )
    assert made_up.to_sorted_tuples(records_df.collect()) == made_up.to_sorted_tuples(
        expected_record(*page) for page in PAGES
    )


def test_archives_are_standard_gzip_members_indexed_without_gaps(spark, folder):
    index_pdf = warc.read_index(spark, folder).toPandas()
    assert (
        sorted(set(index_pdf.file))
        == sorted(map(str, Path(folder, "archives").iterdir()))
        and index_pdf.file.nunique() > 2
    )
    records_by_id = {}
    for file, entries in index_pdf.sort_values("offset").groupby("file"):
        content = Path(file).read_bytes()
        assert [0, *entries.length.cumsum()] == [*entries.offset, len(content)]
        for entry in entries.itertuples():
            header, _, body = gzip.decompress(
                content[entry.offset : entry.offset + entry.length]
            ).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (
                version == "WARC/1.1" and fields["WARC-Date"] == "2020-01-02T00:00:00Z"
            )
            assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            assert fields["WARC-Payload-Digest"] == f"sha256:{entry.digest}"
            records_by_id[fields["WARC-Record-ID"]] = fields["WARC-Type"], fields.get(
                "WARC-Refers-To"
            )
    assert all(
        records_by_id[refers_to][0] == "response"
        for record_type, refers_to in records_by_id.values()
        if record_type == "revisit"
    )


def test_scanning_archives_rebuilds_same_index(spark, folder):
    index_df = warc.read_index(spark, folder)
    rebuilt_df = warc.index_archives(index_df.select("file").distinct())
    assert made_up.to_sorted_tuples(rebuilt_df.collect()) == made_up.to_sorted_tuples(
        index_df.collect()
    )


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    pages = [
        (
            page_id,
            f"http://x.example/a b\r\nWARC-Type: {page_id}",
            made_up.generate_text(page_id, 50),
        )
        for page_id in range(6)
    ]
    index_df = warc.write_archives(
        create_local_df(spark, pages, SCHEMA).coalesce(1), str(tmp_path)
    )
    corrupt_entry = index_df.where("page_id = 3").first()
    # The record is corrupted on purpose.
    with open(corrupt_entry.file, "r+b") as archive:
        archive.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        archive.write(b"\xff" * 8)
    actual = warc.read_records(index_df.where(col("page_id").isin(2, 4))).collect()
    assert [(row.page_id, row.payload.decode()) for row in actual] == [
        (2, pages[2][2]),
        (4, pages[4][2]),
    ]
    assert actual[0].url == "http://x.example/a%20b%0D%0AWARC-Type:%202"
    with pytest.raises(PythonException):
        warc.read_records(index_df).collect()
    with pytest.raises(FileExistsError):
        warc.write_archives(create_local_df(spark, pages, SCHEMA), str(tmp_path))


def test_coalesces_nearby_ranges_within_gap_and_size_limits():
    ranges = [
        ("a", 0, 10),
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 10),
        ("a", 41, 95),
        ("a", 136, 500),
        ("b", 636, 1),
    ]
    reads = list(warc.coalesce_ranges(ranges, max_gap=5, max_bytes=100))
    assert reads == [ranges[:3], ranges[3:4], ranges[4:5], ranges[5:6], ranges[6:]]


def test_truncated_archive_raises_error():
    member = warc_records.encode(
        1, "http://a.example/", b"text", "digest", None, "2020-01-02T00:00:00Z", 1
    )
    assert [
        entry[:2] for entry in warc_records.scan_records(io.BytesIO(member * 2))
    ] == [(0, len(member)), (len(member),) * 2]
    with pytest.raises(ValueError, match="ends within"):
        list(warc_records.scan_records(io.BytesIO(member + member[:-3])))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.read_records(
        warc.write_archives(create_local_df(spark, [], SCHEMA), str(tmp_path))
    ).isEmpty()
