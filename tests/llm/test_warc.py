"""Tests for WARC archives and seekable Zstandard files. All pages are synthetic."""

import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import xxhash
import zstandard

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, write_table
from tilth.llm.plans import read_table, warc_round_trip
from tilth.llm.plans_sql import WARC_ROUND_TRIP_SQL
from tilth.llm.seekable import FrameReader
from tilth.llm.warc import WarcArchive

_PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
_FORGED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)


def _write_pages(output_dir: Path, rows: list[tuple]) -> str:
    records = [dict(zip(_PAGES_SCHEMA.names, row)) for row in rows]
    return write_table(
        output_dir, "pages", pa.Table.from_pylist(records, _PAGES_SCHEMA)
    )


@pytest.fixture(scope="module")
def odd_pages(tmp_path_factory):
    payloads = [
        *EDGE_CASE_TEXTS,
        _FORGED_WARC_HEADER,
        generate_prose(300_000, 0),
        *(generate_prose(200, i) for i in range(40)),
    ]
    payloads += ["é" * 499 + "x"] * 2 + ["é" * 500] * 30
    rows = [(i, f"https://example.com/{i}", html) for i, html in enumerate(payloads)]
    rows += [
        rows[-1],
        rows[-2],
        (None, None, "é" * 500),
        (-1, f"https://example.com/{_FORGED_WARC_HEADER}", ""),
    ]
    return _write_pages(tmp_path_factory.mktemp("pages"), rows)


@pytest.fixture(scope="module")
def no_pages(tmp_path_factory):
    return _write_pages(tmp_path_factory.mktemp("pages"), [])


@pytest.fixture
def archive(spark, odd_pages, tmp_path):
    archive = WarcArchive(spark, str(tmp_path / "web archive"))
    archive.write(
        read_table(spark, odd_pages, "pages"), frame_bytes=4_000, bundle_bytes=4_000
    )
    return archive


@pytest.mark.parametrize("pages", ["medium_dir", "odd_pages", "no_pages"])
def test_round_trip_matches_reference_sql(large_scale, request, pages):
    pages_dir = request.getfixturevalue(pages)
    assert_same_rows(
        warc_round_trip(large_scale, pages_dir), run_sql(pages_dir, WARC_ROUND_TRIP_SQL)
    )


def test_round_trip_preserves_payloads(spark, archive, odd_pages):
    records = archive.read().collect()
    payloads = {record.record_id: record.payload for record in records}
    actual = Counter((r.page_id, payloads[r.refers_to or r.record_id]) for r in records)
    pages = read_table(spark, odd_pages, "pages").collect()
    assert actual == Counter(
        (page.page_id, (page.html or "").encode()) for page in pages
    )


def test_round_trip_preserves_page_html(spark, archive, odd_pages):
    pages = read_table(spark, odd_pages, "pages").collect()
    actual = Counter((page.page_id, page.html) for page in archive.pages().collect())
    assert actual == Counter((page.page_id, page.html or "") for page in pages)


def test_revisit_lookup_returns_html_of_referenced_response(spark, archive):
    revisit = (
        archive.read().where("record_type = 'revisit' AND page_id IS NULL").first()
    )
    lookup_df = archive.index().where(f"record_id = '{revisit.record_id}'")
    assert archive.pages(lookup_df).collect() == [
        (revisit.record_id, None, "about:blank", "é" * 500)
    ]
    assert archive.pages(lookup_df.limit(0)).isEmpty()


def test_reads_seek_table_with_checksums():
    contents = [b"first", b"", b"third" * 100]
    frames = [zstandard.compress(content) for content in contents]
    entries = [
        struct.pack(
            "<III", len(frame), len(content), xxhash.xxh64_intdigest(content) % 2**32
        )
        for frame, content in zip(frames, contents)
    ]
    seek_table = b"".join(
        [*entries, struct.pack("<IBI", len(frames), 0x80, 0x8F92EAB1)]
    )
    file_bytes = b"".join(
        [*frames, struct.pack("<II", 0x184D2A5E, len(seek_table)), seek_table]
    )
    reader = FrameReader(pa.BufferReader(file_bytes))
    assert [reader.read(frame) for frame in range(len(reader))] == contents


# Synthetic files, deliberately corrupted.
@pytest.mark.parametrize(
    "file",
    [b"", b"\x28\xb5", bytes(40), bytes(8) + struct.pack("<IBI", 99, 0, 0x8F92EAB1)],
    ids=["empty", "cut short", "no footer", "table too long"],
)
def test_missing_or_truncated_seek_table_is_rejected(file):
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(file))


def test_bundles_are_valid_zstandard_files_with_a_seek_table(archive, tmp_path):
    index = archive.index().collect()
    bundles = list(tmp_path.glob("*/bundles/*.warc.zst"))
    assert len(bundles) > 3
    for bundle in bundles:
        content = bundle.read_bytes()
        decompressed_sizes = Counter()
        for entry in index:
            if entry.bundle == bundle.name:
                decompressed_sizes[entry.frame] += entry.length
        assert (
            content[-9:]
            == struct.pack("<I", len(decompressed_sizes)) + b"\x00\xb1\xea\x92\x8f"
        )
        seek_table = struct.iter_unpack(
            "<II", content[-9 - 8 * len(decompressed_sizes) : -9]
        )
        assert {
            frame: size for frame, (_, size) in enumerate(seek_table)
        } == decompressed_sizes
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .read()
        )
        assert (
            decompressed.startswith(b"WARC/1.1\r\n")
            and len(decompressed) == decompressed_sizes.total()
        )


def test_lookup_reads_only_the_frame_containing_the_record(archive, tmp_path):
    entry = archive.index().where("frame > 0 AND offset > 0").first()
    [bundle] = tmp_path.glob(f"*/bundles/{entry.bundle}")
    # Deliberately corrupt the bundle's first frame.
    bundle.write_bytes(bytes(20) + bundle.read_bytes()[20:])
    lookup_df = archive.index().where(f"record_id = '{entry.record_id}'")
    assert {record.record_id for record in archive.read(lookup_df).collect()} == {
        entry.record_id
    }
    with pytest.raises(Exception, match="ZstdError"):
        archive.read().collect()


def test_orphan_bundle_from_failed_task_is_ignored(archive, tmp_path):
    (tmp_path / "web archive" / "bundles" / "unfinished.warc.zst").write_bytes(
        b"\x28\xb5"
    )
    assert archive.read().count() == archive.index().count()
