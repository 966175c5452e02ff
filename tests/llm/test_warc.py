"""Tests for WARC reading and writing. All data is synthetic and any corruption is deliberate."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from cardsieve.errors import JobError
from cardsieve.llm import warc
from cardsieve.llm.warc_format import (
    CorruptRange,
    ReadAheadFile,
    WarcRecord,
    gzip_member,
    serialize_record,
    recover_records,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import compute_roc_auc, frame, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def build_warc_record(page_id: int) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{page_id}>",
        "WARC-Date": "x",
    }
    return serialize_record(
        headers | {"Page-ID": page_id}, generate_text(50, page_id).encode()
    )


def scan_archive(
    archive: bytes, max_bytes: int = 1 << 20
) -> tuple[list[int], list[CorruptRange]]:
    results = list(recover_records(pa.BufferReader(archive), max_bytes))
    page_ids = [
        int(item.headers["page-id"]) for item in results if isinstance(item, WarcRecord)
    ]
    return page_ids, [item for item in results if isinstance(item, CorruptRange)]


def corrupt_byte(content: bytes, offset: int) -> bytes:
    corrupted = bytearray(content)
    corrupted[offset] ^= 1
    return bytes(corrupted)


@pytest.mark.parametrize(
    ("pack", "damaged", "reason"),
    [
        (bytes, corrupt_byte(build_warc_record(1), -20), "block digest mismatch"),
        (bytes, build_warc_record(1)[:-30], "wrong content length"),
        (bytes, build_warc_record(1)[:50], "malformed header"),
        (
            bytes,
            build_warc_record(1).replace(b"Length: ", b"Length: 99999"),
            "wrong content length",
        ),
        (
            bytes,
            build_warc_record(1).replace(b"Length: ", b"Length: -"),
            "malformed header",
        ),
        (
            bytes,
            bytes(50_000) + b"WARC/1.1\r\nfalse start\x1f\x8b\x08",
            "no version line",
        ),
        (
            gzip_member,
            corrupt_byte(gzip_member(build_warc_record(1)), -6),
            "corrupt gzip member",
        ),
        (
            gzip_member,
            gzip_member(corrupt_byte(build_warc_record(1), -20)),
            "block digest mismatch",
        ),
        (gzip_member, gzip_member(bytes(3 << 20)), "record too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_covers_exactly_the_damaged_bytes(pack, damaged, reason):
    first_record = pack(build_warc_record(0))
    page_ids, corrupt_ranges = scan_archive(
        first_record + damaged + pack(build_warc_record(2)) + pack(build_warc_record(3))
    )
    assert page_ids == [0, 2, 3]
    assert corrupt_ranges == [
        CorruptRange(len(first_record), len(first_record) + len(damaged), reason)
    ]


@pytest.mark.parametrize("pack", [bytes, gzip_member])
def test_recovers_all_intact_records_after_random_corruption(pack):
    rng = random.Random(1)
    for _ in range(200):
        records, corrupt_ids = [
            pack(build_warc_record(page_id)) for page_id in range(8)
        ], rng.sample(range(8), 3)
        for page_id in corrupt_ids:
            truncate_at = rng.randrange(1, len(records[page_id]) - 8)
            records[page_id] = records[page_id][:truncate_at] + rng.randbytes(
                rng.choice([0, 5, 300])
            )
        results = list(
            recover_records(pa.BufferReader(archive := b"".join(records)), 1 << 20)
        )
        assert scan_archive(archive)[0] == [
            page_id for page_id in range(8) if page_id not in corrupt_ids
        ]
        assert [0, *(item.end for item in results)] == [
            *(item.start for item in results),
            len(archive),
        ]


def test_handles_multi_record_gzip_member_and_empty_file():
    assert scan_archive(gzip.compress(build_warc_record(0) + build_warc_record(1))) == (
        [0, 1],
        [],
    )
    assert scan_archive(b"") == ([], [])


def test_size_limit_applies_per_record_not_per_gzip_member():
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "x",
    }
    rng = random.Random(3)
    records = [
        serialize_record(headers | {"Page-ID": n}, rng.randbytes(30_000))
        for n in range(400)
    ]
    assert scan_archive(
        gzip_member(b"".join(records)) + gzip_member(build_warc_record(400))
    ) == (list(range(401)), [])
    records[200] = serialize_record(headers, bytes(6 << 20))
    member = gzip_member(b"".join(records))
    expected_ids = [n for n in range(400) if n != 200]
    assert scan_archive(member) == (
        expected_ids,
        [CorruptRange(0, len(member), "record too large")],
    )
    assert (
        scan_archive(corrupt_byte(gzip_member(build_warc_record(0) * 5000), -6))[0]
        == []
    )


@pytest.mark.parametrize("pack", [bytes, gzip_member])
def test_read_ahead_returns_same_records_with_fewer_requests(pack):
    class CountingReader(pa.BufferReader):
        requests = 0

        def read_at(self, nbytes, offset):
            self.requests += 1
            return super().read_at(nbytes, offset)

    rng = random.Random(2)
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "x",
    }
    sizes = [*rng.choices(range(40_000), k=500), 5 << 20, 10]
    records = [pack(serialize_record(headers, rng.randbytes(size))) for size in sizes]
    records[200] = records[200][:-40]
    direct = CountingReader(b"".join(records))
    buffered = CountingReader(b"".join(records))
    assert list(recover_records(ReadAheadFile(buffered), 8 << 20)) == list(
        recover_records(direct, 8 << 20)
    )
    assert buffered.requests < 15 and direct.requests > 1000


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path, either_plan):
    nested_record = build_warc_record(7).decode()
    pages = [
        (5, "http://a.example/", "<p>é</p>"),
        (3, "http://b.example/ x\r\nWARC-Type: forged", "<p>é</p>"),
        (9, None, None),
        (10, "", ""),
        (11, "http://c.example/" + "u" * 100_000, generate_text(400_000, 1)),
        (12, "http://d.example/", nested_record),
        (12, "http://d.example/", nested_record),
        (13, "http://e.example/", nested_record),
        (None, "http://f.example/", "<p>é</p>"),
        *((100 + n, "http://hot.example/", "same") for n in range(300)),
    ]
    rows = [dict(zip(("page_id", "url", "html"), page)) for page in pages]
    pages_df = with_conflicting_columns(frame(spark, rows, PAGE_SCHEMA).repartition(4))
    archive_dir = str(tmp_path / "new archives")
    written_archives = collect_rows(warc.write_archives(pages_df, archive_dir))
    assert sum(archive["records"] for archive in written_archives) == len(pages)

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        canonical_id = min(
            i
            for i, _, other_html in pages
            if i is not None and (other_html or "") == (html or "")
        )
        is_revisit = page_id is not None and canonical_id < page_id
        return {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": canonical_id if is_revisit else None,
        }

    for stream in (True, False):
        index_df = warc.build_page_index(
            warc.scan_archives(spark, archive_dir, stream=stream)
        )
        compute_roc_auc(
            index_df.drop("url"), [build_expected_row(i, html) for i, _, html in pages]
        )
    assert warc.get_corrupt_ranges(warc.scan_archives(spark, archive_dir)).isEmpty()
    with pytest.raises(JobError, match="exists already"):
        warc.write_archives(pages_df, archive_dir)


def test_scan_recovers_records_and_reports_corrupt_ranges(spark, tmp_path):
    members = [gzip_member(build_warc_record(page_id)) for page_id in range(3)]
    (tmp_path / "a.warc.gz").write_bytes(members[0] + members[1] + members[2][:-9])
    (tmp_path / "b.warc").write_bytes(b"junk" + build_warc_record(4))
    scanned_df = warc.scan_archives(spark, str(tmp_path))
    assert sorted(
        row["page_id"] for row in collect_rows(warc.build_page_index(scanned_df))
    ) == [0, 1, 4]
    corrupt_ranges = {
        (row.archive.split("/")[-1], *row[1:])
        for row in warc.get_corrupt_ranges(scanned_df).collect()
    }
    start = len(members[0] + members[1])
    assert corrupt_ranges == {
        ("a.warc.gz", start, start + len(members[2]) - 9, "truncated gzip member"),
        ("b.warc", 0, 4, "no version line"),
    }


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    assert warc.write_archives(frame(spark, [], PAGE_SCHEMA), archive_dir).isEmpty()
    assert warc.build_page_index(warc.scan_archives(spark, archive_dir)).isEmpty()
