"""Tests for WARC archives and fixity audits. All pages and corruption are synthetic."""

import gzip
import io
import shutil
import tracemalloc
from collections import Counter

import pytest

from tests.building import make_df
from tests.llm.corpus import prose
from tillcast.llm import fixity
from tillcast.llm.warc import read_archive, iter_records, write_archive

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = "2024-05-06T07:08:09Z"
FIRST = "00000-00000.warc.gz"
SECOND = "00000-00001.warc.gz"


def build_archive_trees(spark, archive_dir):
    return fixity.build_merkle_trees(
        read_archive(spark, str(archive_dir), with_bodies=False)
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(i, f"https://a.invalid/{i}", prose(i, 600)) for i in range(500)],
    )
    write_archive(pages.coalesce(1), str(archive_dir), CAPTURED_AT, file_bytes=300_000)
    return archive_dir


@pytest.fixture(scope="module")
def original(spark, archive):
    return build_archive_trees(spark, archive)


@pytest.fixture(scope="module")
def records(original):
    return (
        original.filter(f"level = 0 AND file = '{FIRST}'").orderBy("offset").collect()
    )


@pytest.fixture
def audit_of(spark, archive, original, tmp_path):
    """Return a function that copies the archive, mutates its first file and audits the replica."""

    def run_audit(mutate) -> fixity.AuditResult:
        replica = shutil.copytree(archive, tmp_path / "replica")
        (replica / FIRST).write_bytes(mutate(bytearray((archive / FIRST).read_bytes())))
        return fixity.audit_replica(original, build_archive_trees(spark, replica))

    return run_audit


def faults(audit) -> list[tuple]:
    return sorted((row.offset, row.status) for row in audit.faults.collect())


def test_edge_case_pages_round_trip(spark, tmp_path):
    embedded_header = "\r\n\r\nWARC/1.1\r\nWARC-Target-URI: fake\r\n\r\n"
    rows = [
        (1, "http://a.invalid/é", embedded_header),
        (None, None, None),
        (3, "u", prose(1, 200_000)),
    ]
    pages = make_df(
        spark, PAGES_SCHEMA, [*rows, rows[0], (4, "a\r\nb", "")]
    ).selectExpr("*", "1 AS record")
    archive_dir = tmp_path / "web [1] 100%"
    assert (
        write_archive(pages, str(archive_dir), CAPTURED_AT).groupBy().sum().first()[0]
        == 5
    )

    stored_rows = read_archive(spark, str(archive_dir)).collect()
    escaped_row = (4, "a%20%20b", "")
    expected = [
        (url, (html or "").encode()) for _, url, html in [*rows, rows[0], escaped_row]
    ]
    assert Counter((row.url, bytes(row.body)) for row in stored_rows) == Counter(
        expected
    )
    for row in stored_rows:
        member = gzip.decompress(
            (archive_dir / row.file).read_bytes()[row.offset :][: row.length]
        )
        assert member.endswith(
            b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(row.body), row.body)
        )
    with pytest.raises(FileExistsError):
        write_archive(pages, str(archive_dir), CAPTURED_AT)


@pytest.mark.parametrize("part_bytes", [97, 5_000])
def test_split_read_matches_whole_file_read(spark, tmp_path, part_bytes):
    members = [
        gzip.compress(b"WARC/1.1\r\n\r\n" + prose(i).encode()) for i in range(60)
    ]
    outer_member = gzip.compress(
        b"WARC/1.1\r\n\r\n" + b"".join(members[:30]), compresslevel=0
    )
    segments = [
        b"junk" * 50,
        *members[:20],
        outer_member,
        *members[20:40],
        bytes(12_000),
        *members[40:],
        b"cut",
    ]
    (tmp_path / FIRST).write_bytes(b"".join(segments))
    (tmp_path / SECOND).write_bytes(members[0])

    split_df = read_archive(spark, str(tmp_path), part_bytes=part_bytes)
    rows = split_df.orderBy("file", "offset").collect()
    assert [row.length for row in rows] == list(map(len, [*segments, members[0]]))
    assert (
        rows == read_archive(spark, str(tmp_path)).orderBy("file", "offset").collect()
    )
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 2


def test_large_record_is_hashed_in_bounded_memory():
    compressed = gzip.compress(b"WARC/1.1\r\n\r\n" + bytes(200 << 20), compresslevel=1)
    tracemalloc.start()
    try:
        [(_, length, _, content)] = iter_records(
            io.BytesIO(compressed), 0, len(compressed), whole=False
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        length == len(compressed) and content.startswith(b"WARC/") and peak < 40 << 20
    )


def test_identical_replica_matches_at_merkle_roots(original, audit_of):
    audit = audit_of(bytes)
    assert audit.mismatches.collect() == []
    report = fixity.build_record_report(original, audit).collect()
    assert Counter(row.status for row in report) == {"intact": 500}


@pytest.mark.parametrize(
    "within", [0, 5, 200, -1], ids=["magic", "unchecked time", "body", "size"]
)
def test_bit_flip_causes_one_mismatch_per_tree_level(audit_of, records, within):
    target = records[100]

    def flip_bit(data):
        data[target.offset + within % target.length] ^= 4
        return data

    audit = audit_of(flip_bit)
    assert sorted(row.level for row in audit.mismatches.collect()) == list(
        range(fixity.ROOT + 1)
    )
    [fault] = audit.faults.collect()
    assert fault == (
        FIRST,
        target.offset,
        target.length,
        target.record_id,
        target.url,
        "altered",
    )


def test_detects_zeroed_block_and_truncation(audit_of, records):
    start = records[7].offset + 9
    end = records[9].offset + 9
    truncate_at = records[-2].offset + 9
    audit = audit_of(
        lambda data: data[:start] + bytes(end - start) + data[end:truncate_at]
    )
    statuses = {7: "altered", 8: "missing", 9: "missing", -2: "altered", -1: "missing"}
    assert faults(audit) == [
        (records[i].offset, status) for i, status in statuses.items()
    ]


def test_records_after_deleted_record_are_reported_as_moved(audit_of, records):
    deleted = records[-3]
    audit = audit_of(
        lambda data: data[: deleted.offset]
        + data[deleted.offset + deleted.length :]
        + b"tail"
    )
    assert {status for _, status in faults(audit)} == {"missing", "moved", "extra"}
    assert [offset for offset, status in faults(audit) if status == "missing"] == [
        deleted.offset
    ]


def test_reports_missing_and_extra_files(spark, archive, original, tmp_path):
    shutil.copy(archive / FIRST, tmp_path / FIRST)
    shutil.copy(archive / SECOND, tmp_path / "renamed.warc.gz")
    audit = fixity.audit_replica(original, build_archive_trees(spark, tmp_path))
    report = fixity.build_record_report(original, audit)
    statuses = set(map(tuple, report.select("file", "status").collect()))
    expected_missing = {
        (file.name, "missing") for file in archive.glob("*.gz") if file.name != FIRST
    }
    assert statuses == {
        (FIRST, "intact"),
        ("renamed.warc.gz", "extra"),
        *expected_missing,
    }


def test_empty_archive_produces_empty_report(spark, tmp_path):
    assert write_archive(
        make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "new"), CAPTURED_AT
    ).isEmpty()
    empty_trees = build_archive_trees(spark, tmp_path / "new")
    assert (
        fixity.build_record_report(
            empty_trees, fixity.audit_replica(empty_trees, empty_trees)
        ).collect()
        == []
    )
