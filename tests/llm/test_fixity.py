"""Tests for WARC archives and fixity audits, using synthetic pages and simulated corruption."""

import gzip
import hashlib
from collections import Counter
from datetime import datetime
from itertools import accumulate
from pathlib import Path

import pytest

from linkreel.llm import fixity, warc
from tests.llm.corpora import random_text
from tests.support import multiset, make_df, rows

CAPTURED_AT = datetime(2024, 2, 1)
EDGE_CASE_PAGES = [
    (None, None, None),
    (-1, "https://a.example/line\r\nbreak", ""),
    (-2, "https://a.example/é", "<p>WARC/1.1\r\n\r\n😀\r\n\r\n"),
    *[(-3, "https://a.example/twice", "<p>twice</p>")] * 2,
    (-4, "https://a.example/long", random_text("long", 100_000, 10**6)),
]
PAGES = [
    *((n, f"https://a.example/{n}", random_text(n, 700, 10**6)) for n in range(300)),
    *EDGE_CASE_PAGES,
]


def make_pages_df(spark, pages):
    schema = "page_id long, url string, html string, archive int, content int"
    return make_df(spark, [(*page, 0, 0) for page in pages], schema).coalesce(1)


def build_merkle_tree(spark, folder: Path) -> fixity.MerkleTree:
    records = warc.split_records(warc.read_archives(spark, str(folder)))
    return fixity.MerkleTree.build(records, f"{folder}-tree")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("archives") / "original"
    warc.write_archives(
        warc.archive_pages(make_pages_df(spark, PAGES), CAPTURED_AT, 150_000), str(path)
    )
    return path


@pytest.fixture(scope="module")
def original(spark, folder) -> fixity.MerkleTree:
    return build_merkle_tree(spark, folder)


@pytest.fixture
def contents(folder) -> dict[str, bytearray]:
    return {
        path.name: bytearray(path.read_bytes())
        for path in sorted(folder.glob("*.warc.gz"))
    }


def build_replica_tree(
    spark, contents: dict[str, bytearray], folder: Path
) -> fixity.MerkleTree:
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return build_merkle_tree(spark, folder)


def test_pages_round_trip_as_independent_gzip_members(spark, folder, contents):
    archives = warc.read_archives(spark, str(folder))
    records = warc.split_records(archives, with_blocks=True).orderBy("offset").collect()
    assert Counter((r.target_uri, r.block.decode()) for r in records) == Counter(
        ((url or "about:blank").replace("\r\n", "%0D%0A"), html or "")
        for _, url, html in PAGES
    )
    for name, content in contents.items():
        file_records = [r for r in records if r.archive == name]
        assert [0, *accumulate(r.length for r in file_records)] == [
            *(r.offset for r in file_records),
            len(content),
        ]
        for record in file_records:
            member = content[record.offset : record.offset + record.length]
            header, body = gzip.decompress(member).split(b"\r\n\r\n", 1)
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and body == record.block + b"\r\n\r\n"
            )
            assert header.endswith(b"Content-Length: %d" % len(record.block))
            assert record.digest == hashlib.sha256(member).digest()


def test_writes_gzip_member_with_nonzero_last_byte(spark, tmp_path):
    member = gzip.compress(b"x" * (1 << 24))
    archives = make_df(
        spark, [("large.warc.gz", member)], "archive string, content binary"
    )
    warc.write_archives(archives, str(tmp_path))
    assert gzip.decompress((tmp_path / "large.warc.gz").read_bytes()) == b"x" * (
        1 << 24
    )


def test_identical_replica_has_same_root_and_no_findings(
    spark, original, contents, tmp_path
):
    replica = build_replica_tree(spark, contents, tmp_path / "replica")
    assert replica.root() == original.root() is not None
    assert fixity.audit(original, replica).collect() == []


def test_audit_locates_each_type_of_corruption(spark, original, contents, tmp_path):
    flipped, truncated, shifted, deleted, extended = list(contents)[:5]
    leaves = sorted(original.level(0).collect())
    offsets = {
        name: [r.position for r in leaves if r.archive == name] for name in contents
    }
    contents[flipped][offsets[flipped][7] + 200] ^= 1
    # The gzip header's MTIME field is not covered by the member's checksum.
    contents[flipped][offsets[flipped][30] + 4] ^= 1
    del contents[truncated][offsets[truncated][-2] + 50 :]
    del contents[shifted][offsets[shifted][-2] : offsets[shifted][-1]]
    del contents[deleted]
    contents[extended] += b"junk"

    findings = fixity.audit(
        original, build_replica_tree(spark, contents, tmp_path / "replica")
    )
    columns = ("archive", "finding", "offset", "replica_offset", "replica_readable")
    assert rows(findings, *columns) == multiset(
        (flipped, "altered", offsets[flipped][7], offsets[flipped][7], False),
        (flipped, "altered", offsets[flipped][30], offsets[flipped][30], True),
        (truncated, "altered", offsets[truncated][-2], offsets[truncated][-2], False),
        (truncated, "missing", offsets[truncated][-1], None, None),
        (shifted, "missing", offsets[shifted][-2], None, None),
        (shifted, "moved", offsets[shifted][-1], offsets[shifted][-2], True),
        *((deleted, "missing", offset, None, None) for offset in offsets[deleted]),
        (extended, "unexpected", None, len(contents[extended]) - 4, False),
    )
    assert (flipped, "https://a.example/7") in rows(findings, "archive", "target_uri")


def test_audit_traverses_only_mismatched_subtrees(
    spark, original, contents, tmp_path, monkeypatch
):
    compared_dfs, real_matching = [], fixity.matching

    def matching_spy(*args):
        compared_dfs.append(real_matching(*args))
        return compared_dfs[-1]

    monkeypatch.setattr(fixity, "matching", matching_spy)
    next(iter(contents.values()))[100] ^= 1
    assert (
        fixity.audit(
            original, build_replica_tree(spark, contents, tmp_path / "replica")
        ).count()
        == 1
    )
    assert compared_dfs[-1].count() < 2 * len(PAGES) / 10


def test_empty_replica_reports_all_records_missing(spark, original, tmp_path):
    warc.write_archives(
        warc.archive_pages(make_pages_df(spark, []), CAPTURED_AT),
        str(tmp_path / "empty"),
    )
    empty_tree = build_merkle_tree(spark, tmp_path / "empty")
    assert empty_tree.root() is None
    assert fixity.audit(empty_tree, empty_tree).collect() == []
    assert rows(fixity.audit(original, empty_tree), "finding") == {
        ("missing",): len(PAGES)
    }


@pytest.mark.parametrize("name", ["twice.warc.gz", None])
def test_duplicate_archive_does_not_mask_missing_record(spark, tmp_path, name):
    def build_tree(dir_name, archive_rows):
        archives = make_df(spark, archive_rows, "archive string, content binary")
        return fixity.MerkleTree.build(
            warc.split_records(archives), str(tmp_path / dir_name)
        )

    intact = gzip.compress(b"kept")
    missing = gzip.compress(b"lost")
    original = build_tree("original", [(name, intact + missing)] * 2)
    replica = build_tree("replica", [(name, intact)])
    findings = fixity.audit(original, replica)
    assert rows(findings, "archive", "finding", "offset") == multiset(
        (name, "missing", len(intact))
    )
