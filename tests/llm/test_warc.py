"""Tests for reading and writing WARC archives. All pages and archive corruption are synthetic."""

import gzip
import hashlib
from pathlib import Path

import pytest

from forgelake.llm.queries import archived_pages
from forgelake.llm.warc import (
    ArchiveLayout,
    read_archive,
    resolve_revisits,
    write_archive,
)
from forgelake.sources import folders
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_df,
    prose,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = ArchiveLayout(range_bytes=40_000, file_bytes=6000)


def make_pages(count: int) -> list[tuple]:
    return [
        (page_id, f"http://host{page_id % 7}.example/{page_id}", prose(page_id, 100))
        for page_id in range(count)
    ]


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_edge_case_pages_round_trip(spark, tmp_path, without_broadcasts):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        prose(0, 100_000),
        *[prose(1, 300)] * 3,
    ]
    rows = [
        (page_id, f"http://é.example/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [
        (None, None, prose(1, 300)),
        (50, "http://a.example/\r\nWARC-Type: revisit", "x"),
    ]
    rows += [(51, "", "twice")] * 2
    write_archive(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA), "digest", "range"),
        str(tmp_path),
        SMALL_LAYOUT,
    )
    records = resolve_revisits(read_archive(spark, str(tmp_path)), "payload").collect()
    sanitized_urls = {
        None: "about:blank",
        50: "http://a.example/%0D%0AWARC-Type:%20revisit",
        51: "about:blank",
    }
    expected = (
        (page_id, sanitized_urls.get(page_id, url), (html or "").encode())
        for page_id, url, html in rows
    )
    assert sorted_rows(
        (record.page_id, record.url, record.payload) for record in records
    ) == sorted_rows(expected)
    revisits = {
        record.page_id: record.refers_to
        for record in records
        if record.record_type == "revisit"
    }
    assert revisits == {9: 11, 10: 11, None: 11}
    assert len({record.record_id for record in records}) == len(rows)


def test_files_are_sorted_size_limited_deterministic_and_listed_in_manifest(
    spark, tmp_path
):
    rows = make_pages(200)
    manifest = sorted(
        write_archive(
            make_df(spark, rows, PAGES_SCHEMA), f"{tmp_path}/one", SMALL_LAYOUT
        ).collect()
    )
    write_archive(
        make_df(spark, rows[::-1], PAGES_SCHEMA).repartition(7),
        f"{tmp_path}/other",
        SMALL_LAYOUT,
    )
    files = read_warc_files(tmp_path / "one")
    assert files == read_warc_files(tmp_path / "other")
    assert [(row.file, row.n_bytes, row.sha256) for row in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert 1 < len({name[:10] for name in files}) < len(files)
    assert max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    lines = b"".join(map(gzip.decompress, files.values())).decode().split("\r\n")
    assert [
        line.split()[1] for line in lines if line.startswith("WARC-Target-URI")
    ] == sorted(row[1] for row in rows)


def test_hot_url_is_distributed_across_range_partitions(spark, tmp_path):
    rows = [
        (page_id, "http://hot.example/", html) for page_id, _, html in make_pages(300)
    ]
    manifest = write_archive(
        make_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        ArchiveLayout(range_bytes=40_000),
    ).collect()
    assert max(row.n_records for row in manifest) < len(rows) / 3


def test_archive_is_visible_only_after_manifest_commit(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(folders, "move_into_place", lambda *args: 1 / 0)
        write_archive(
            make_df(spark, make_pages(100), PAGES_SCHEMA), str(tmp_path), SMALL_LAYOUT
        )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, str(tmp_path))
    write_archive(
        make_df(spark, make_pages(10), PAGES_SCHEMA), str(tmp_path), SMALL_LAYOUT
    )
    assert read_archive(spark, str(tmp_path)).count() == 10
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, make_pages(10), PAGES_SCHEMA), str(tmp_path))


def test_read_detects_truncated_and_corrupted_files(spark, tmp_path):
    write_archive(make_df(spark, make_pages(3), PAGES_SCHEMA), str(tmp_path))
    [(name, data)] = read_warc_files(tmp_path).items()
    for corrupted_data, message in (
        (data[:-9], "size that the manifest gives"),
        (data[:-8] + bytes(8), "CRC"),
    ):
        (tmp_path / name).write_bytes(corrupted_data)
        with pytest.raises(Exception, match=message):
            read_archive(spark, str(tmp_path)).collect()


def test_deduplicates_only_payloads_of_at_least_1000_bytes(spark, tmp_path):
    large_payload = "é" * 500
    small_payload = "x" * 999
    rows = [
        (1, "b", large_payload),
        (2, "a", large_payload),
        (3, "c", small_payload),
        (4, "d", small_payload),
    ]
    make_df(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    large_digest, small_digest = (
        hashlib.sha1(text.encode()).hexdigest()
        for text in (large_payload, small_payload)
    )
    assert sorted_rows(archived_pages(spark, str(tmp_path))) == [
        (1, 1000, large_digest, "revisit", 2),
        (2, 1000, large_digest, "response", None),
        (3, 999, small_digest, "response", None),
        (4, 999, small_digest, "response", None),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_archive(make_df(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    )
    assert read_archive(spark, str(tmp_path)).collect() == []
