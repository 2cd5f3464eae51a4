"""WARC archives: round trips through the index, on pages made up for the tests."""

import gzip
import random
from pathlib import Path

import pytest

from refundlens.llm import warc

SCHEMA = "page_id long, url string, html string, key string"


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(7)
    html = ["<p>same</p>", "", None, "é" * 9, "x" * 300_000, "<p>\r\n\r\nWARC/1.1</p>"] + [f"<p>{k}</p>" for k in range(40)]
    urls = ["http://Hot.example.org/a?b#c", None, "", "no address", "https://example.com", "https://example.com/ü x\n"] + [f"http://h{k}.net/{k}" for k in range(50)]
    rows = [(k, rng.choice(urls[:1] * 30 + urls), rng.choice(html), "other") for k in range(400)]
    return rows + [rows[0], (None, urls[0], "<p>no id</p>", None), (None, urls[0], "<p>same</p>", None)]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc, "BLOCK_LINES", 7)
        return warc.write_archive(spark.createDataFrame(pages, SCHEMA), f"{tmp_path_factory.mktemp('warc')}/new")


def test_all_pages_come_back(spark, pages, archive):
    got = warc.read_captures(archive, spark.createDataFrame(pages, SCHEMA)).collect()
    payload = {}
    for page, _, html, _ in pages:
        if page is not None:
            payload.setdefault(html or "", set()).add(page)
    expected = []
    for page, _, html, _ in pages:
        body = (html or "").encode()
        first = min(payload.get(html or "", {page}) if page is None else payload[html or ""], key=lambda x: -1 if x is None else x)
        revisit = first != page
        expected.append((page, len(body), warc.sha1_base32(body), "revisit" if revisit else "response", first if revisit else None, None if revisit else body))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    assert sorted([tuple(bytes(r[c]) if isinstance(r[c], bytearray) else r[c] for c in columns) for r in got], key=str) == sorted(expected, key=str)


def test_lookup_reads_only_the_wanted_address(spark, pages, archive):
    wanted = spark.createDataFrame([("http://hot.example.org/a?b",), ("http://h3.net/3",), ("http://h3.net/3",), ("http://unknown.net/",)], "url string")
    got = warc.read_captures(archive, wanted).collect()
    assert sorted((r.page_id is None, r.page_id or 0) for r in got) == sorted(
        (p is None, p or 0) for p, url, *_ in pages if url in ("http://Hot.example.org/a?b#c", "http://h3.net/3"))


def test_files_are_valid_gzip_members(archive):
    files = list(Path(archive.folder, "warc").iterdir())
    assert files and all(gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for f in files)


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert warc.read_captures(warc.write_archive(none, f"{tmp_path}/new"), none).count() == 0
