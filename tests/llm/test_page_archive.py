import gzip
import hashlib
import io
import random
import subprocess
from collections import Counter
from pathlib import Path

import pytest
from conftest import data_dir

from custodia.llm import page_archive as pa


def expected(rows):
    """``page_id, size, digest, type, refers_to`` of each page, straight from the definition."""
    payloads = [(i, (html or "").encode()) for i, html in rows]
    top = {}
    for i, p in payloads:
        if len(p) >= 1000 and i is not None:
            top[p] = max(i, top.get(p, i))
    return Counter((i, len(p), hashlib.sha1(p).hexdigest(), *(("revisit", top[p]) if top.get(p, i) != i else ("response", None)))
                   for i, p in payloads)


def made_pages():
    """Made-up pages: copies on both sides of the size limit, odd urls, pages without text, a very long one."""
    rng = random.Random(3)
    noise = "".join(rng.choices("abcdefghij <>\r\näß語", k=200_000))
    long, short = "<p>é</p>\r\n\r\n" * 100, "x" * 999
    html = [long, short, None, "", "WARC/1.1\r\n\r\n", noise, long + " ", short, long, "y" * 1000, "y" * 1000, noise[:5000]]
    url = ["http://a.example/ä b", None, "", "no\r\nWARC-Type: none", "http://b.example/?q=%20#x"]
    rows = [(i, url[i % 5], html[i % 12], "extra") for i in range(-2, 40)]
    return [*rows, rows[4], rows[10], (None, None, long, ""), (None, None, "z" * 2000, "")]


def test_pages_come_back_whole(spark, scratch):
    rows = made_pages()
    pa.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3), f"{scratch}/archive")
    for size in (700, 1 << 20):
        got = pa.read_archive(spark, f"{scratch}/archive", size).collect()
        number = {r.record_id: r.record_id[10:-1] for r in got}
        assert Counter((int(number[r.record_id]) if number[r.record_id] else None, r.payload_bytes, r.digest, r.record_type,
                        int(r.refers_to[10:-1]) if r.refers_to else None) for r in got) == expected([(r[0], r[2]) for r in rows])
        stored = {r.digest: r.payload for r in got if r.record_type == "response"}
        assert all(stored[r.digest] == stored[hashlib.sha1(stored[r.digest]).hexdigest()] for r in got)
        assert all(r.url is None or "\n" not in r.url for r in got)
    for file in Path(f"{scratch}/archive").glob("part-*"):  # other tools read the files as well
        assert subprocess.run(["gzip", "-dc"], stdin=file.open(), capture_output=True).stdout.count(b"WARC-Record-ID") == \
            sum(r.path.endswith(file.name) for r in got)


def test_each_record_belongs_to_the_range_it_starts_in():
    """Made-up members: plain records, one that isn't WARC, magic numbers between members, a record cut off."""
    def record(text):
        return gzip.compress(f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n".encode(), mtime=0)
    parts = [record("one"), pa.MAGIC, record("two" * 9000), gzip.compress(b"no record"), record(""), b"\x1f\x8b", record("last"), record("cut" * 99)[:-9]]
    data, starts = b"".join(parts), [sum(map(len, parts[:k])) for k in (0, 2, 4, 6, 7)]
    whole = list(pa.range_records(io.BytesIO(data), 0, len(data)))
    assert [r[0] for r in whole] == starts and [r[1] for r in whole] == ["resource"] * 4 + ["damaged"]
    assert [r[-1] for r in whole[:4]] == [b"one", b"two" * 9000, b"", b"last"]
    for size in (1, 2, 7, 50, 131):
        assert [r for a in range(0, len(data), size) for r in pa.range_records(io.BytesIO(data), a, min(len(data), a + size))] == whole


def test_large_members_end_with_a_zero_byte(spark, scratch):
    html = "0123456789abcdef" * (1 << 20) + "x"
    pa.write_archive(spark.createDataFrame([(1, "u", html), (2, "u", "small")], "page_id long, url string, html string").coalesce(1), f"{scratch}/a")
    assert {r.record_id: r.payload_bytes for r in pa.read_archive(spark, f"{scratch}/a").collect()} == {"<urn:page:1>": len(html), "<urn:page:2>": 5}


def test_empty_table(spark, scratch):
    pa.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/a")
    assert pa.read_archive(spark, f"{scratch}/a").count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_pages(spark, tables):
    rows = spark.read.parquet(f"{data_dir(tables)}/pages.parquet").select("page_id", "html").collect()
    assert Counter(tuple(r) for r in pa.archived_pages(spark, data_dir(tables)).collect()) == expected(rows)
