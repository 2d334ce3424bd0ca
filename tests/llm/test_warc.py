import base64
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from examlens.llm import warc
from examlens.session import scratch_path

# Made-up archives of both versions.
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAGES = {"http://a/1": b"<p>one</p>", "http://a/2 with blank": b"", "http://a/3": "é\r\n\r\nWARC/1.1\r\n\r\n".encode(),
         "http://a/4": b"\xff\xfe\x00 latin", "http://a/5": b"<p>one</p>", "http://a/6": b"x" * 300_000}


def arc(version):
    block = f"{version} 0 Test\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    out = f"filedesc://t.arc 0.0.0.0 20010203040506 text/plain {len(block)}\n".encode() + block + b"\n"
    for url, page in PAGES.items():
        body = HTTP + page
        more = "" if version == 1 else " 200 - - 0 t.arc"
        out += f"{url} 10.0.0.1 20010203040506 text/html{more} {len(body)}\n".encode() + body + b"\n"
    more = "" if version == 1 else " 200 - - 0 t.arc"
    return out + f"http://a/dns 10.0.0.1 2001 text/dns{more} 3\nabc\nnot a header line\n".encode()


@pytest.mark.parametrize("version", [1, 2])
def test_pages_survive_the_conversion(spark, tmp_path, version):
    (tmp_path / "one.arc").write_bytes(arc(version))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(b""))
    path = scratch_path(spark, "warc")
    warc.convert_arc(spark, str(tmp_path), path, preference=F.col("target_uri"))
    got = {r.target_uri: r for r in warc.read_warc(spark, path).collect()}
    assert got.keys() == PAGES.keys() | {"http://a/dns"}
    for url, page in PAGES.items():
        r = got[url]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(page).digest()).decode()
        assert (r.payload_bytes, r.date) == (len(page), "2001-02-03T04:05:06Z")
        if url == "http://a/1":
            assert (r.record_type, r.payload, r.refers_to_uri, r.refers_to) == ("revisit", None, "http://a/5", got["http://a/5"].record_id)
        else:
            assert (r.record_type, r.payload, r.refers_to) == ("response", page, None)
    assert (got["http://a/dns"].record_type, got["http://a/dns"].payload) == ("resource", b"abc")
    assert got["http://a/dns"].date == "2001-01-01T00:00:00Z"
    files = [os.path.join(d, f) for d, _, fs in os.walk(path.removeprefix("file:")) for f in fs if f.endswith(".gz")]
    assert all(gzip.open(f).read().endswith(b"\r\n\r\n") for f in files if os.path.getsize(f) > 40)


def test_short_payloads_are_not_revisits(spark, tmp_path):
    (tmp_path / "one.arc").write_bytes(arc(1))
    records = warc.read_arc(spark, str(tmp_path))
    assert warc.repeated_payloads(records, F.col("target_uri"), min_bytes=11).count() == 0
