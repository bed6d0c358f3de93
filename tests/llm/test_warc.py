import base64
import glob
import gzip
import hashlib

from quadforge.llm import jobs, warc

ROWS = "page_id bigint, url string, html string, digest string, value string"


def test_archives_are_read_back(spark, tmp_path):
    fake = warc.VERSION + "WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a", "<p>É</p>"), (2, None, None), (3, "http://b", "<p>É</p>"), (4, "u", "x" + fake + "y" + warc.VERSION),
             (5, "u", fake), (6, "u", "ends\r\n\r\n"), (7, "u", ""), (8, "u", warc.VERSION), (0, "u", "<p>É</p>")]
    pages += [(i, "u", f"page {i}") for i in range(20, 60)]
    df = spark.createDataFrame([(*p, "", "") for p in pages], ROWS).coalesce(2)
    got = {r.page_id: r for r in jobs.archived(df, str(tmp_path / "some")).collect()}
    first = {}
    for i, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", i)
    assert len(got) == len(pages)
    for i, _, html in pages:
        data = (html or "").encode()
        owner = first[html or ""]
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if owner == i else ("revisit", owner))
    payloads = {r.record_id: r.payload for r in warc.read_archives(spark, str(tmp_path / "some")).collect() if r.type == "response"}
    assert payloads == {f"<urn:page:{i}>": html for html, i in first.items()}
    assert gzip.open(glob.glob(str(tmp_path / "some" / "part*"))[0]).read().startswith(b"WARC/1.1\r\nWARC-Type: ")
    assert jobs.archived(df.limit(0), str(tmp_path / "none")).count() == 0
