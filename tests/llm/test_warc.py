import hashlib

import pytest

from odd_rows import ODD_TEXTS
from tablewarden.llm.warc import chunked, read_archives, unchunk, write_archives

SCHEMA = "page_id long, url string, html string, type string"


def test_chunked_framing():
    for payload in (b"", b"a", b"\r\n0\r\n\r\n" * 999, bytes(range(256)) * 50):
        assert unchunk(chunked(payload, 100)) == payload
    with pytest.raises(ValueError):
        unchunk(chunked(b"abc" * 50)[:-9])


@pytest.mark.parametrize("segment_bytes", [50, 1 << 15])
def test_round_trip(spark, tmp_path, prose, segment_bytes):
    same, short = prose(40, 1), "short"
    pages = [(i, f"http://a.example/{i}\n", t, None) for i, t in enumerate([*ODD_TEXTS, same, short, same, short, "é" * 50, "é" * 50, prose(2000, 2)])]
    pages += [(None, None, same, "x"), (10, "http://b.example/", same, None), (None, None, "n" * 100, None), (None, None, "n" * 100, None)]
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), folder, segment_bytes)
    got = read_archives(spark, folder).collect()
    want = []
    for page_id, url, html, _ in pages:
        payload = (html or "").encode()
        ids = [p for p, _, h, _ in pages if p is not None and h == html]
        first = min(ids) if len(payload) >= 100 and ids and min(ids) != page_id else None
        want.append((page_id, url and url.replace("\n", "%0A"), "response" if first is None else "revisit", first, hashlib.sha256(payload).hexdigest(), len(payload), payload if first is None else None))
    plain = lambda rows: sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in rows), key=repr)
    assert plain(got) == plain(want)


def test_missing_segment_is_an_error(spark, tmp_path, prose, monkeypatch):
    from tablewarden.llm import warc

    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([(1, None, prose(100, 1), None)], SCHEMA), folder, 100)
    [name] = [p for p in (tmp_path / "archives").iterdir() if p.name.endswith(".gz")]
    with warc.gzip.open(name) as stream:
        records = list(warc.parse_records(stream))
    kind = lambda fields: {k: v for k, v in fields.items() if k not in ("WARC-Type", "Content-Length")}
    name.write_bytes(b"".join(warc.record_bytes(f["WARC-Type"], kind(f), block) for i, (f, block) in enumerate(records) if i != 2))
    (tmp_path / "archives" / f".{name.name}.crc").unlink(missing_ok=True)
    with pytest.raises(Exception, match="don't make a record"):
        read_archives(spark, folder).collect()


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).count() == 0
