"""Archives: what is read back is what was written, also from archives made elsewhere."""

import gzip

import pytest

from tests.llm.rows import ODD_TEXTS
from vintagekit.llm import warc


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, path string, number int")


def read_back(df, **options):
    return warc.read_archives(warc.normalise_archives(warc.write_archives(df, **options))).collect()


def test_round_trip_with_revisits(spark):
    rows = [(i, None if i == 3 else f"http://a.example/é {i}\r\nX: y", t) for i, t in enumerate(ODD_TEXTS)]
    got = {r.page_id: r for r in read_back(pages(spark, rows))}
    assert len(got) == len(rows)
    for i, _, text in rows:
        data = (text or "").encode()
        first = next(j for j, _, t in rows if (t or "") == (text or ""))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), warc.payload_digest(data))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))


def test_small_payloads_null_and_repeated_ids(spark):
    df = pages(spark, [(1, "u", "ab"), (2, "u", "ab"), (None, "u", "long text"), (5, "u", "long text"), (5, "u", "long text"), (None, "u", "alone")])
    got = sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in read_back(df, revisit_bytes=3))
    assert got == [(0, "response", 0), (0, "revisit", 5), (1, "response", 0), (2, "response", 0), (5, "response", 0), (5, "response", 0)]
    assert read_back(df.limit(0)) == []


def test_every_record_is_a_member_of_its_own(tmp_path):
    records = [warc.record(i, "http://a.example/", b"\r\n\r\n" * i * 300_000, None, "2020-01-01T00:00:00Z") for i in range(3)]
    whole, target = f"{tmp_path}/whole.warc.gz", f"{tmp_path}/members.warc.gz"
    with open(whole, "wb") as f:
        f.write(gzip.compress(records[0] + records[1]) + gzip.compress(records[2]))
    assert warc.normalise_archive(whole, target) == 3
    with open(target, "rb") as f:
        assert gzip.decompress(f.read()) == b"".join(records)
    with open(whole, "wb") as f:
        f.write(gzip.compress(records[1][:-50]))
    with pytest.raises(ValueError):
        warc.normalise_archive(whole, target + "2")
