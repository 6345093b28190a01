"""Archives, URLs, preference pairs and neighbours on small made-up rows."""

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lapsekit.llm.nearest import nearest_neighbours
from lapsekit.llm.preference_format import format_pairs
from lapsekit.llm.url_filter import judge_urls
from lapsekit.llm.warc import field, payloads, read_warc, write_warc


def test_archives_are_a_round_trip(spark, tmp_path):
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc"
    # made up for the test: payloads that quote whole records, end in one, or hold only the mark
    html = ["<p>é</p>", None, "", record, f"a{record}\r\n\r\n{record}\r\n\r\n", "WARC/1.", "x WARC/1.0\r\n\r\n\r\n\r\n", "<p>é</p>", "y" * 300_000]
    pages = spark.createDataFrame([(k, f"http://a.b/{k} \n" if k else None, h, "x") for k, h in enumerate(html)], "page_id long, url string, html string, digest string")
    write_warc(pages.coalesce(2), f"{tmp_path}/w")
    write_warc(pages, f"{tmp_path}/shuffled", sent=0)
    texts = [sorted(r.value for r in spark.read.text(f"{tmp_path}/{name}").collect()) for name in ("w", "shuffled")]
    assert texts[0] == texts[1]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")  # so that tasks start within records
    try:
        found = {r.page_id: r for r in payloads(read_warc(spark, f"{tmp_path}/w")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    last = {h or "": k for k, h in enumerate(html)}
    assert sorted(found) == list(range(len(html)))
    for k, h in enumerate(html):
        data, own = (h or "").encode(), last[h or ""] == k
        assert found[k].payload_bytes == len(data)
        assert found[k].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (found[k].record_type, found[k].refers_to) == (("response", None) if own else ("revisit", last[h or ""]))
        assert found[k].payload is None or bytes(found[k].payload) == data


def test_addresses_may_hold_the_mark_of_archives(spark, tmp_path):
    # addresses made up for the test
    urls = ["http://a.b/1", "http://a.b/WARC/1.1/x", "http://a.b/WARC/1.WARC/1.0?WARC/1.", "WARC/1.", "http://a.b/2"]
    pages = spark.createDataFrame([(k, u, f"<p>{k}</p>" * 9) for k, u in enumerate(urls)], "page_id long, url string, html string")
    write_warc(pages.coalesce(1), f"{tmp_path}/w")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("70", "333", "100000"):  # the smallest cut headers too
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            records = read_warc(spark, f"{tmp_path}/w")
            assert sorted(r.url for r in records.select(field("header", "WARC-Target-URI").alias("url")).collect()) == sorted(urls)
            assert sorted((r.page_id, bytes(r.payload).decode()) for r in payloads(records).collect()) == [(k, f"<p>{k}</p>" * 9) for k in range(len(urls))]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_pages_without_an_id_are_kept(spark, tmp_path):
    rows = [(1, "u", "a"), (None, "u", "b"), (None, None, "c"), (2, "u", "d"), (None, "u", "d"), (None, "u", "c"), (3, "u", "e")]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/w")
    found = [(r.page_id, r.refers_to, r.payload and bytes(r.payload).decode()) for r in payloads(read_warc(spark, f"{tmp_path}/w")).collect()]
    assert sorted(found, key=str) == sorted([(1, None, "a"), (None, None, "b"), (None, None, "c"), (2, None, "d"), (None, 2, None), (None, None, "c"), (3, None, "e")], key=str)


def test_urls(spark):
    good, bad = "https://www.garden{}.com/flowers/{}", "http://example.com/en/zzqx{}-{}"
    urls = [u.format(k, k * 7) for k in range(30) for u in (good, bad)]
    odd = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/a?b#c", "http://a.com?x", "http://xnet/es/", "http://a.net/es/"]
    new = ["https://www.garden.org/flowers/5", "http://zzqx.org/en/zzqx5-9"]
    rows = list(enumerate(urls + odd + new))
    found = [r for r in sorted(judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect())]
    n = len(urls)
    assert {(r.rule, r.verdict) for r in found[:n]} == {("com/", "allow"), ("example.com/en/", "block")}
    assert [(r.host, r.path, r.rule) for r in found[n : n + len(odd)]] == [
        ("", "", None), ("", "", None), ("", "", None), ("", "", None), ("www.example.com", "/en/a", "www.example.com/en/"),
        ("a.com", "", None), ("xnet", "/es/", None), ("a.net", "/es/", "net/es/")]
    assert [r.verdict for r in found[-2:]] == ["allow", "block"]


def test_preference_pairs(spark):
    # chat turns made up for the test
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", None), (2, 0, "user", "same"), (3, 0, "user", "alone"), (1, 0, "user", "hi")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (2, 0, "user", "same"), (None, 0, "user", "x")]
    frame = lambda rows: spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = [tuple(r)[1:] for r in sorted(format_pairs(frame(chosen), frame(rejected)).collect(), key=lambda r: r.turn)]
    turn = lambda role, text: f"<|{role}|>\n{text}<|end|>\n"
    assert found == [(0, "prompt", turn("user", "hi"), None, None, False, False),
                     (1, "completion", None, turn("assistant", "yes"), turn("assistant", "no"), True, True),
                     (2, "completion", None, turn("user", ""), None, False, False)]


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3_000, 16)).astype(np.float32)
    points[1_000:2_000] = points[0]  # a vector that a third of all rows hold
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(5_000, None), (5_100, [0.0] * 16), (5_200, [float("nan")] * 16), (5_300, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3_000, 100))
    hits = 0
    for q, own in found.items():
        far = np.sqrt(((points.astype(float) - points[q]) ** 2).sum(1))
        order = [k for k in np.lexsort((np.arange(3_000), far)) if k != q][:10]
        hits += len(set(order) & {k for k, _ in own})
        assert len(own) == 10 and np.allclose([s for _, s in own], far[[k for k, _ in own]])
    assert hits >= 0.9 * 10 * len(found)
    assert [r.vec_id for r in nearest_neighbours(vectors.where("vec_id < 3"), F.col("vec_id") == 0).orderBy("rank").collect()] in ([1, 2], [2, 1])
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_neighbours_in_a_table_of_many_lists(spark, tmp_path):
    n, rng = 100_000, np.random.default_rng(4)
    points = rng.normal(size=(n, 64)).astype(np.float32)  # all directions alike
    points /= np.linalg.norm(points, axis=1)[:, None]
    vectors = pa.FixedSizeListArray.from_arrays(points.ravel(), 64).cast(pa.list_(pa.float32()))
    pq.write_table(pa.table({"vec_id": np.arange(n), "embedding": vectors}), f"{tmp_path}/v.parquet", row_group_size=10_000)
    table = spark.read.parquet(f"{tmp_path}/v.parquet").repartition(8)
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, F.col("vec_id") % 1_000 == 0).collect()}
    asked = np.arange(0, n, 1_000)
    near = np.argsort(-points[asked] @ points.T, axis=1)[:, 1:11]
    assert sum((int(q), int(v)) in found for q, own in zip(asked, near) for v in own) >= 0.9 * near.size
