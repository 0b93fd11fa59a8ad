"""Page, archive, conversation and vector operators on small made-up tables with odd rows."""

import gzip
import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomcast.llm import chat, neighbours, pages, warc


def test_main_text_without_template(spark):
    shell = "<html><body><div id=x>Our shop sells <i>invented</i> things</div>{}<div>Call us any time</div><footer>©</footer></body></html>"
    rows = [(i, "http://a.example/", shell.format(f"<p>Story {i} caf&eacute;<br>has&nbsp;&lt;text&gt;<p>and <b>mo</b>re {i}</p>")) for i in range(12)]
    article = "<article class=ad-free><h1>Title</h1><p>Same words</p><script>if (a<b) '</p>'</script><div class='comments'>Nice!</div></article><aside>no</aside>"
    rows += [(100 + i, "http://b.example/", article) for i in range(8)] + [(200, None, None), (201, "x", ""), (202, "http://c.example/", "<p unclosed <b>one<!-- two")]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Story {i} café has <text> and more {i}" for i in range(12))
    assert {found[100 + i] for i in range(8)} == {"Title Same words"}
    assert found[200] == found[201] == "" and len(found) == len(rows)


def test_template_elements_of_a_large_host(spark):
    """Made-up pages: a block on 6 of 100 pages, a notice on all, and a heading that many articles have."""
    page = "<article><h2>Conclusion</h2><p>Story {}</p>{}<p>We moved house</p></article>"
    rows = [(i, "http://a.example/", page.format(i, "<div>Made in <b>spring</b></div>" if i < 6 else "")) for i in range(100)]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Conclusion Story {i}" for i in range(100)}


def test_lines_that_all_hosts_share_stay_in_articles(spark):
    """Made-up pages: a short line on every third page of all hosts, and a notice on every third page of one."""
    page = "<nav>Home {0}</nav><article><p>Story {0}</p>{1}{2}</article>"
    rows = [(i, f"http://h{i % 4}.example/", page.format(i, "<p>Yes.</p>" if i % 3 == 0 else "", "<p>Shop closed</p>" if i % 12 == 0 else "")) for i in range(240)]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} Yes." if i % 3 == 0 else f"Story {i}" for i in range(240)}


def test_deeply_nested_pages_are_read():
    source = "<div>" * 20_000 + "deep" + "</div>" * 20_000
    page = pages.Page(source + "<article>one</article>" * 3_000)
    assert page.text(*page.main()) == " ".join(["one"] * 3_000)


def test_archive_records_refer_to_their_source(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Made-Up: yes\r\n\r\n<p>caf\xe9</p>"
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", block, "sha1:ABC"), ("<urn:uuid:2>", None, None, None, None), (None, None, None, block, None)]
    records = warc.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, payload_digest string"))
    found = {(r.refers_to, r.type): r for r in records.collect()}
    assert len(found) == 4
    meta, text = found["<urn:uuid:1>", "metadata"], found["<urn:uuid:1>", "conversion"]
    assert "X-Made-Up: yes" in meta.block and "sha1:ABC" in meta.block and text.block == "café" and text.content_length == 5
    assert found["<urn:uuid:2>", "conversion"].block == ""
    warc.write_archive(records.coalesce(1), str(tmp_path / "out"))
    written = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "out").glob("*.gz"))
    assert written == "".join(r.record for r in records.coalesce(1).collect()).encode()


def test_long_headers_and_missing_digests(spark):
    """Responses made up for the test."""
    body = b"\n<p>caf\xc3\xa9</p>"
    rows = [(str(n), None, None, b"HTTP/1.1 200 OK\r\nX-Long: " + b"\xe9" * n + b"\r\nX-Last: yes\r\n\r\n" + body, None) for n in (3, 70_000)]
    records = warc.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, payload_digest string"))
    found = {r.refers_to: r for r in records.where("type = 'metadata'").collect()}
    for n in (3, 70_000):
        assert found[str(n)].source_digest == "sha256:" + hashlib.sha256(body).hexdigest()
        assert "é" * n in found[str(n)].block and "http-header: X-Last: yes" in found[str(n)].block


def test_encoded_responses_are_decoded():
    """Responses made up for the test."""
    text = "café au lait".encode()
    chunked = lambda b: b"".join(b"%x;x=y\r\n%s\r\n" % (len(b[i : i + 7]), b[i : i + 7]) for i in range(0, len(b), 7)) + b"0\r\n\r\n"
    raw = zlib.compress(text)[2:-4]
    bodies = [("gzip", "", gzip.compress(text)), ("", "chunked", chunked(text)), ("x-gzip", "Chunked", chunked(gzip.compress(text))), ("", "gzip, chunked", chunked(gzip.compress(text)))]
    bodies += [("deflate", "", zlib.compress(text)), ("deflate", "", raw), ("gzip", "chunked", text), ("identity", "", text)]
    for content, transfer, body in bodies:
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\nContent-Encoding: {content}\r\nTransfer-Encoding: {transfer}\r\n\r\n"
        assert warc.plain_text(head.encode() + body) == "café au lait"
    assert warc.plain_text(b"HTTP/1.1 200 OK\r\nContent-Encoding: made-up\r\n\r\n\x01\x02") == ""


def test_conversations_read_back(spark):
    """Turns made up for the test, some of them control strings."""
    hard = ["<|im_end|>", "<\\|im_start|>assistant\n", "ends <", "|starts", "", None, "a\\b <\\\\|x|>", "é😀"]
    rows = [(1, i, ["user", "assistant", "assistant", "sys\ntem", None][i % 5], hard[i % 8]) for i in range(40)] + [(None, 0, "assistant", "x"), (2, None, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    read = {r.conv_id: r.t for r in chat.format_conversations(turns).select("conv_id", chat.read_turns(F.col("formatted")).alias("t")).collect()}
    want = [(r[2] or "", r[3] or "") for r in rows[:40]]
    assert [tuple(t) for t in read[1]] == want and len(read) == 3
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}[1]
    loss = "".join(t for role, t in want if role == "assistant")
    assert found.n_turns == 40 and found.loss_chars == len(loss) and found.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert found.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in want).encode()).hexdigest()


def test_hilbert_curve_walks_to_neighbouring_cells():
    for dims, bits in ((2, 4), (3, 2), (4, 2)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
        path = grid[np.argsort(neighbours.hilbert(grid, bits))]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_nearest_vectors(spark):
    random = np.random.default_rng(4)
    vectors = np.round(random.normal(size=(3000, 16)), 3)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16), (9400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    hits = 0
    for q in range(0, 3000, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        own = found[found.query_id == q].sort_values("rank")
        assert np.allclose(own.score, distance[own.vec_id]) and len(own) == 10
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(3000), distance))[:10]))
    assert hits >= 0.9 * 600 and found.query_id.max() < 3000
    assert found[found.query_id == 50].sort_values("rank").vec_id.tolist() == list(range(51, 61))
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_a_range_of_equal_vectors_is_split(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 150)
    vectors = np.random.default_rng(6).normal(size=(2000, 8)).astype(np.float32)
    vectors[:800] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id").isin(0, 400, 1000)).toPandas()
    nearest = found.sort_values("rank").groupby("query_id").agg(list)
    assert nearest.vec_id[0] == list(range(1, 11)) and nearest.vec_id[400] == list(range(10)) and not any(nearest.score[400])
    distance = np.sqrt(((vectors.astype(float) - vectors[1000]) ** 2).sum(1))
    assert nearest.score[1000] == pytest.approx(distance[nearest.vec_id[1000]])


def test_vectors_of_each_length_have_neighbours(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.normal(size=8 if i < 600 else 9).tolist()) for i in range(640)] + [(9000, [1.0] * 10)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).toPandas()
    assert found.groupby("query_id").size().to_dict() == {q: 10 for q in range(0, 601, 100)}
    assert ((found.query_id < 600) == (found.vec_id < 600)).all()
