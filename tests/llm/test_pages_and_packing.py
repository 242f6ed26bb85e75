"""Web archives, page texts and packed sequences."""

import base64
import hashlib
import os
import time
import zlib

import numpy as np
from tokenizers import Tokenizer

from quayside.llm import html_text, packing, web_archive


def test_archive_round_trip(spark, tmp_path):
    pages = [(5, "http://www.b.example/x?q=1#top", "same"), (3, "https://b.example:443/x?q=1", "same"),
             (4, None, None), (6, "http://a.example", ""), (7, "not a url", "é" * 100_000), (8, "http://a.example/", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archive(table, str(tmp_path))
    found = web_archive.read_captures(table, str(tmp_path)).collect()
    payload = {page_id: (html or "").encode() for page_id, _, html in pages}
    first = {body: min(i for i in payload if payload[i] == body) for body in payload.values()}
    assert sorted(tuple(row)[:5] for row in found) == sorted(
        (i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
         "response" if first[body] == i else "revisit", None if first[body] == i else first[body])
        for i, body in payload.items())
    one = spark.createDataFrame([("HTTP://B.example/x?q=1",), ("http://missing.example",)], "url string")
    assert sorted(r.page_id for r in web_archive.read_captures(one, str(tmp_path)).collect()) == [3, 5]


def test_url_that_fills_several_shards_hides_no_other(spark, tmp_path):
    # Most pages share one URL; the shard in which it ends also holds the keys after it.
    pages = [(i, "http://m.example/", str(i)) for i in range(400)]
    pages += [(1000 + i, f"http://m.example/{i:02}", "x") for i in range(40)] + [(2000, "http://a.example/", "y")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # so that few rows fill several shards
    try:
        web_archive.write_archive(table, str(tmp_path))
    finally:
        spark.conf.set(merging, "true")
    shards = spark.read.parquet(f"{tmp_path}/shards")
    assert shards.filter("key = 'example,m)/'").count() > 1
    found = web_archive.read_captures(table, str(tmp_path)).collect()
    assert sorted(r.page_id for r in found) == [page_id for page_id, _, _ in pages]


def test_rows_that_repeat_an_id_keep_their_own_payloads(spark, tmp_path):
    pages = [(5, "same"), (5, "only here"), (5, "same"), (5, "shared"), (3, "same"), (9, "shared"), (None, "same")]
    table = spark.createDataFrame([(i, "http://a.example", html) for i, html in pages],
                                  "page_id long, url string, html string")
    web_archive.write_archive(table, str(tmp_path))
    found = web_archive.read_captures(table, str(tmp_path)).collect()
    expected = [(3, "same", None), (5, "same", 3), (5, "same", 3), (5, "only here", None), (5, "shared", None),
                (9, "shared", 5), (None, "same", None)]
    assert sorted((str(r.page_id), r.payload_digest, str(r.refers_to)) for r in found) == sorted(
        (str(i), base64.b32encode(hashlib.sha1(body.encode()).digest()).decode(), str(first))
        for i, body, first in expected)


def test_small_payloads_are_stored_again(spark, tmp_path):
    table = spark.createDataFrame([(1, "http://a.example", "ab"), (2, "http://b.example", "ab")],
                                  "page_id long, url string, html string")
    web_archive.write_archive(table, str(tmp_path), min_revisit_bytes=3)
    assert {r.record_type for r in web_archive.read_captures(table, str(tmp_path)).collect()} == {"response"}


def test_layout_of_a_page():
    page = """<title>no</title><h1>Head  line</h1><p>One<p>Two <b>bold</b>.<br>next<script>no</script>
        <ul><li>a<li>b<ol><li>c<li>d</ol></ul><table><tr><th>Name<th>N<tr><td>Longer<td>1</table>
        <p hidden>no</p><div style="display: none">no</div><pre> x\n   y</pre>end &amp; more"""
    assert html_text.visible_text(page) == (
        "Head line\n\nOne\n\nTwo bold.\nnext\n\n- a\n- b\n  1. c\n  2. d\n\nName    N\nLonger  1\n\n"
        " x\n   y\n\nend & more")
    assert html_text.visible_text(None) == html_text.visible_text("<script>x") == ""
    assert html_text.visible_text("<div>" * 20_000 + "deep") == "deep"


def test_spacing_is_kept_at_any_depth_of_preformatted_text():
    page = "<pre>" + "<span>" * 20 + "a\n   b" + "</span>" * 20 + "</pre>c  d"
    assert html_text.visible_text(page) == "a\n   b\n\nc d"


def test_text_after_an_open_head_is_visible():
    for start in ("<p>", "", "<br>", "<svg/>", "<body>", "</head>", "</head><body>"):
        page = f"<html><head>\n<meta charset=utf-8><title>no</title><style>no</style>\n{start}text<p>more"
        assert html_text.visible_text(page) == "text\n\nmore", start


def test_form_fields_and_drawings_show_their_text():
    page = """<p>Size <select><optgroup><option>S<option selected>M</select> please</p>
        <textarea>\n a &amp; <b>b</b>\n   c</textarea>
        <svg><title>no</title><desc>no</desc><defs><text>no</text></defs><desc/><path d="M0"/><text>Axis</text></svg>end"""
    assert html_text.visible_text(page) == "Size\nS\nM\nplease\n\n a & <b>b</b>\n   c\nAxis\nend"
    assert html_text.visible_text("<textarea>never closed") == "never closed"


def test_rests_fill_the_first_bin_with_room():
    bins, offsets = packing.first_fit_decreasing(np.array([3, 7, 5, 2, 3]), 10)
    assert bins.tolist() == [0, 0, 1, 1, 1] and offsets.tolist() == [7, 0, 0, 8, 5]


def test_pieces_cover_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = {1: None, 2: "", 3: "Some words. " * 2000, 4: "é\n\n  x <|endoftext|> y", 5: "a" * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = packing.pack_documents(docs, folder, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, rows in pieces.sort_values("start").groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(rows["ids"]), "<u4").tolist() == ids
        assert (rows["doc_tokens"] == len(ids)).all()
    assert all(zlib.crc32(ids) == crc for ids, crc in zip(pieces["ids"], pieces["ids_crc32"]))
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= packing.SEQUENCE_TOKENS


def test_stray_end_tags_take_linear_time():
    started = time.process_time()
    assert html_text.visible_text("<b>" * 50_000 + "text" + "</i>" * 50_000) == "text"
    assert time.process_time() - started < 5
