"""Vector search, web archives, page text and chat texts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from deskpulse.llm.chat_format import INSTRUCTIONS, format_turns, parse_turns
from deskpulse.llm.html_extraction import extract_main_text, page_blocks, train_extraction_model
from deskpulse.llm.vector_search import quantize, top_k_inner_products
from deskpulse.llm.warc import assemble_captures, read_records, write_archives


def test_top_k_with_ties_and_odd_vectors(spark):
    rows = [(i, [float(i % 7), float(-(i % 5)), 0.5]) for i in range(300)] + [(900, None), (901, [1.0, None, 0.0]), (902, [float("nan")] * 3), (903, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("vector", quantize("embedding", 2))
    found = top_k_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=4, shard_rows=70, group_rows=2).collect()
    whole = {i: [int(2 * x // 1) for x in v] for i, v in rows[:300]} | {903: []}
    for query in (0, 100, 200):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:4]
        assert [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == [(i, -s) for s, i in scores]


def test_top_k_meets_every_shard_on_many_partitions(spark):
    vectors = spark.range(60).select(F.col("id").alias("vec_id"), F.array("id", F.lit(1)).alias("vector"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = top_k_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=59, shard_rows=7, group_rows=1).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r["query_id"], r["vec_id"], r["score"]) for r in found} == {(q, i, q * i + 1) for q in (0, 20, 40) for i in range(60) if i != q}


def test_archives_give_pages_back(spark, scratch):
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né"
    pages = spark.createDataFrame([(1, "http://a/ b\nc", tricky), (2, None, tricky), (3, "u", None), (4, "u", ""), (5, "u", "last")], "page_id long, url string, html string")
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "archives")
    write_archives(pages, path, "2024-01-01T00:00:00Z")
    found = {r["capture_id"].split(":")[2]: r for r in assemble_captures(read_records(spark, path)).collect()}
    assert {k: (r["record_type"], r["payload"], r["payload_bytes"]) for k, r in found.items()} == {
        "1": ("revisit", None, len(tricky.encode())), "2": ("response", tricky, len(tricky.encode())), "3": ("revisit", None, 0), "4": ("response", "", 0), "5": ("response", "last", 4),
    }
    assert all(r["request"] and f"page-id: {k}" in r["metadata"]["fields"] for k, r in found.items())


def test_plain_archives_are_read(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    # A made-up record.
    with open(os.path.join(folder, "one.warc"), "wb") as file:
        file.write(b"WARC/1.1\r\nWARC-Type: metadata\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n")
    assert [(r["record_id"], r["fields"]) for r in read_records(spark, folder).collect()] == [("<urn:a>", "a: b")]


def test_chat_texts_round_trip(spark):
    # Made-up turns that imitate the template's marks.
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>", "", None, "[ROLE]x[TEXT]", "[", "\\"]
    rows = [(1, i, ("user", "assistant", "tool [TEXT]", None)[i % 4], x) for i, x in enumerate(texts)] + [(2, None, "assistant", "first")]
    turns = format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    formatted = "".join(s["text"] for r in sorted(turns, key=lambda r: r["position"]) if r["conv_id"] == 1 for s in r["segments"])
    assert parse_turns(formatted, INSTRUCTIONS) == [(role or "", text or "") for _, _, role, text in rows[:7]]
    assert [r["in_order"] for r in turns if r["conv_id"] == 2] == [False]


def test_main_text_of_unseen_pages(spark):
    # Made-up pages: the article in one of two places, and a menu, an advert and a footer.
    def page(i: int) -> tuple[str, str]:
        text = [f"Paragraph {i} &amp; more,  with <b>bold</b> words." if k else f"Title {i}" for k in range(1 + i % 4)]
        body = "".join(f"<p>{x}" for x in text)
        html = f"<head><title>t</title></head><nav><a href=x>Menu {i}</a></nav><div class='ad'>Buy {i} things now.</div><{'article' if i % 2 else 'main'}>{body}</{'article' if i % 2 else 'main'}><script>a='<p>no</p>'</script><footer>&copy; {i}</footer>"
        return html, "\n\n".join(x.replace("&amp;", "&").replace("  ", " ").replace("<b>", "").replace("</b>", "") for x in text)

    model = train_extraction_model(spark.createDataFrame([page(i) for i in range(60)], "html string, text string"))
    pages = [(i, "u", page(i)[0]) for i in range(100, 120)] + [(1, None, None), (2, "u", ""), (3, "u", "<p")]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert {i: found[i] for i in range(100, 120)} == {i: page(i)[1] for i in range(100, 120)} and found[1] == found[2] == ""
    assert [b.text for b in page_blocks("<ul><li>a<li>b &lt;</ul>c<br>d<style>x</style>")] == ["a", "b <", "c d"]


def test_elements_without_an_end_tag_hide_nothing_else():
    def found(page):
        return [b.text for b in page_blocks(page)]

    closed = page_blocks("<html><head><meta charset=utf-8><title>T</title></head><body><p>a</body></html>")
    assert page_blocks("<html><head><meta charset=utf-8><title>T</title><body><p>a</body></html>") == closed
    assert found("<head><title>T</title><template><p>x</template><div>a</div>") == ["a"]
    assert found("<head><title>T</title>a <b>b</b><p>c") == ["a b", "c"]
    assert found("<div><svg><path d=''><text>x</text><p>a</p><svg/><p>b</p></div>") == ["a", "b"]
    assert found("<div><select><option>x<option>y<p>a</p></div><select><option>z</select>") == ["a"]
    assert found("<div><object data=d><param name=n>a<p>b</p></div>") == ["a", "b"]
    assert found("<svg><foreignObject><p>x</p></foreignObject></svg><object><p>y</p></object><p>a") == ["a"]
