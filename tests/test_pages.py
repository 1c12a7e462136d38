"""Card extraction from page HTML, and the page and crawl reports built on it."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopsift.functions import html as H
from shopsift.plans import crawls as C
from shopsift.plans import pages as P

# A made-up listing page: unclosed cells and rows, a row straight under
# <table>, script text with markup, entities, a card without image or specs.
PAGE = """<!DOCTYPE html><html><head><script>var s = "<div class='product-item'>";</script></head>
<body><ul><li>a<li>b</ul>
<div class="product-item first">
 <div class="product-img"><a href="#"><img src="/img/1.jpg"><img src="/img/2.jpg"></a></div>
 <div class="product-info">
  <h2 class="product-title"><a href="#">  Dell &amp; Co 15 - i5-1235U | 8GB </a></h2>
  <div class="product-price"><div class="price-top"><span class="old-price">10.000.000&#273;</span></div>
  <div class="price-bottom"><span class="item-price">9.000.000đ</span></div></div>
  <div class="product-promotion"><table>
   <tr>
<td>CPU
<td>Intel Core i5-1235U
   <tr>
<td>RAM
<td>8GB
   <tr><td>NoValue</td></tr>
  </table></div>
 </div>
</div>
<div class="product-item">
 <div class="product-info"><h2 class="product-title"><a>Second</a><a>Part</a></h2></div>
</div>
</body></html>"""


def test_cards_follow_browser_repair():
    cards = H.extract_cards(PAGE)
    assert [c[0] for c in cards] == [0, 1]
    pos, image, name, old, cur, rows = cards[0]
    assert image == "/img/1.jpg"
    assert name == "  Dell & Co 15 - i5-1235U | 8GB "
    assert (old, cur) == ("10.000.000đ", "9.000.000đ")
    assert [r.split("\n")[1:3] for r in rows[:2]] == [["CPU", "Intel Core i5-1235U"], ["RAM", "8GB"]]
    assert len(rows) == 3
    assert cards[1][1:5] == (None, "SecondPart", "", "")
    assert cards[1][5] == []


def test_void_and_stray_tags():
    title = '<br></br><img src="a"></img><p>one<p>two</span></i> &amp; <!-- <b>no</b> --><script>a < b</script><b title="x>y">t</b>'
    page = f'<div class="product-item"><div class="product-info"><div class="product-title"><a>{title}</a>out</div></div></div><a>after</a>'
    assert [c[2] for c in H.extract_cards(page)] == ["onetwo & a < bt"]


def test_fields_match_below_their_own_card():
    # The outer card's title link holds a whole card, whose texts belong to both.
    inner = '<div class="product-item"><div class="product-info"><h2 class="product-title"><a>in</a></h2></div></div>'
    page = f'<div class="product-info"><div class="product-item"><h2 class="product-title"><a>no</a></h2><div class="product-info"><h2 class="product-title"><a>out {inner}</a></h2></div></div></div>'
    assert [c[2] for c in H.extract_cards(page)] == ["out inin", "in"]


def test_empty_and_missing_pages():
    assert H.extract_cards("") == []
    assert H.extract_cards("<html><body><p>nothing</p></body></html>") == []


def _pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, crawl_id bigint, crawl_ts timestamp, fetched_ts timestamp, "
              "url string, html string")


def test_quality_counts_per_page(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1, 10)
    pages = _pages(spark, [(1, 1, t, t, "https://shop.example/laptop?page=1", PAGE),
                           (2, 1, t, t, "https://shop.example/laptop?page=2", "<p>none</p>")])
    cards = P.page_cards(pages, ("page_id", "crawl_id"))
    got = {r.page_id: r for r in cards.select("page_id", F.size("cards").alias("n")).collect()}
    assert (got[1].n, got[2].n) == (2, 0)


def test_crawl_keeps_latest_fetch_and_latest_crawl_of_day(spark):
    import datetime as dt
    early, late = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 20)
    one = PAGE
    empty = "<p>no cards</p>"
    pages = _pages(spark, [
        (1, 1, early, early, "https://shop.example/laptop?page=1", one),
        (2, 2, late, late, "https://shop.example/laptop?page=1", empty),
        (3, 2, late, late.replace(minute=5), "https://shop.example/laptop?page=1", one),
        (4, 2, late, late, "https://shop.example/laptop?page=13", one),
    ])
    # Made-up trigger messages for the two crawl instants.
    triggers = spark.createDataFrame(
        [(1, early, '{"date":"2024-01-01T08:00:00Z"}'), (2, late, '{"date":"2024-01-01T20:00:00Z"}')],
        "message_id bigint, received_ts timestamp, body string")
    cards = C.snapshot_cards(C.crawl_cards(triggers, pages)).collect()
    assert {(r.crawl_id, r.page_no, r.snapshot_file) for r in cards} == {(2, 1, "01-01-2024.csv")}
    assert len(cards) == 2
    assert cards[0].image.startswith("https://shop.example/img/")


def test_snapshot_csv_keeps_awkward_text(spark, scratch_dir):
    # Made-up card texts with commas, quotes, newlines, spaces and long values.
    texts = ['a,b', 'say "hi"', 'two\nlines', '  padded  ', 'x' * 5000, '', None]
    rows = [("01-01-2024.csv", t, t, t, t, [f"\nCPU\n{t}\n"] if t is not None else []) for t in texts]
    df = spark.createDataFrame(
        rows, "snapshot_file string, image string, name string, old_price_text string, "
              "current_price_text string, spec_rows array<string>")
    C.write_snapshot_csv(C.csv_frame(df), scratch_dir)
    C.write_snapshot_csv(C.csv_frame(df), scratch_dir)
    back = C.read_snapshot_csv(spark, scratch_dir)
    # NULL and '' may both come back as NULL; nothing else may change.
    got = sorted(((r.name or ""), (r.cpu_text or "")) for r in back.collect())
    # A spec value ends at its first newline (the spec row is split on newlines).
    want = sorted(((t or ""), (t or "").split("\n")[0]) for t in texts)
    assert got == want
