import pytest

from quadforge.llm import page_text

# All pages here are made up for the tests.
MARKED = """<!DOCTYPE html><html><head><title>No</title><script>var t = "</p><article>no</article>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href=/x>More</a></ul></nav><!-- <p>no</p> -->
<article class="post comments-open"><header><h1>Title &amp; %d</h1></header><p>First <b>bo</b>ld&nbsp;line<br>next
  &lt;p&gt; caf&eacute; &#8364;<p>Text <a href="?a='>'">link</a> %s<div class="ad-box">Buy</div><form>Name</form>
<section id="comments"><p>Nice!</p></section><article>Me too</article><p>1 < 2 &am</article><aside>Side</aside><footer>&copy;</footer></body>"""
PLAIN = """<div class=c1><a href=/>Home</a> <a href=/b>All of our many pages</a></div><div class=c2><div class=c3>Always the same words here.</div>
<div class=c4><h2>On %d</h2><p>%s</p><p>And %d more.</p></div></div><div class=c5>The same end.</div>"""


def extracted(spark, pages):
    df = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, host string")
    return [r.text for r in page_text.extract(df.repartition(3), ["page_id", "host"]).orderBy("page_id").collect()]


def test_marked_and_unmarked_articles(spark):
    marked = [(f"https://www.a.example:80/{i}", MARKED % (i, "word " * i)) for i in range(9)]
    plain = [(f"http://B.example/{i}?q", PLAIN % (i, f"Some text {i}", i)) for i in range(9)]
    got = extracted(spark, marked + plain)
    for i in range(9):
        words = " ".join(["link", *["word"] * i])
        assert got[i] == f"Title & {i} First bold line next <p> café € Text {words} 1 < 2 &am"
        assert got[9 + i] == f"On {i} Some text {i} And {i} more."


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    pages = [(None, None), (None, ""), ("x", "plain text"), ("//c.example", "<article>one"), ("//d.example", "<p>" + "long " * 100_000),
             ("//e.example", deep), ("//f.example", "<article>cut <b"), ("//g.example", "<script>never closed <article>no"),
             ("//h.example", '<p title="open>text'), ("//i.example", "<article>copy</article>"), ("//i.example", "<article>copy</article>"),
             ("//i.example", "<article>copy</article>"), ("//j.example", "<p>same</p>"), ("//j.example", "<p>same</p>"), ("//j.example", "<p>same</p>")]
    assert extracted(spark, pages) == ["", "", "plain text", "one", ("long " * 100_000).strip(), "deep", "cut", "", "text",
                                       "copy", "copy", "copy", "same", "same", "same"]
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_text.extract(df, ["page_id"]).collect() == []


@pytest.mark.parametrize("name,other", [("sidebar", True), ("has-sidebar", False), ("adBox", True), ("heading", False), ("no-comments", False)])
def test_names_of_other_things(name, other):
    assert page_text._names_other(name) == other
