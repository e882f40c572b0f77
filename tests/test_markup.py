import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators import markup


def _selected(spark, html, *selectors):
    df = spark.createDataFrame([(html,)], "html string")
    return [(r.selector, r.text) for r in df.select(F.inline(markup.select_elements(F.col("html"), selectors))).collect()]


# Pages made up for the tests.
@pytest.mark.parametrize("html,selector,texts", [
    ("<div class='x ad'>a<div>b</div>c</div><div class=Ad>no</div>", "div.ad", ["abc"]),
    ("<DIV CLASS=\"ad\">a &lt;b&gt;\n  c</DIV>", "div.ad", ["a <b> c"]),
    ("<div class=ad>one<div class=ad>two</div></div>", "div.ad", ["onetwo", "two"]),
    ("<ul><li>a<li>b</ul><li>c", "li", ["ab", "b", "c"]),
    ("<nav><ul><li><b><a>in</a></b></li></ul></nav><li><a>out</a></li>", "nav li a", ["in"]),
    ("<nav><a>no</a></nav><li><nav><a>no</a></nav></li>", "nav li a", []),
    ("<p>a</b></i>b</p>c", "p", ["ab"]),
    ("<!-- <p>no</p> --><p>yes<!-- > no --></p><!-- <p>open", "p", ["yes"]),
    ("<script>'<p>no</p>'</script><p>a<style>p{}</style>b</p><script><p>no", "p", ["ab"]),
    ("<p title='a > b' data-class=ad class=\"q\">x</p>", "p.q", ["x"]),
    ("<p data-class='q'>x</p><p class>y</p><p class='q", "p.q", []),
    ("<p></p><p> </p>", "p", ["", ""]),
    ("1 < 2 <p>3 < 4</p>", "p", ["3 < 4"]),
    ("", "p", []),
])
def test_selected_elements(spark, html, selector, texts):
    assert _selected(spark, html, selector) == [(selector, t) for t in texts]


def test_several_selectors_and_no_page(spark):
    assert _selected(spark, "<div><p class='a b'>x</p></div>", "p.a", "div p.b", "p.c") == [("p.a", "x"), ("div p.b", "x")]
    assert _selected(spark, None, "p") == []


def test_links_as_written(spark):
    html = """<a href="/it's here">one</a><a data-href='/no'>no</a><a data-href=/x href=/plain?a=1&amp;b>two</a>
      <!-- <a href='/hidden'>no</a> --><a name=z>no</a><A HREF = '/up'>th<b>ree</b></A><a href>four</a><a href=/open>five"""
    got = spark.createDataFrame([(html,)], "html string").select(F.inline(markup.links(F.col("html")))).collect()
    assert [tuple(r) for r in got] == [("/it's here", "one"), ("/plain?a=1&amp;b", "two"), ("/up", "three"), ("", "four"), ("/open", "five")]


def test_random_trees_against_their_own_text():
    """Pages written from random trees: each element's text is that of its subtree, whatever is left unclosed."""
    rng = random.Random(3)

    def grow(depth, expected):
        tag, own = rng.choice("pbiu"), len(expected)
        expected.append(None)
        html, text = "", ""
        for _ in range(rng.randrange(3 if depth else 6)):
            if depth < 5 and rng.random() < 0.6:
                inner = grow(depth + 1, expected)
                html, text = html + inner[0], text + inner[1]
            else:
                word = rng.choice(["x ", "y", "<!-- </p> -->", "<script></b></script>"])
                html, text = html + word, text + (word if word[0] != "<" else "")
        expected[own] = (f"{tag}{depth}", text)
        return f"<{tag}{depth} a='>'>{html}</{tag}{depth}>", text

    for _ in range(200):
        expected = []
        html, _ = grow(0, expected)
        assert markup.walk(html, lambda tag, text, state: (tag, None)) == expected
        cut = html[: html.rindex("</")]  # the page ends before its outermost element does
        assert markup.walk(cut, lambda tag, text, state: (tag, None)) == expected
