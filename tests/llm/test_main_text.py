"""Text extraction on small pages made up for these tests."""

from __future__ import annotations

import random

import pytest

from maskscope.llm import main_text
from maskscope.llm.markup import text_lines

MENU = "<div>Home</div><div>News</div><div>Contact us</div>"
END = "<div>All rights reserved</div>"


def texts(spark, pages: list[tuple]) -> dict:
    table = spark.createDataFrame([(*p, "x", "y") for p in pages], "page_id int, url string, html string, text string, path string")
    return {r["page_id"]: r["text"] for r in main_text.extract_text(table.repartition(3)).collect()}


def length(a: list[int], b: list[int]) -> int:
    table = [[0] * (len(b) + 1)]
    for x in a:
        table.append([0])
        for j, y in enumerate(b):
            table[-1].append(table[-2][j] + 1 if x == y else max(table[-2][j + 1], table[-1][j]))
    return table[-1][-1]


@pytest.mark.parametrize("cells", [1 << 26, 6])
def test_common_lines_are_a_longest_common_subsequence(monkeypatch, cells):
    monkeypatch.setattr(main_text, "_TABLE_CELLS", cells)
    rng = random.Random(1)
    for _ in range(800):
        a, b = ([rng.randrange(rng.choice([2, 5, 9])) for _ in range(rng.randrange(14))] for _ in range(2))
        at = main_text.common_lines(a, b)
        rest = iter(b)
        assert at == sorted(set(at)) and len(at) == length(a, b)
        assert all(any(a[i] == y for y in rest) for i in at)


def test_pages_without_telling_markup_lose_what_neighbours_share(spark):
    page = "<html><body>{}<div>{}</div><div>Tale {} goes on.</div>{}</body></html>"
    pages = [(i, f"http://h.example/en/{i}?x=1", page.format(MENU, f"Title {i}", i, END)) for i in range(40)]
    pages += [(100, "http://other.example/en/1", page.format(MENU, "Alone", 0, END)), (101, None, page.format("", "No address", 1, END))]
    found = texts(spark, pages)
    assert all(found[i] == f"Title {i}\n\nTale {i} goes on." for i in range(40))
    assert found[100] == "Home\n\nNews\n\nContact us\n\nAlone\n\nTale 0 goes on.\n\nAll rights reserved"
    assert found[101].startswith("No address")


def test_copies_keep_their_text(spark):
    page = f"<body>{MENU}<p>The one story.</p>{END}</body>"
    found = texts(spark, [(1, "http://h.example/a", page), (2, "http://h.example/b", page), (2, "http://h.example/b", page)])
    assert found[1] == found[2] and "The one story." in found[1]


def test_lines_of_an_article_stay_though_shared(spark):
    pages = [(i, f"http://h.example/{i}", f"<nav>Menu</nav><article><p>Yes.</p><p>Text {i}</p></article><p>Read more</p>") for i in range(5)]
    assert texts(spark, pages) == {i: f"Yes.\n\nText {i}" for i in range(5)}


def test_odd_pages(spark):
    long = "<p>word</p>" * 100_000
    pages = [(1, None, None), (2, "", ""), (3, "no address", " \n "), (4, "http://h.example", long), (None, "http://h.example/x", "<p>left open")]
    found = texts(spark, pages)
    assert (found[1], found[2], found[3], found[None]) == ("", "", "", "left open")
    assert found[4].count("word") == 100_000
    assert texts(spark, [])== {}


@pytest.mark.parametrize(
    "page, want",
    [
        ("<p>a &amp; b&nbsp;&lt;i&gt;<br>c\n\t d", ["a & b <i> c d"]),
        ("<script>var t='<p>no</p>';</script><!-- <p>no</p> --><p>yes", ["yes"]),
        ("<head><title>T</title><meta charset=x><p>body starts</p>", ["body starts"]),
        ("<p>one<p>two<ul><li>three<li>four</ul>", ["one", "two", "three", "four"]),
        ("<p>buy <span class='ad'>soap</span> bread</p>", ["buy bread"]),
        ("<div class='content with-sidebar'>x</div><div id='siteFooter'>y</div><div class='no-ads'>z</div>", ["x", "z"]),
        ("<form action=x><div class=top>Log in</div><article>Tale</article></form>", ["Tale"]),
        ("<article><header><h1>Title</h1></header><section class=comments><article>Nice!</article></section></article>", ["Title"]),
        ("<p title='a > b' hidden>no</p><div style='display: none'>no</div><p>1 < 2 </b></div></p> 3", ["1 < 2", "3"]),
        ("<div role=navigation>no</div><table><tr><td>a<td>b</table><a title=\"it's\">c</a>", ["a", "b", "c"]),
    ],
)
def test_lines_and_markup(page, want):
    assert [text for text, meaning in text_lines(page) if meaning >= 0] == want
