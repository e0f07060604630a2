"""Main text: labels that the cut changes, and layouts that pages have; all pages are made up for the test."""

from __future__ import annotations

import time

import pytest

from keyflow.llm.main_text import blocks, content_cost, extract, label_blocks, main_text

LONG = ["The first paragraph tells about the river and its many old boats.",
        "The boats carry wood, salt and people down to the sea each spring."]
TEXT = "".join(f"<p>{line}</p>" for line in LONG)


def test_neighbours_change_a_label():
    found = blocks(f"<div>{LONG[0]}</div><div>Background</div><div>{LONG[1]}</div>")
    assert content_cost(found[1]) < 0
    assert label_blocks(found) == [True, True, True]
    assert main_text("<div>Background</div>") == ""


@pytest.mark.parametrize("page", [
    f"<body class='single-post right-sidebar'><nav><a href=x>Home</a></nav><div>{TEXT}</div><footer>Imprint</footer></body>",
    f"<body class='nav-open'>{TEXT}</body>",
    f"<form id=page><nav><a href=x>Home</a></nav>{TEXT}</form>",
    f"<article>{TEXT}</article><div class=comments><p>I like boats, and I like the sea even more than that.</p></div>",
])
def test_classes_and_forms_around_the_whole_page_say_nothing(page):
    assert main_text(page) == "\n".join(LONG)


def test_headlines_formulas_and_short_paragraphs_stay():
    page = "<article><header><h1>Boats</h1></header><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    assert main_text(page) == "Boats\nSo x=2 holds."
    assert main_text("<div><p>One two</p><p>Three four</p><p>Five</p></div>") == "One two\nThree four\nFive"
    assert main_text("<nav><a href=x>Home</a><a href=y>About</a></nav>") == ""


@pytest.mark.parametrize("junk", ["<script ", "<a ", "<!", '<a b="', "<p>", "</p>", "<div>x", "<b><p>"])
def test_broken_markup_takes_time_in_proportion_to_its_length(junk):
    begin = time.process_time()
    main_text(junk * 20_000)
    assert time.process_time() - begin < 20


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", None, 5), (2, None, "", 5), (3, "u", TEXT, 5), (3, "u", TEXT, 5)],
                                  "page_id long, url string, html string, text int")
    got = sorted(tuple(r) for r in extract(pages).select("page_id", "text").collect())
    assert got == [(1, ""), (2, ""), (3, "\n".join(LONG)), (3, "\n".join(LONG))]
    assert extract(pages.limit(0)).collect() == []
