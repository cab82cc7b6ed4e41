"""Main text of pages: exact on pages written here, accuracy on laid-out pages that training did not see."""

import random

import numpy as np
import pytest

from feedrecon.llm.main_text import WordPlaces, block_vectors, extract_main_text, page_blocks
from feedrecon.llm.page_layouts import laid_out_page, trained_labeller

SCHEMA = "page_id long, html string, text string, _id string"
PAGE = """<!doctype html><html><head><title>Site</title><script>var t = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>{}
<div class="sidebar"><p>Most read this week</p></div><div id="comments"><div class="comment"><p>I do not agree at all.</p></div></div>
<footer><p>&copy; 2020 Example</p></footer></body></html>"""


@pytest.fixture(scope="module")
def labeller():
    return trained_labeller()


def test_blocks_of_broken_markup():
    blocks = page_blocks("<p>one &amp;\n two<p><b>thr</b>ee<br>four<!-- <p>no --><ul><li>five<li>six</ul>seven &lt;p&gt;<style>p{}")
    assert [block.text for block in blocks] == ["one & two", "three four", "five", "six", "seven <p>"]
    assert page_blocks("") == page_blocks("<p> </p><!-- open") == []


def test_unseen_layouts_are_labelled_right(labeller):
    rng, places, right, total = random.Random(99), WordPlaces(), 0, 0
    for _ in range(200):
        html, labels = laid_out_page(rng)
        blocks = page_blocks(html)
        assert len(blocks) == len(labels)
        if blocks:
            found = labeller.read([block_vectors(blocks, places)]) >= 0.5
            right, total = right + int((found == np.array(labels)).sum()), total + len(labels)
    assert right / total > 0.99


def test_main_text_of_odd_pages(spark, labeller):
    article = "<article><h1>A title</h1><p>First &eacute;&nbsp; part.<p><b>Second<br>part</b></p><div class='ad'>Buy now</div><p>End.</article>"
    long = "<article>" + "<p>Some words of a long story.</p>" * 20_000 + "</article>"
    pages = [(1, PAGE.format(article)), (1, PAGE.format(article)), (2, None), (3, ""), (None, PAGE.format(article)), (4, PAGE.format(long))]
    found = extract_main_text(spark.createDataFrame([(*page, "x", "y") for page in pages], SCHEMA), labeller).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(pages)
    assert texts[1] == texts[None] == "A title\nFirst é part.\nSecond part\nEnd."
    assert texts[2] == texts[3] == "" and texts[4] == "\n".join(["Some words of a long story."] * 20_000)
    assert extract_main_text(spark.createDataFrame([], SCHEMA), labeller).count() == 0
