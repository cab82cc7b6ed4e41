"""Laid-out pages to train the labelling of page blocks on.

Real pages do not say which of their blocks belong to the article. These pages do: invented words
are laid out the way news sites, blogs and shops build their pages, with the usual elements, class
names, omissions and mistakes, and every block keeps its label.
"""

from __future__ import annotations

import random

import numpy as np

from feedrecon.llm.main_text import BlockLabeller, WordPlaces, block_vectors, page_blocks

TRAINING_PAGES, TRAINING_ROUNDS = 1200, 5

#: Elements that hold an article, with ``{}`` for its blocks.
ARTICLES = [
    "<article>{}</article>", "<article class=post>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>",
    '<div class="content">{}</div>', '<div id="content"><div class="post">{}</div></div>', '<div class="article-body">{}</div>',
    '<div class="entry-content">{}</div>', '<section class="story">{}</section>', '<div role="main">{}</div>',
    '<div id="main"><div class="text">{}</div></div>', "<div>{}</div>", "{}",
]
#: Blocks of an article, with ``{}`` for their text; unclosed elements are as common as on real pages.
PROSE = ["<p>{}</p>"] * 12 + [
    "<p>{}", "<p><b>{}<br>", "<p><em>{}</em></p>", "<h2>{}</h2>", "<h3>{}</h3>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>",
    "<ol><li>{}</ol>", "<div>{}</div>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>", "<table><tr><td>{}</td></tr></table>",
]
HEADINGS = ["<h1>{}</h1>", '<h1 class="title">{}</h1>', "<header><h1>{}</h1></header>", "<h2>{}</h2>"]
#: Blocks around an article: their container, the element of each block, how many blocks, and words in each.
BEFORE = [
    ("<nav><ul>{}</ul></nav>", '<li><a href="/x">{}</a></li>', 9, 2),
    ('<ul class="menu">{}</ul>', '<li><a href="/x">{}</a>', 9, 2),
    ('<div id="navigation">{}</div>', '<div><a href="/x">{}</a></div>', 8, 2),
    ("<header>{}</header>", "<div>{}</div>", 2, 5),
    ('<div class="header">{}</div>', "<p>{}</p>", 2, 8),
    ('<div id="cookie-notice">{}</div>', "<p>{}</p>", 2, 20),
    ('<div class="notice banner" role="alert">{}</div>', "<p>{}</p>", 1, 20),
    ('<div class="breadcrumbs">{}</div>', '<span><a href="/x">{}</a></span>', 1, 3),
]
BETWEEN = [
    ('<div class="ad">{}</div>', "{}", 1, 15), ('<div class="advert">{}</div>', "<p>{}</p>", 2, 15),
    ('<div class="ads sponsored">{}</div>', '<a href="/x">{}</a>', 1, 12), ('<div id="advertisement">{}</div>', "<div>{}</div>", 2, 12),
    ('<aside class="promo">{}</aside>', "<p>{}</p>", 2, 15), ('<form action="/x">{}</form>', "<label>{}</label>", 1, 4),
    ('<form class="newsletter">{}</form>', "<p>{}</p>", 2, 10), ('<form class="search">{}</form>', "<button>{}</button>", 1, 2),
    ("<form><select>{}</select></form>", "<option>{}", 5, 2), ('<div class="share social">{}</div>', '<a href="/x">{}</a>', 1, 3),
]
AFTER = [
    ("<aside>{}</aside>", "<p>{}</p>", 4, 20), ('<div class="sidebar">{}</div>', '<p><a href="/x">{}</a></p>', 6, 8),
    ('<div id="sidebar">{}</div>', "<p>{}</p>", 4, 25), ('<div class="related">{}</div>', '<h3><a href="/x">{}</a></h3>', 4, 8),
    ('<div class="comments">{}</div>', '<div class="comment"><p>{}</p></div>', 6, 40), ('<section id="comments">{}</section>', "<p>{}</p>", 6, 40),
    ('<ol class="comment-list">{}</ol>', "<li><p>{}</p></li>", 6, 30), ('<div class="user-comments">{}</div>', "<div>{}</div>", 5, 30),
]
END = [
    ("<footer>{}</footer>", "{}", 1, 12), ("<footer>{}</footer>", "<p>{}</p>", 3, 12), ('<div class="footer">{}</div>', "<p>{}</p>", 3, 10),
    ('<div id="footer"><ul>{}</ul></div>', '<li><a href="/x">{}</a></li>', 6, 2), ('<div class="copyright">{}</div>', "{}", 1, 6),
]


def _prose(rng: random.Random, words: int) -> str:
    letters = rng.choice(["etaoinshrdlu", "enisratdhulcgmobwfkzüäöß", "esaitnrulodcpmévqfbghàèç", "eaosrnidlctumpbgvyqhfzó"])
    text = " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 10))) for _ in range(max(1, words)))
    return text.capitalize() + rng.choice([".", ".", "", "!", " &amp; co.", " &copy;"])


def laid_out_page(rng: random.Random) -> tuple[str, list[int]]:
    """A page and, for each of its blocks in order, whether it belongs to the article."""
    labels: list[int] = []

    def part(layout: tuple[str, str, int, int], label: int = 0) -> str:
        around, each, most, words = layout
        count = rng.randint(1, most)
        labels.extend([label] * count)
        return around.format("".join(each.format(_prose(rng, rng.randint(1, 2 * words))) for _ in range(count)))

    def some(layouts: list, most: int) -> str:
        return "".join(part(layout) for layout in rng.sample(layouts, rng.randint(0, most)))

    title = part(("<html><head>{}<style>p{{}}</style></head><body>", "<title>{}</title>", 1, 8)) if rng.random() < 0.9 else ""
    top = some(BEFORE, 3) + some(BETWEEN, 1)
    article = []
    if rng.random() < 0.97:
        if rng.random() < 0.8:
            article.append(part(("{}", rng.choice(HEADINGS), 1, 8), 1))
        words = rng.choice([3, 30, 100])
        for _ in range(int(rng.choice([2, 6, 15, 60]) * rng.random()) + 1):
            article.append(part(("{}", rng.choice(PROSE), 1, words), 1))
            if rng.random() < 0.03:
                article.append(part(rng.choice(BETWEEN)))
    body = rng.choice(ARTICLES).format("".join(article))
    bottom = some(BETWEEN, 1) + some(AFTER, 2) + some(END, 1)
    return title + top + body + bottom + rng.choice(["</body></html>", ""]), labels


def trained_labeller(pages: int = TRAINING_PAGES, rounds: int = TRAINING_ROUNDS, seed: int = 0) -> BlockLabeller:
    """A labeller trained on so many laid-out pages; the same for the same arguments."""
    rng, places, rows, labels = random.Random(seed), WordPlaces(), [], []
    for _ in range(pages):
        html, wanted = laid_out_page(rng)
        blocks = page_blocks(html)
        if len(blocks) == len(wanted) > 0:
            rows.append(block_vectors(blocks, places))
            labels.append(np.array(wanted, np.float32))
    labeller = BlockLabeller(seed)
    labeller.fit(rows, labels, rounds)
    return labeller
