"""Labelled web pages for training the main-text extractor.

Pages are composed from the layouts that sites commonly use. Every leaf block is known to
belong to the article or not, because the composer puts it there. The wording is random; the
extractor looks at structure, lengths, links and punctuation only.
"""

from __future__ import annotations

import random

#: Containers in which sites put an article.
ARTICLE = ("<article>", "<main>", "<main><article>", '<div class="post-content">', '<div id="content">', '<div class="article-body">',
           '<section class="story">', '<div role="main">', '<div class="entry">', "<div>")
#: What else stands on pages: opening tags, shape of the text inside.
AROUND = (
    ("<nav><ul>", "menu"), ('<div class="menu"><ul>', "menu"), ('<header class="site-header">', "line"), ("<header><nav><ul>", "menu"),
    ('<div class="breadcrumbs">', "links"), ('<aside class="sidebar">', "teasers"), ("<aside>", "teasers"), ('<div class="related">', "teasers"),
    ('<div class="cookie-notice">', "notice"), ('<div role="alert" class="banner">', "notice"), ('<div class="ad">', "notice"),
    ('<div class="advertisement promo">', "notice"), ('<div class="sponsored">', "notice"), ('<form class="newsletter">', "form"),
    ('<form action="/search">', "form"), ('<section id="comments">', "comments"), ('<div class="comment-list">', "comments"),
    ("<footer>", "rights"), ('<div class="footer">', "rights"), ('<div class="share social">', "links"),
)
SYLLABLES = "ba co den er fil gra hon in jo kel lam mo nar os pra qui ro sen tal um ver wis yo zen".split()


def words(rng: random.Random, low: int, high: int) -> str:
    text = " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))
    return text.capitalize()


def sentences(rng: random.Random, low: int, high: int) -> str:
    return " ".join(words(rng, 1, 18) + rng.choice("...?!") for _ in range(rng.randint(low, high)))


def _around(rng: random.Random, shape: str) -> str:
    link = lambda: f'<a href="/{rng.randint(1, 999)}">{words(rng, 1, 4)}</a>'
    return {
        "menu": lambda: "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 8))),
        "links": lambda: " &gt; ".join(link() for _ in range(rng.randint(2, 5))),
        "line": lambda: f"<p>{words(rng, 1, 8)}</p>",
        "teasers": lambda: "".join(f"<h3>{link()}</h3><p>{sentences(rng, 1, 2)}</p>" for _ in range(rng.randint(1, 4))),
        "notice": lambda: rng.choice((f"<p>{sentences(rng, 1, 3)}</p>", sentences(rng, 1, 3))),
        "form": lambda: f"<label>{words(rng, 1, 4)}</label><input><button>{words(rng, 1, 2)}</button>",
        "comments": lambda: "".join(f'<div class="comment"><b>{words(rng, 1, 2)}</b><p>{sentences(rng, 1, 5)}</p></div>' for _ in range(rng.randint(1, 5))),
        "rights": lambda: f"&copy; {words(rng, 1, 4)} &middot; {sentences(rng, 1, 2)}",
    }[shape]()


def labelled_page(rng: random.Random) -> list[tuple[str, int]]:
    """Pieces of one page in order, each with label 1 (article) or 0."""
    close = lambda opened: "".join(f"</{tag.split()[0].strip('<>')}>" for tag in reversed(opened.split("><")))
    extra = lambda: (lambda o: (o[0] + _around(rng, o[1]) + close(o[0]), 0))(rng.choice(AROUND))
    container = rng.choice(ARTICLE)
    page = [(f"<html><head><title>{words(rng, 2, 9)}</title></head><body>", 0)]
    page += [extra() for _ in range(rng.randint(0, 4))]
    page.append((container + f"<h1>{words(rng, 2, 14)}</h1>", 1))
    for _ in range(rng.randint(1, 12)):
        kind = rng.random()
        if kind < 0.07:
            page.append(extra())
        elif kind < 0.15:
            page.append((f"<ul><li>{words(rng, 2, 12)}</li><li>{sentences(rng, 1, 2)}</li></ul>", 1))
        elif kind < 0.25:
            page.append((f"<h2>{words(rng, 1, 8)}</h2>", 1))
        else:
            page.append((f"<{(tag := rng.choice(('p', 'p', 'p', 'p', 'blockquote', 'div')))}>{sentences(rng, 1, 9)}</{tag}>", 1))
    page.append((close(container), 1))
    page += [extra() for _ in range(rng.randint(0, 4))]
    return [*page, ("</body></html>", 0)]
