"""Main text of web pages, found by a linear-chain conditional random field.

A page becomes its leaf blocks in page order. A block is described by the tags and class names
above it and by its text: length, share of links, punctuation. The field is trained on labelled
pages (:mod:`quarry.llm.example_pages`); Viterbi decoding then picks the most probable sequence
of labels, so a block also counts by its neighbours.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read
from quarry.llm.example_pages import labelled_page

TRAINING_PAGES, TRAINING_STEPS, RIDGE = 600, 200, 0.02

#: A comment, a declaration, or a tag with its attributes.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PART = re.compile(r"[a-z]+")
#: Elements whose content is never text of the page.
_UNSEEN = frozenset("head script style noscript template svg iframe select textarea title object".split())
#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: A new element of these kinds ends an open one of the same kind.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

Block = tuple[str, tuple[str, ...], int]


def blocks(page: str | None) -> list[Block]:
    """Leaf blocks in page order: text, description of the elements above, and characters inside links.

    Character references are decoded and white space becomes single spaces. Unclosed and
    stray tags are tolerated.
    """
    page = page or ""
    found: list[Block] = []
    parts: list[str] = []
    above: list[tuple[str, tuple[str, ...]]] = []
    linked = at = in_link = hidden = 0

    def end_block() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            found.append((text, above[-1][1] if above else (), linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            parts.append(text)
            linked += len(text) * (in_link > 0)

    while match := _TAG.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            end_block()
        if match[1]:
            in_link -= tag == "a" and in_link > 0
            if tag not in _INLINE and any(name == tag for name, _ in above):
                while above.pop()[0] != tag:
                    pass
            continue
        if tag in ("script", "style"):  # raw text up to the end tag
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in _UNSEEN:
            end = re.compile(rf"</{tag}\b[^>]*>|<body\b", re.I).search(page, at)
            at = len(page) if not end else end.start() if end[0][1] != "/" else end.end()
        elif tag == "a":
            in_link += 1
        elif tag not in _VOID and tag not in _INLINE:
            if tag in _SELF_CLOSING and above and above[-1][0] == tag:
                above.pop()
            names = [part for m in _NAMES.finditer(match[3]) for part in _NAME_PART.findall((m[1] or m[2] or m[3] or "").lower())]
            path = above[-1][1] if above else ()
            above.append((tag, (*path, tag, *(f".{n}" for n in names))))
    add(page[at:])
    end_block()
    return found


def text_features(text: str, linked: int) -> tuple[str, ...]:
    size = len(text)
    return (f"size {min(10, size.bit_length())}", f"links {min(4, 4 * linked // size)}", f"end {text[-1] in '.!?:;'}", f"rights {'©' in text}")


@dataclass(frozen=True)
class BlockField:
    """Weights of the field: per feature in favour of "article", and between neighbouring labels."""

    features: dict[str, float]
    change: tuple[tuple[float, float], tuple[float, float]]

    def label(self, page: list[Block], paths: dict[tuple[str, ...], float]) -> list[int]:
        """Most probable labels (Viterbi). ``paths`` remembers the weights of element paths."""
        (stay0, up), (down, stay1) = self.change
        other = main = 0.0
        back = []
        for k, (text, path, linked) in enumerate(page):
            if path not in paths:
                paths[path] = sum(self.features.get(f, 0.0) for f in set(path))
            favour = paths[path] + sum(self.features.get(f, 0.0) for f in text_features(text, linked)) + self.features["any"]
            if k:
                back.append((main + down > other + stay0, main + stay1 > other + up))
                other, main = max(other + stay0, main + down), max(other + up, main + stay1)
            main += favour
        labels = [int(main > other)] if page else []
        for came in reversed(back):
            labels.append(int(came[labels[-1]]))
        return labels[::-1]


def train(pages: list[tuple[list[Block], list[int]]], steps: int = TRAINING_STEPS) -> BlockField:
    """Fit the field to labelled pages: gradient steps on the penalised likelihood, all pages at once."""
    names = sorted({f for page, _ in pages for text, path, linked in page for f in (*path, *text_features(text, linked))} | {"any"})
    column = {n: k for k, n in enumerate(names)}
    longest = max(len(labels) for _, labels in pages)
    x = np.zeros((len(pages), longest, len(names)), np.float32)
    y, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for i, (page, labels) in enumerate(pages):
        y[i, : len(labels)], real[i, : len(labels)] = labels, True
        for k, (text, path, linked) in enumerate(page):
            x[i, k, [column[f] for f in {*path, *text_features(text, linked), "any"}]] = 1
    flat = x.reshape(-1, len(names))
    both = real[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)], float)
    weights, change = np.zeros(len(names)), np.zeros((2, 2))
    moments = np.zeros((2, len(names) + 4))
    for step in range(1, steps + 1):
        score = np.zeros((len(pages), longest, 2))
        score[..., 1] = (flat @ weights.astype(np.float32)).reshape(len(pages), longest)
        forward, backward = score.copy(), np.zeros_like(score)
        for k in range(1, longest):
            forward[:, k] += np.logaddexp.reduce(forward[:, k - 1, :, None] + change, axis=1)
            forward[:, k] = np.where(real[:, k, None], forward[:, k], forward[:, k - 1])
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        for k in range(longest - 2, -1, -1):
            later = np.logaddexp.reduce(change + (score[:, k + 1] + backward[:, k + 1])[:, None, :], axis=2)
            backward[:, k] = np.where(real[:, k + 1, None], later, 0.0)
        chance = np.exp(forward[..., 1] + backward[..., 1] - total[:, None]) * real
        pair = np.exp(forward[:, :-1, :, None] + change + (score + backward)[:, 1:, None, :] - total[:, None, None, None]) * both[..., None, None]
        slope = np.append(((y * real - chance).reshape(-1) @ flat) - RIDGE * weights, (seen - pair.sum(axis=(0, 1)) - RIDGE * change).ravel()) / len(pages)
        moments[0], moments[1] = 0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, change = weights + move[:-4], change + move[-4:].reshape(2, 2)
    return BlockField(dict(zip(names, weights.tolist())), tuple(map(tuple, change.tolist())))


def labelled_blocks(pieces: list[tuple[str, int]]) -> tuple[list[Block], list[int]]:
    """Blocks of a composed page with their labels, read off marks put around every piece's text."""
    marked = "".join(re.sub(r">([^<]+)", lambda m, mark="\x02" if label else "\x03": f">{mark}{m[1]}", piece) for piece, label in pieces)
    found = blocks(marked)
    clean = [(text.replace("\x02", "").replace("\x03", ""), path, linked) for text, path, linked in found]
    kept = [(c, int("\x02" in text)) for c, (text, _, _) in zip(clean, found) if c[0].strip()]
    return [c for c, _ in kept], [label for _, label in kept]


def trained_field(pages: int = TRAINING_PAGES, seed: int = 5) -> BlockField:
    rng = random.Random(seed)
    return train([labelled_blocks(labelled_page(rng)) for _ in range(pages)])


def extract_main_text(pages: DataFrame, field: BlockField, html_col: str = "html") -> DataFrame:
    """Main text of every page.

    Returns ``page`` (the input row without its html, as a struct, so names never clash) and
    ``text``: the article's blocks in page order, joined by one space. Null, empty and
    article-less pages have the text "". Repeated rows are each extracted.
    """
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        paths: dict[tuple[str, ...], float] = {}
        for batch in batches:
            texts = []
            for page in batch:
                found = blocks(page)
                texts.append(" ".join(text for (text, _, _), label in zip(found, field.label(found, paths)) if label))
            if len(paths) > 100_000:
                paths = {}
            yield pd.Series(texts, dtype=object)

    return pages.select(F.struct(*[c for c in pages.columns if c != html_col]).alias("page"), F.pandas_udf(extract, "string")(F.col(html_col)).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    found = extract_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"), trained_field())
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
