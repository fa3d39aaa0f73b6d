"""The main text of web pages, without menus, notices, adverts and reader comments.

Boosted trees give each element of a page the probability that it belongs to
the article.  The choice for the whole page is the most probable one in which
the article is made of whole branches: below an element that was cut out of the
article, nothing belongs to it.  The trees are trained on pages composed here
from common layouts, whose parts are known.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from riverbend.llm.boosting import Trees, boost
from riverbend.llm.html_tree import Page, page_features, read_page
from riverbend.llm.texts import map_texts

TRAINING_PAGES = 1200
# Marks the article's elements in training pages.
MAIN = "data-main"


def words(draw: random.Random, least: int, most: int) -> str:
    """Invented words; some end a clause."""
    found = ["".join(draw.choice("aeionrstlmdu") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(least, most))]
    return " ".join(w + draw.choice(["", "", "", "", "", "", ",", "."]) for w in found).capitalize()


def menu(draw: random.Random) -> str:
    entries = [f'<a href="/{i}">{words(draw, 1, 3)}</a>' for i in range(draw.randint(2, 9))]
    return "<ul>" + "".join(f"<li>{e}</li>" for e in entries) + "</ul>" if draw.random() < 0.7 else " | ".join(entries)


def aside_part(draw: random.Random) -> str:
    """One part of a page that is not its article."""
    text = words(draw, 1, 30)
    tag = draw.choice(["div", "section", "aside", "div"])
    return draw.choice(
        [
            lambda: f"<nav>{menu(draw)}</nav>",
            lambda: f'<{tag} class="{draw.choice(["menu", "navbar", "breadcrumb", "links related", "social share", "tags"])}">{menu(draw)}</{tag}>',
            lambda: f'<{tag} class="{draw.choice(["ad", "ads", "advert", "ad-slot", "sponsored", "promo banner"])}">{text}</{tag}>',
            lambda: f'<{tag} id="{draw.choice(["cookie-notice", "consent", "privacy-banner", "newsletter-signup"])}"><p>{text}</p><button>{words(draw, 1, 2)}</button></{tag}>',
            lambda: f"<aside><h3>{words(draw, 1, 4)}</h3>{menu(draw)}<p>{text}</p></aside>",
            lambda: f'<{tag} class="{draw.choice(["sidebar", "side-bar", "widget", "right-rail"])}"><h4>{words(draw, 1, 4)}</h4><p>{text}</p></{tag}>',
            lambda: f"<form><label>{words(draw, 1, 4)}</label><input name=q><button>{words(draw, 1, 2)}</button></form>",
            lambda: f"<dialog><p>{text}</p></dialog>",
        ]
    )()


def comments(draw: random.Random) -> str:
    tag = draw.choice(["article", "div", "li", "p"])
    entries = "".join(f'<{tag} class="{draw.choice(["comment", "reply", ""])}"><p>{words(draw, 3, 60)}</p></{tag}>' for _ in range(draw.randint(1, 8)))
    return f'<{draw.choice(["section", "div"])} {draw.choice(["id", "class"])}="{draw.choice(["comments", "comment-list", "disqus", "respond"])}"><h3>{words(draw, 1, 3)}</h3>{entries}</div></section>'


def article(draw: random.Random) -> str:
    """An article with every element marked, and sometimes with foreign parts inside."""
    heading = f"<h1 {MAIN}>{words(draw, 2, 12)}</h1>" if draw.random() < 0.85 else ""
    parts = [heading]
    for _ in range(draw.choice([0, 1, 1, 2, 3, 5, 8, 12, 20])):
        text = words(draw, 1, draw.choice([4, 30, 150]))
        tag = draw.choice(["p", "p", "p", "p", "p", "p", "h2", "blockquote", "div", "list", "table", "figure"])
        if tag == "list":
            items = "".join(f"<li {MAIN}>{words(draw, 1, 15)}</li>" for _ in range(draw.randint(1, 6)))
            parts.append(f"<ul {MAIN}>{items}</ul>")
        elif tag == "table":
            cells = "".join(f"<tr {MAIN}><td {MAIN}>{words(draw, 1, 3)}</td><td {MAIN}>{words(draw, 1, 3)}</td></tr>" for _ in range(draw.randint(1, 5)))
            parts.append(f"<table {MAIN}>{cells}</table>")
        elif tag == "figure":
            parts.append(f"<figure {MAIN}><img src=a.png><figcaption {MAIN}>{text}</figcaption></figure>")
        else:
            text = text.replace(" ", f' <a href="/x">{words(draw, 1, 2)}</a> ', draw.choice([0, 0, 1, 2]))
            parts.append(f"<{tag} {MAIN}>{text}</{tag}>" if draw.random() < 0.9 else f"<p {MAIN}><b>{text}<br><p {MAIN}>{text}</p>")
        if draw.random() < 0.05:
            parts.append(aside_part(draw))
    if len(parts) == 1 and not heading:
        parts.append(f"<p {MAIN}>{words(draw, 3, 40)}</p>")
    inside = "".join(parts)
    layout = draw.random()
    if layout < 0.5:
        return f"<article {MAIN}>{inside}</article>"
    if layout < 0.65:
        return f"<main {MAIN}>{inside}</main>"
    name = draw.choice(["content", "post-content", "entry", "article-body", "main-text", "story", "post", "page-content"])
    inner = f'<div {draw.choice(["id", "class"])}="{name}" {MAIN}>{inside}</div>'
    return inner if layout < 0.85 else f"<article {MAIN}>{inner}</article>" if layout < 0.95 else f"<div {MAIN}>{inside}</div>"


def training_page(draw: random.Random) -> str:
    before = "".join(aside_part(draw) for _ in range(draw.randint(0, 4)))
    after = "".join(aside_part(draw) for _ in range(draw.randint(0, 3)))
    head = draw.choice(["", f"<header><p>{words(draw, 1, 6)}</p>{menu(draw)}</header>", f'<div id="header">{words(draw, 1, 6)}</div>'])
    foot = draw.choice([f"<footer>&copy; {words(draw, 2, 25)}</footer>", f'<div class="footer">{words(draw, 2, 25)}{menu(draw)}</div>', ""])
    middle = article(draw) + (comments(draw) if draw.random() < 0.35 else "")
    if draw.random() < 0.3:
        middle = f'<div class="{draw.choice(["wrapper", "container", "row", "layout"])}">{before}{middle}{after}</div>'
        before = after = ""
    return f"<html><body>{head}{before}{middle}{after}{foot}</body></html>"


@lru_cache(1)
def article_trees(pages: int = TRAINING_PAGES, seed: int = 5) -> Trees:
    """Trees that tell article elements from others."""
    draw = random.Random(seed)
    read = [read_page(training_page(draw)) for _ in range(pages)]
    labels = np.array([MAIN in a for page in read for a in page.attributes], float)
    return boost(np.concatenate([page_features(p) for p in read]), labels)


def choose_elements(page: Page, scores: Sequence[float]) -> list[bool]:
    """The most probable set of article elements, given the log odds of each.

    On every way from the body down, elements lie first outside the article,
    then in it, then cut out of it.  Each element adds its log odds if it is in
    the article, and nothing otherwise.
    """
    n = len(scores)
    inside, outside = list(map(float, scores)), [0.0] * n
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        inside[parent] += max(inside[i], 0.0)  # a cut branch adds nothing
        outside[parent] += max(outside[i], inside[i])
    chosen, started = [False] * n, [False] * n
    for i in range(n):
        parent = page.parents[i]
        if parent >= 0 and started[parent]:
            chosen[i], started[i] = chosen[parent] and inside[i] > 0, True
        else:
            chosen[i] = started[i] = inside[i] > outside[i]
    return chosen


def article_text(page: Page, chosen: Sequence[bool]) -> str:
    """Text of the chosen elements, with single spaces inside and between blocks."""
    return " ".join("".join(text if chosen[node] else " " if text == " " else "" for node, text in page.pieces).split())


def extract_text(df: DataFrame, html: str = "html", keep: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns, ``text`` (the article) and ``n_chars``, its length.

    NULL and empty pages, and pages without an article, have an empty text.
    Broken markup is read as browsers do: open elements end with the page.
    Repeated rows each give their own row.
    """
    trees = article_trees()

    def make():
        def run(pages: list) -> tuple:
            read = [read_page(p or "") for p in pages]
            scores = trees.scores(np.concatenate([page_features(p) for p in read])) if read else []
            texts, at = [], 0
            for page in read:
                texts.append(article_text(page, choose_elements(page, scores[at : at + len(page.tags)])))
                at += len(page.tags)
            return texts, [len(t) for t in texts]

        return run

    return map_texts(df, html, keep, "text string, n_chars long", make)
