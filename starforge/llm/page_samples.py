"""Labelled web pages for training the main-text model.

All pages are made up: layouts seen across the web, filled with invented words. An element that
holds main text has the attribute ``data-main``, which the model's features never see.
"""

from __future__ import annotations

import random

SYLLABLES = "ba co du el fi go ha in jo ka lu mer no or pi qua ri so tan ul ver wo xi yo zen é ü ñ ст 語".split()

WRAPPERS = [
    ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"),
    ('<div class="content">', "</div>"), ('<div class="post-content">', "</div>"), ('<div id="main">', "</div>"),
    ('<div class="entry">', "</div>"), ('<div class="article-body">', "</div>"), ('<section class="story">', "</section>"),
    ("<div>", "</div>"), ('<div class="c12"><div class="x7">', "</div></div>"), ("<table><tr><td>", "</td></tr></table>"),
]
ADS = ["ad", "ads", "advert", "banner", "sponsored", "promo", "advertisement"]
NOTICES = ["cookie", "cookie-consent", "notice", "newsletter", "alert", "subscribe", "gdpr banner"]
SIDES = ["sidebar", "widget", "related", "share social", "recommended", "popular", "author-bio", "breadcrumbs"]
COMMENTS = ["comments", "comment-list", "replies", "discussion", "reader-comments", "responses"]
FOOTERS = ["footer", "site-footer", "copyright", "bottom legal"]


def sentence(rng: random.Random, least: int = 3, most: int = 14) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice(["."] * 6 + ["!", "?", ""])


def paragraph(rng: random.Random) -> str:
    text = " ".join(sentence(rng) for _ in range(rng.choice([1, 1, 2, 3, 5, 8])))
    return rng.choice([text, text, f"<b>{text}</b>", f'{text} <a href="/x">{sentence(rng, 1, 3)}</a>', f"{text}<br>{sentence(rng)}"])


def links(rng: random.Random) -> str:
    items = [f'<li><a href="/{k}">{sentence(rng, 1, 2)}</a></li>' for k in range(rng.randint(2, 7))]
    return "<ul>" + "".join(items) + "</ul>"


def other(rng: random.Random, kind: str) -> str:
    """A part of a page that is not its main text."""
    text, name = " ".join(sentence(rng) for _ in range(rng.randint(1, 4))), rng.choice
    if kind == "menu":
        return name([f"<nav>{links(rng)}</nav>", f'<div class="menu">{links(rng)}</div>', f"<header><nav>{links(rng)}</nav></header>", f'<ul class="nav">{links(rng)}</ul>'])
    if kind == "header":
        return name([f"<header><p>{text}</p></header>", f'<div id="header"><h2>{text}</h2></div>', f'<div class="header logo">{text}</div>'])
    if kind == "ad":
        return f'<div class="{name(ADS)}">{name([text, f"<p>{text}</p>"])}</div>'
    if kind == "notice":
        return f'<div class="{name(NOTICES)}"><p>{text}</p><button>{sentence(rng, 1, 2)}</button></div>'
    if kind == "side":
        return name([f"<aside><h3>{sentence(rng, 1, 3)}</h3><p>{text}</p></aside>", f'<div class="{name(SIDES)}"><p>{text}</p>{links(rng)}</div>', f"<aside>{links(rng)}</aside>"])
    if kind == "form":
        return f'<form><label>{sentence(rng, 1, 3)}</label><input name="q"><p>{text}</p><button>{sentence(rng, 1, 2)}</button></form>'
    if kind == "comments":
        said = "".join(f'<div class="comment"><p>{" ".join(sentence(rng) for _ in range(rng.randint(1, 4)))}</p></div>' for _ in range(rng.randint(1, 4)))
        return name([f'<section class="{name(COMMENTS)}"><h3>{sentence(rng, 1, 2)}</h3>{said}</section>', f'<div id="comments">{said}</div>'])
    return name([f"<footer>&copy; {text}</footer>", f"<footer><p>{text}</p></footer>", f'<div class="{name(FOOTERS)}">&copy; 2020 {text}</div>'])


def main_block(rng: random.Random) -> str:
    kind = rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "figcaption"])
    text = paragraph(rng) if kind == "p" else sentence(rng)
    block = f"<{kind} data-main>{text}</{kind}>"
    return {"li": f"<ul>{block}</ul>", "td": f"<table><tr>{block}</tr></table>", "figcaption": f"<figure>{block}</figure>"}.get(kind, block)


def labelled_pages(count: int = 400, seed: int = 11) -> list[str]:
    """Made-up pages with their main text marked."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        opened, closed = rng.choice(WRAPPERS[:9] if rng.random() < 0.85 else WRAPPERS)
        inside = [main_block(rng) for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8]))]
        if rng.random() < 0.85:
            inside.insert(0, f"<h1 data-main>{sentence(rng)}</h1>")
        if rng.random() < 0.4:
            inside.insert(rng.randint(0, len(inside)), other(rng, rng.choice(["ad", "side", "form", "notice"])))
        if rng.random() < 0.15:
            inside.append(other(rng, "comments"))
        before = [other(rng, kind) for kind in ("notice", "header", "menu", "ad", "side") if rng.random() < 0.5]
        after = [other(rng, kind) for kind in ("side", "comments", "form", "ad", "footer") if rng.random() < 0.5]
        pages.append(f"<html><body>{''.join(before)}{opened}{''.join(inside)}{closed}{''.join(after)}</body></html>")
    return pages
