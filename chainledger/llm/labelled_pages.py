"""Labelled pages that the page model is fitted on.

The pages are made up: each puts an article of random words into one of the
usual layouts, with menus, notices, adverts, forms and reader comments around
and inside it.  Elements that are content carry the class ``MARK``.
"""

from __future__ import annotations

import random

MARK = "is-content"
PAGES = 600


def _words(r: random.Random, low: int, high: int) -> str:
    word = lambda: "".join(r.choice(["ba", "en", "ti", "or", "the", "an", "ry", "es", "ou", "ch", "le", "ko"]) for _ in range(r.randint(1, 4)))
    words = [word() for _ in range(r.randint(low, high))]
    for k in range(7, len(words), r.randint(7, 15)):
        words[k] += "."
    return " ".join(words).capitalize()


def _article(r: random.Random) -> str:
    """Headings, paragraphs, lists and quotes, all marked; now and then an advert or a share bar between them."""
    c = f'class="{MARK}"'
    title = f"<h1 {c}>{_words(r, 2, 9)}</h1>"
    parts = [r.choice([title, title, title, f"<header {c}>{title}</header>", f"<header {c}>{title}<p {c}>{_words(r, 2, 20)}</p></header>",
                       f"<h2 {c}>{_words(r, 2, 9)}</h2>", "", ""])]
    if r.random() < 0.25:
        parts.append(f'<div class="{r.choice(["share-bar", "social", "byline-share"])}"><a href="#">{_words(r, 1, 2)}</a> <a href="#">{_words(r, 1, 1)}</a></div>')
    for _ in range(r.choice([1, 1, 2, 3, 5, 9])):
        kind, text = r.random(), _words(r, 1, r.choice([4, 30, 120])) + r.choice([".", ".", ".", "", "!"])
        if kind < 0.6:
            parts.append(f"<p {c}>{text}</p>")
        elif kind < 0.7:
            parts.append(f"<p {c}><b {c}>{text}</b> {_words(r, 1, 9)} <a {c} href='/x'>{_words(r, 1, 3)}</a>.</p>")
        elif kind < 0.76:
            parts.append(f"<p {c}><b {c}>{text}<br><p {c}>{_words(r, 1, 60)}.</p>")  # the bold element stays open
        elif kind < 0.82:
            parts.append(f"<h{(h := r.randint(2, 4))} {c}>{_words(r, 1, 6)}</h{h}>")
        elif kind < 0.88:
            items = "".join(f"<li {c}>{_words(r, 2, 14)}</li>" for _ in range(r.randint(2, 5)))
            parts.append(f"<ul {c}>{items}</ul>")
        elif kind < 0.92:
            parts.append(f"<blockquote {c}><p {c}>{text}</p></blockquote>")
        elif kind < 0.95:
            parts.append(f"<table {c}><tr {c}><td {c}>{_words(r, 1, 4)}</td><td {c}>{_words(r, 1, 4)}</td></tr></table>")
        else:
            parts.append(_other(r, r.choice(["advert", "related", "newsletter"])))
    return "".join(parts)


def _other(r: random.Random, kind: str) -> str:
    """Something that isn't part of the article."""
    links = "".join(f'<li><a href="/{k}">{_words(r, 1, 3)}</a></li>' for k in range(r.randint(2, 7)))
    text = _words(r, 2, r.choice([8, 25, 60])) + "."
    if kind == "menu":
        return r.choice([f"<nav><ul>{links}</ul></nav>", f'<div class="menu"><ul>{links}</ul></div>', f'<ul id="main-nav">{links}</ul>',
                         f'<div role="navigation">{links}</div>', f'<div class="breadcrumbs"><a href="/">{_words(r, 1, 2)}</a> &gt; {_words(r, 1, 2)}</div>'])
    if kind == "header":
        return r.choice([f"<header><p>{_words(r, 1, 5)}</p></header>", f"<header><h1>{_words(r, 1, 3)}</h1></header>", f'<div id="header"><h2>{_words(r, 1, 3)}</h2><p>{text}</p></div>',
                         f'<div class="masthead">{text}</div>', f"<header><h1>{_words(r, 1, 3)}</h1><nav><ul>{links}</ul></nav></header>"])
    if kind == "footer":
        return r.choice([f"<footer>&copy; {text}</footer>", f'<div class="footer"><p>&copy; {text}</p><ul>{links}</ul></div>',
                         f"<footer><p>{text}</p><p>{text}</p></footer>", f'<div id="site-footer">{text}</div>'])
    if kind == "side":
        return r.choice([f"<aside><h3>{_words(r, 1, 3)}</h3><p>{text}</p></aside>", f'<div class="sidebar"><h3>{_words(r, 1, 3)}</h3><ul>{links}</ul><p>{text}</p></div>',
                         f'<div class="widget"><p>{text}</p></div>'])
    if kind == "advert":
        return r.choice([f'<div class="ad">{text}</div>', f'<div class="{r.choice(["advert", "sponsored", "promo-box", "ad-slot"])}"><p>{text}</p><a href="#">{_words(r, 1, 3)}</a></div>',
                         f'<aside class="ad"><p>{text}</p></aside>'])
    if kind == "notice":
        name = r.choice(["cookie-notice", "consent", "gdpr-banner", "notice", "alert"])
        return f'<div {r.choice(["class", "id"])}="{name}"><p>{text}</p><button>{_words(r, 1, 1)}</button></div>'
    if kind == "newsletter":
        return r.choice([f'<form action="/s"><label>{text}</label><input name="q"></form>', f'<div class="newsletter"><p>{text}</p><form><input></form></div>'])
    if kind == "related":
        return r.choice([f'<div class="related"><h3>{_words(r, 1, 3)}</h3><ul>{links}</ul></div>', f'<section class="recommended"><ul>{links}</ul></section>'])
    comments = "".join(r.choice(['<div class="comment"><p>{0}</p></div>', "<li><b>{1}</b><p>{0}</p></li>", "<article><p>{0}</p></article>", "<p>{0}</p>"]).format(
        _words(r, 3, 50) + ".", _words(r, 1, 2)) for _ in range(r.randint(1, 5)))
    return r.choice([f'<section class="comments"><h2>{_words(r, 1, 2)}</h2>{comments}</section>', f'<div id="comments">{comments}</div>',
                     f'<ol class="comment-list">{comments}</ol>', f'<div class="reader-comments"><h3>{_words(r, 1, 3)}</h3>{comments}</div>'])


def labelled_pages(number: int = PAGES, seed: int = 7) -> list[str]:
    """``number`` pages; the same for the same seed."""
    r = random.Random(seed)
    pages = []
    for _ in range(number):
        around = r.choice(['<article class="{m}">{a}{i}</article>', '<article class="{m}">{a}{i}</article>', '<main><article class="{m}">{a}{i}</article></main>',
                           '<main class="{m}">{a}{i}</main>', '<div id="content" class="{m}">{a}{i}</div>', '<div class="post-body {m}">{a}{i}</div>',
                           '<div class="container"><div class="entry-content {m}">{a}</div>{i}</div>', '<section class="story {m}">{a}</section>{i}',
                           '<div class="wrapper"><article class="{m}"><div class="article-text {m}">{a}</div>{i}</article></div>', '<div class="{m}">{a}</div>{i}'])
        inside = _other(r, "comments") if r.random() < 0.35 else ""
        before = "".join(_other(r, k) for k in ("notice", "header", "menu", "advert", "newsletter") if r.random() < 0.5)
        after = "".join(_other(r, k) for k in ("side", "related", "comments", "advert", "newsletter", "footer") if r.random() < 0.45)
        if r.random() < 0.35:  # layouts that name nothing
            around = r.choice(['<article class="{m}">{a}</article>{i}', '<main class="{m}">{a}</main>{i}', '<div class="{m}">{a}</div>{i}',
                               '<div><div class="{m}">{a}</div></div>{i}', '<section class="{m}">{a}</section>{i}', "{a}{i}"])
            before = "".join(_other(r, k) for k in ("header", "menu") if r.random() < 0.5)
            after = _other(r, "footer") if r.random() < 0.5 else ""
        pages.append(f"<html><head><title>{_words(r, 1, 5)}</title></head><body>{before}{around.format(m=MARK, a=_article(r), i=inside)}{after}</body></html>")
    return pages
