"""Cut web pages into text blocks, and compose pages whose blocks are known."""

from __future__ import annotations

import html
import random
import re
from collections.abc import Sequence
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|title|noscript|svg|iframe|object)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"  # a value is quoted only right after its =
    r"|<[/!?a-zA-Z][^>]*+>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that stand in a line of text; all others start a block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Block(NamedTuple):
    """A block's text, the elements around it with their names, and the share of its text in links."""

    text: str
    path: tuple[str, ...]
    linked: float


def text_blocks(page: str) -> list[Block]:
    """All blocks with text, in page order: references decoded, white space as one space."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    held: list[str] = []
    links = in_links = at = 0

    def close() -> None:
        nonlocal in_links
        text = " ".join("".join(held).split())
        if text:
            blocks.append(Block(text, tuple(n for _, names in stack for n in names), min(1.0, in_links / len(text))))
        held.clear()
        in_links = 0

    def add(text: str) -> None:
        nonlocal in_links
        if text:
            held.append(html.unescape(text) if "&" in text else text)
            in_links += len(held[-1]) if links else 0

    for found in _MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close()
        elif tag == "br":
            held.append(" ")
        if found[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in _VOID:
            if tag not in _INLINE:  # a new block ends an open paragraph
                depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == "p"), None)
                if depth is not None:
                    del stack[depth:]
            names = [p.lower() for groups in _NAMES.findall(found[4]) for g in groups for p in _NAME_PARTS.findall(g)] if found[4] else []
            stack.append((tag, (f"<{tag}>", *names)))
        links = sum(t == "a" for t, _ in stack)
    add(page[at:])
    close()
    return blocks


#: Elements around a page's main text, and around each kind of other text.
_MAIN = ("article", "article", "article", "main", "div.content", "div.post", "div.entry-content", "section.story", "div.article-body", "div#main", "div.text", "")
_OTHER = {
    "menu": ("nav", "ul.menu", "div.navbar", "div.breadcrumbs", "div#navigation", "div.nav-links"),
    "header": ("header", "div.header", "div.masthead", "div#top", "div.site-title"),
    "footer": ("footer", "div.footer", "div.copyright", "div.legal", "div#bottom"),
    "sidebar": ("aside", "div.sidebar", "div.related", "div.widget", "div.recommended", "div.most-read"),
    "notice": ("div.notice", "div.cookie-consent", "div.banner", "div.newsletter", "div.popup", "div.alert", "div.gdpr"),
    "advert": ("div.ad", "div.ads", "div.advert", "div.advertisement", "div.sponsored", "div.promo", "aside.ad"),
    "form": ("form", "form.search", "div.login", "form.subscribe", "fieldset"),
    "comments": ("section.comments", "div.comments", "ol.comment-list", "div#comments", "div.discussion", "div.comment", "div.replies"),
}
_PHRASES = ("Home", "About us", "Contact", "Log in", "Search", "Subscribe to our newsletter", "We use cookies", "Accept all", "Privacy policy",
            "Terms of use", "All rights reserved", "© 2024", "Share this", "Reply", "Read more", "Sponsored", "Most read", "Leave a comment")
FIRST_MAIN, FIRST_OTHER = "\ue000", "\ue001"  # private characters that mark composed blocks


def _wrap(around: str, inside: str) -> str:
    tag, kind, name = re.match(r"(\w*)([.#]?)(.*)", around).groups()
    if not tag:
        return inside
    return f"<{tag}{f' {'class' if kind == '.' else 'id'}="{name}"' if kind else ''}>{inside}</{tag}>"


def compose_page(rng: random.Random, words: Sequence[str]) -> str:
    """A made-up page for training: each block starts with FIRST_MAIN or FIRST_OTHER.

    Layouts, element names and the order of parts vary; other text can stand inside the main part, and
    some pages have meaningless names, so that the words and the neighbouring blocks must tell.
    """

    def prose(least: int, most: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(least, most)))

    def other(kind: str) -> str:
        tag = rng.choice(("p", "div", "li", "h3", "span", "")) if kind not in ("menu",) else "li"
        texts = [rng.choice(_PHRASES) if rng.random() < 0.4 else prose(1, 3 if kind in ("menu", "form") else 40) for _ in range(rng.randint(1, 6))]
        if tag in ("", "span"):
            texts = texts[:1]
        links = kind == "menu" or rng.random() < 0.2
        inside = "".join(_wrap(tag, f'<a href="/x">{FIRST_OTHER}{t}</a>' if links else FIRST_OTHER + t) for t in texts)
        return _wrap(rng.choice(_OTHER[kind]), f"<ul>{inside}</ul>" if tag == "li" else inside)

    main = [f"<h1>{FIRST_MAIN}{prose(3, 12)}</h1>"] * (rng.random() < 0.9)
    for _ in range(round(100 ** rng.random()) if rng.random() < 0.2 else rng.randint(1, 12)):
        tag = rng.choices(("p", "h2", "li", "blockquote", "div", "td", "pre"), (20, 2, 2, 1, 1, 1, 1))[0]
        main.append(f"<{tag}>{FIRST_MAIN}{rng.choice(_PHRASES) if rng.random() < 0.03 else prose(1, 8 if tag == 'h2' or rng.random() < 0.3 else 120)}{'' if tag == 'p' and rng.random() < 0.1 else f'</{tag}>'}")
        if rng.random() < 0.06:
            main.append(other(rng.choice(("advert", "sidebar", "notice", "form"))))
    if rng.random() < 0.2:
        main.append(other("comments"))
    before = [other(k) for k in ("notice", "header", "menu", "advert", "form", "sidebar") if rng.random() < 0.45]
    after = [other(k) for k in ("comments", "sidebar", "advert", "form", "notice", "footer", "menu") if rng.random() < 0.4]
    rng.shuffle(before)
    page = "".join([*before, _wrap(rng.choice(_MAIN), "".join(main)), *after])
    if rng.random() < 0.1:
        page = re.sub(r'(class|id)="[^"]*"', lambda _: f'class="x{rng.randrange(999)}"', page)
    return f"<html><body>{_wrap('div.page', page) if rng.random() < 0.4 else page}</body></html>"
