"""Web pages as sequences of text blocks, and made-up page layouts to learn from."""

from __future__ import annotations

import html
import re
from collections import Counter
from random import Random
from typing import NamedTuple

#: Elements whose content is not markup; without an end tag they reach to the end of the page.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "title", "textarea")}
#: Elements left out with all they hold, if they have an end tag.
HIDDEN = frozenset("template noscript svg select".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr del ins".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that end an open one of the same kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
#: A comment, a tag or a declaration.  A tag whose attributes hold no angle brackets is matched whole, else up to its name.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^<>\"']|\"[^<>\"]*\"|'[^<>']*')*+>)?|<[!?][^>]*>",
    re.S | re.I,
)
STOPS = re.compile("[>\"']")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME_PARTS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """Text of a leaf, the different names of the elements around it, and its characters inside links."""

    text: str
    path: tuple[str, ...]
    linked: int


class Tag(NamedTuple):
    """A tag and its place; comments and elements that are left out have no name."""

    start: int
    end: int
    name: str = ""
    ends: bool = False
    attributes: str = ""


def tag_end(page: str, at: int, known: dict[int, int]) -> int:
    """End of the tag whose attributes start at ``at``: after the first ``>`` that is not quoted, or else after any.

    ``known`` keeps what was found for each quote, so that no part of a page is read again
    for every tag before it.
    """
    start, quotes, end = at, [], 0
    while not end and (stop := STOPS.search(page, at)):
        if stop[0] == ">":
            end = stop.end()
        elif stop.start() in known:
            end = known[stop.start()]
            break
        else:
            quotes.append(stop.start())
            at = page.find(stop[0], stop.end()) + 1
            if not at:
                break
    known.update(dict.fromkeys(quotes, end))
    return end or page.find(">", start) + 1


def tags(page: str) -> list[Tag]:
    """Tags of a page in order; the time grows with the page's length, whatever it holds."""
    found: list[Tag] = []
    opened: list[tuple[str, int]] = []
    hidden, known = Counter(), {}
    at, last = 0, page.rfind(">") + 1
    while tag := MARKUP.search(page, at, last):
        at, ends, name = tag.end(), tag[1] == "/", (tag[2] or "").lower()
        if name and not tag[3]:
            at = tag_end(page, at, known)
        elif tag[0].startswith("<!--") and not (tag[0].endswith("-->") and len(tag[0]) > 6):
            at = len(page)
        attributes = page[tag.end(2) : at - 1] if name else ""
        empty = page[at - 2 : at] == "/>"
        if name in HIDDEN:
            if ends and hidden[name]:
                closed = ""
                while closed != name:
                    closed, first = opened.pop()
                    hidden[closed] -= 1
                start = found[first].start
                del found[first:]
                found.append(Tag(start, at))
                continue
            if not ends and not (empty and name == "svg"):
                opened.append((name, len(found)))
                hidden[name] += 1
            name = ""
        elif name in RAW and not ends:
            # Only inside a drawing can these elements be empty.
            if not (empty and hidden["svg"]):
                end = RAW[name].search(page, at)
                at = end.end() if end else len(page)
            name = ""
        found.append(Tag(tag.start(), at, name, ends, attributes))
    if (comment := page.find("<!--", at)) >= 0:
        found.append(Tag(comment, len(page)))
    return found


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order.

    Inline elements stay inside a block, a line break counts as white space, and
    character references are decoded.  Scripts, styles, comments and the page title have no blocks.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    around: Counter[str] = Counter()
    parts: list[str] = []
    links = linked = last = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            found.append(Block(text, tuple(around), linked))
        parts.clear()
        linked = 0

    def leave() -> str:
        name, names = stack.pop()
        for n in names:
            around[n] -= 1
            if not around[n]:
                del around[n]
        return name

    for start, end, name, ends, attributes in tags(page):
        if start > last:
            parts.append(page[last:start])
            linked += (start - last) * (links > 0)
        last = end
        if name == "br":
            parts.append(" ")
        elif name == "a":
            links = 0 if ends else 1
        if not name or name in INLINE or name == "br":
            continue
        close()
        if name in VOID:
            continue
        if ends:
            if name in around:
                while leave() != name:
                    pass
                links = 0
        else:
            if stack and name in SIBLINGS and stack[-1][0] == name:
                leave()
            named = " ".join("".join(m) for m in NAMES.findall(attributes)).lower() if attributes else ""
            stack.append((name, (name, *("." + p for p in NAME_PARTS.findall(named)))))
            around.update(stack[-1][1])
    parts.append(page[last:])
    close()
    return found


#: Parts around an article: markup, names of their elements and words they tend to hold.
SURROUNDINGS = {
    "menu": ("nav div ul header", "menu nav navigation navbar topbar breadcrumb links", "home about contact news login search shop"),
    "header": ("header div", "header masthead banner logo top site", "welcome subscribe sign in today edition"),
    "footer": ("footer div", "footer bottom copyright legal site", "copyright rights reserved privacy terms imprint"),
    "sidebar": ("aside div section", "sidebar related widget popular recommended teaser", "related popular more read latest trending"),
    "notice": ("div section dialog", "cookie consent notice banner gdpr popup modal", "cookies accept consent privacy settings agree"),
    "advert": ("div aside section ins", "ad ads advert sponsored promo banner advertisement", "buy now offer sale sponsored advertisement"),
    "form": ("form div", "form newsletter signup search login subscribe", "email password submit subscribe search send"),
    "comments": ("section div ol", "comments comment replies discussion thread respond", "reply comment posted says ago report"),
}
ARTICLE = ("article main div section", "article content post entry story main body text")


def layout(random: Random) -> tuple[str, set[str]]:
    """A made-up page and the texts of its article's blocks."""
    letters = "th an er on in re ed es ti ou st en or le de un la sch".split()
    word = lambda: "".join(random.choices(letters, k=random.randint(1, 4)))
    main: set[str] = set()

    def sentence(least: int, most: int, hints: str = "") -> str:
        words = [random.choice(hints.split()) if hints and random.random() < 0.25 else word() for _ in range(random.randint(least, most))]
        return " ".join(words).capitalize() + random.choice([".", ".", "", "!"])

    def around(kind: str) -> str:
        tags, names, hints = SURROUNDINGS[kind]
        tag, named = random.choice(tags.split()), random.choice(names.split())
        plain = tag in ("nav", "header", "footer", "aside", "form") and random.random() < 0.6
        open_tag = f"<{tag}>" if plain else f'<{tag} {random.choice(["class", "id"])}="{named}">'
        n = random.randint(1, 7)
        if kind == "menu" or random.random() < 0.2:
            return open_tag + "<ul>" + "".join(f'<li><a href="/">{sentence(1, 3, hints)}</a></li>' for _ in range(n)) + f"</ul></{tag}>"
        if kind in ("comments", "sidebar"):
            return open_tag + "".join(f"<p>{sentence(3, 50, hints)}</p>" for _ in range(n)) + f"</{tag}>"
        return open_tag + sentence(2, 25, hints) + f"</{tag}>"

    def article() -> str:
        tag, name = random.choice(ARTICLE[0].split()), random.choice(ARTICLE[1].split())
        plain = tag in ("article", "main") and random.random() < 0.7
        parts = [f"<{tag}>" if plain else f'<{tag} class="{name}">']
        for i in range(random.randint(1, 25)):
            text = sentence(1, random.choice([4, 15, 120])) if random.random() < 0.97 else " ".join([word()] * random.randint(5, 120))
            main.add(text)
            kind = "h1" if i == 0 and random.random() < 0.8 else random.choice(["p"] * 12 + ["h2", "li", "blockquote", "td", "pre"])
            parts.append(f"<{kind}>{text}</{kind}>")
            if random.random() < 0.04:
                parts.append(around(random.choice(["advert", "notice", "form", "sidebar"])))
        if random.random() < 0.1:
            parts.append(around("comments"))
        return "".join(parts) + f"</{tag}>"

    before = [around(k) for k in ("notice", "header", "menu", "advert", "form", "sidebar") if random.random() < 0.5]
    after = [around(k) for k in ("comments", "sidebar", "advert", "form", "notice", "footer") if random.random() < 0.5]
    return "<html><body>" + "".join([*before, article(), *after]) + "</body></html>", main
