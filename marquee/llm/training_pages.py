"""Made-up web pages with known main text, to train the extractor on.

Every page draws its own layout: which blocks surround the article, whether
they use the elements meant for them or plain ones with telling class names, and
where they stand.  Main text starts with the mark ``MAIN``.
"""

from __future__ import annotations

import random

MAIN = "\ue000"
SYLLABLES = "ba be da di do en er fa go ha in ka la le ma mi na no on or pa ra re sa se ta te ti to un va ve za".split()

WRAPPERS = (
    "article", "main", "div class=content", "div class=post-content", "div class=entry", 'div id="main"', "section",
    "div class=article-body", "div class=story", "div", "div itemprop=articleBody", 'div role="main"',
)
ASIDES = {
    "menu": ("nav", "div class=menu", "ul class=nav", 'div id="navbar"', "div class=breadcrumbs", "div class=topbar"),
    "header": ("header", "div class=header", 'div id="masthead"', "div class=site-header"),
    "footer": ("footer", "div class=footer", 'div id="footer"', "div class=copyright"),
    "sidebar": ("aside", "div class=sidebar", "div class=widget", "div class=related", "section class=recommended"),
    "notice": ("div class=cookie-notice", "div class=alert", "div role=dialog", "div class=banner", "div class=consent"),
    "advert": ("div class=ad", "div class=ads", "div class=sponsored", "aside class=promo", "div class=advert"),
    "form": ("form", "div class=newsletter", "form class=search", "div class=subscribe", "div class=login"),
    "comments": ("section id=comments", "div class=comments", "ol class=comment-list", "div class=replies", "div id=disqus"),
    "share": ("div class=share", "div class=social", "ul class=sharing", "div class=tags"),
}
BEFORE = ("header", "menu", "menu", "notice", "advert", "form", "sidebar", "share")
AFTER = ("comments", "comments", "sidebar", "form", "advert", "share", "notice", "footer", "footer")


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize()


def _prose(rng: random.Random, most: int) -> str:
    return " ".join(_words(rng, 1, 25) + rng.choice(".....!?") for _ in range(rng.randint(1, most)))


def _element(wrapper: str, content: str) -> str:
    return f"<{wrapper}>{content}</{wrapper.split()[0]}>"


def _links(rng: random.Random, most: int) -> str:
    links = [f'<a href="/{i}">{_words(rng, 1, 4)}</a>' for i in range(rng.randint(2, most))]
    return rng.choice(("<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>", " ".join(links), " | ".join(links)))


def _aside(rng: random.Random, name: str) -> str:
    if name in ("menu", "share", "footer") and rng.random() < 0.25:
        # Without a telling name, links and a short closing line still show.
        closing = f"&copy; {_words(rng, 1, 6)}" if name == "footer" else _links(rng, 9)
        return _element(rng.choice(("div", "div class=b1", "p", "div class=row")), closing)
    if name == "comments":
        each = rng.choice(("div class=comment", "li", "p", "article class=comment"))
        said = [f"{_words(rng, 1, 2)}<p>{_prose(rng, 4)}</p>" if each != "p" else _prose(rng, 4) for _ in range(rng.randint(1, 6))]
        inner = rng.choice(("", f"<h3>{_words(rng, 1, 3)}</h3>")) + "".join(_element(each, x) for x in said)
    elif name in ("menu", "share"):
        inner = _links(rng, 9)
    elif name == "form":
        inner = f"<label>{_words(rng, 1, 5)}</label><input name=q><p>{_prose(rng, 2)}</p><button>Go</button>"
    elif name == "sidebar":
        inner = f"<h3>{_words(rng, 1, 4)}</h3>" + rng.choice((_links(rng, 8), f"<p>{_prose(rng, 3)}</p>" + _links(rng, 4)))
    elif name == "header":
        inner = rng.choice((f"<h1>{_words(rng, 1, 4)}</h1>", f"<p>{_words(rng, 2, 8)}</p>", _links(rng, 6)))
    else:
        inner = rng.choice((_prose(rng, 3), f"<p>{_prose(rng, 3)}</p>", f"&copy; {_words(rng, 2, 9)} {_links(rng, 4)}"))
    return _element(rng.choice(ASIDES[name]), inner)


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{MAIN}{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice((1, 2, 4, 8, 14))):
        text, draw = f"{MAIN}{_prose(rng, rng.choice((1, 3, 12)))}", rng.random()
        if draw < 0.7:
            parts.append(f"<p>{rng.choice(('', '', '<b>'))}{text}{rng.choice(('</p>', '</p>', '<br>'))}")
        elif draw < 0.78:
            parts.append(f"<h2>{MAIN}{_words(rng, 1, 8)}</h2>")
        elif draw < 0.86:
            items = "".join(f"<li>{MAIN}{_words(rng, 1, 15)}</li>" for _ in range(rng.randint(2, 6)))
            parts.append(f"<ul>{items}</ul>")
        elif draw < 0.92:
            parts.append(f"<blockquote>{text}</blockquote>")
        elif draw < 0.96:
            parts.append(f"<p>{text} <a href=x>{_words(rng, 1, 5)}</a> {_words(rng, 1, 9)}.</p>")
        else:
            parts.append(_aside(rng, rng.choice(("advert", "share", "form", "sidebar"))))
    return "".join(parts)


def training_page(rng: random.Random) -> str:
    """One page; the main text may be missing, the other blocks too, and in a few
    pages there is nothing but text."""
    if rng.random() < 0.04:
        text = f"{MAIN}{_prose(rng, rng.choice((1, 5)))}"
        return rng.choice((text, f"<p>{text}", f"<p>{text}</p><p>{text}", f"<body>{text}</body>"))
    main = _element(rng.choice(WRAPPERS), _article(rng)) if rng.random() < 0.97 else ""
    if rng.random() < 0.3:
        main = _element(rng.choice(("div", "div class=wrapper", 'div id="page"', "main")), main)
    before = "".join(_aside(rng, x) for x in BEFORE if rng.random() < 0.35)
    after = "".join(_aside(rng, x) for x in AFTER if rng.random() < 0.35)
    page = before + main + after
    return f"<html><head><title>{_words(rng, 2, 8)}</title></head><body>{page}</body></html>"
