"""Labelled web pages that the default page model learns from.

Pages are put together from the parts that sites are built of, in many combinations, with filler
words, so that a model learns from structure and shape rather than from wording. Each part is
marked as main text or not.
"""

from __future__ import annotations

import random

#: Containers of the main text.
MAIN = [
    "article", "main", 'div class="content"', 'div id="content"', 'div class="post-body"', 'div class="entry-content"',
    'section class="story text"', 'div class="article-body"', 'div role="main"', "div",
]
#: Containers of everything else, by the kind of text they hold.
OTHER = {
    "links": [
        "nav", 'div class="menu"', 'ul class="navigation"', 'div class="breadcrumb"', 'aside class="sidebar"', 'div class="related links"',
        'div class="social share"', 'div id="nav"', 'div class="tags"', 'div class="pagination"', 'div role="navigation"',
    ],
    "short": [
        "header", "footer", 'div class="header"', 'div class="footer"', 'div id="footer"', 'div class="ad"', 'div class="advert banner"',
        'div class="promo sponsored"', 'div class="cookie notice"', 'div class="consent popup"', 'div class="alert"', "form", 'form class="newsletter signup"',
        'div class="login"', "aside", 'div class="widget"', 'div class="copyright"',
    ],
    "prose": [
        'div class="comments"', 'section id="comments"', 'div class="comment reply"', 'ol class="comment-list"', 'div class="disqus thread"',
        'aside class="sidebar"', 'div class="ads"', 'div class="cookie-notice"', "footer", "aside", 'div class="advertisement"', 'div class="disclaimer"',
    ],
}

#: Containers of reader comments, which may stand inside the article.
COMMENTS = [
    'div id="comments"', 'section class="comments"', 'div class="comment-section"', 'ol class="comment-list"', 'div class="comments-area"',
    'div class="reader comments"', 'div id="disqus_thread"', 'div class="replies"', 'section id="discussion"', 'div class="responses"',
]
#: Elements around the whole page whose names tell its state, not what it holds.
STATES = ["div class=\"page has-sidebar\"", 'div class="site menu-closed"', 'div id="wrapper" class="comment-open"', 'div class="layout with-ads"', "div", 'div id="page"']


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize()


def _part(rng: random.Random, opening: str, kind: str) -> list[tuple[str, bool | None]]:
    if kind == "links":
        inside = "<ul>" + "".join(f'<li><a href="#">{_words(rng, 1, 4)}</a></li>' for _ in range(rng.randint(2, 6))) + "</ul>"
    elif kind == "short":
        inside = rng.choice(["&copy; {}", "{}.", "<p>{}</p>", "<label>{}</label><button>ok</button>", "<h3>{}</h3>"]).format(_words(rng, 2, 12))
    else:
        inside = "".join(f"<p>{_words(rng, 6, 50)}.</p>" for _ in range(rng.randint(1, 4)))
    return [(f"<{opening}>{inside}</{opening.split()[0]}>", False)]


def _comments(rng: random.Random) -> tuple[str, bool]:
    """Reader comments, with or without an element, a name and a reply button for each."""
    each = rng.choice(["<p>{}.</p>", '<div class="comment"><b>{}</b><p>{}.</p></div>', '<li><article class="comment-body"><p>{}</p><p>{}.</p></article></li>', "<div><h4>{}</h4><div><p>{}.</p></div><a href='#'>reply</a></div>"])
    inside = "".join(each.format(*[_words(rng, 1, 3 if each.count("{}") > k + 1 else 40) for k in range(each.count("{}"))]) for _ in range(rng.randint(1, 5)))
    opening = rng.choice(COMMENTS)
    return f"<{opening}>{rng.choice(['', '<h3>' + _words(rng, 1, 2) + '</h3>'])}{inside}</{opening.split()[0]}>", False


def labelled_page(rng: random.Random) -> list[tuple[str, bool]]:
    """Pieces of one page's HTML in order, each with whether its text is main text."""

    def others(most: int) -> list[tuple[str, bool]]:
        found = []
        for _ in range(rng.randint(0, most)):
            kind = rng.choice([*OTHER])
            found += _part(rng, rng.choice(OTHER[kind]), kind)
        return found

    opening = rng.choice(MAIN)
    state = rng.choice(STATES) if opening in ("article", "main") and rng.random() < 0.5 else "div"
    page = [(f"<html><head><title>{_words(rng, 3, 9)}</title></head><body><{state}>", False), *others(4), (f"<{opening}>", True)]
    page.append((f"<{rng.choice(['h1', 'h2'])}>{_words(rng, 1, 10)}</h1>", True))
    for _ in range(rng.randint(1, 9)):
        text = rng.choice(["<p>{}.</p>", "<p>{}.</p>", "<p>{}.", "<p><b>{}</b></p>", "<h2>{}</h2>", "<h3>{}</h3>", "<blockquote>{}.</blockquote>", "<ul><li>{}</li></ul>", "<p>{}, <a href='#'>a link</a>.</p>"])
        page.append((text.format(_words(rng, 1, rng.choice([3, 70, 70]))), True))
        if rng.random() < 0.15:
            page += others(1)
    if rng.random() < 0.3:
        page.append(_comments(rng))
    return [*page, (f"</{opening.split()[0]}>", True), *others(4), ("</div></body></html>", False)]


def labelled_pages(n: int = 400, seed: int = 5) -> list[list[tuple[str, bool]]]:
    """``n`` labelled pages, the same for the same ``seed``."""
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(n)]
