"""Annotated pages in many layouts, made up to train and test the text extractor.

What is not part of the article is marked with the attribute `data-other`, which
the extractor's features do not see.
"""

from __future__ import annotations

import random

_AROUND = "wrapper container page row site has-sidebar right-sidebar header-fixed with-menu research inside-article no-ads search-results main-wrap social-site".split()
_SYLLABLES = "an be ti on er sa lo mi ver den tre qua os el ra".split()


def _words(rng: random.Random, least: int, most: int) -> str:
    n = rng.randint(least, most)
    text = " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(["", "", "", "", ",", "."]) for _ in range(n))
    return (text.upper() if rng.random() < 0.1 else text.capitalize()) + rng.choice([".", "", "!"])


def _links(rng: random.Random) -> str:
    items = [f'<a href="/{k}">{_words(rng, 1, 2)}</a>' for k in range(rng.randint(2, 9))]
    return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.7 else " ".join(items)


def _other(rng: random.Random, kind: str) -> str:
    tag, names, inside = {
        "menu": ("nav", ["nav", "menu", "main-menu", "navbar"], _links(rng)),
        "header": ("header", ["header", "site-header", "masthead"], f"<div>{_words(rng, 1, 4)}</div>" + _links(rng)),
        "footer": ("footer", ["footer", "site-footer", "copyright"], f"&copy; {_words(rng, 2, 25)}"),
        "side": ("aside", ["sidebar", "side", "related", "widget"], f"<h3>{_words(rng, 1, 3)}</h3>" + _links(rng) + f"<p>{_words(rng, 3, 30)}</p>"),
        "advert": ("div", ["ad", "ads", "advert", "banner-ad", "sponsored", "promo"], _words(rng, 3, 40)),
        "notice": ("div", ["cookie-notice", "notice", "cookie-banner", "consent", "alert"], f"<p>{_words(rng, 4, 30)}</p><button>OK</button>"),
        "comments": ("section", ["comments", "comment-list", "responses"], "".join(f'<div class="comment"><b>{_words(rng, 1, 2)}</b><p>{_words(rng, 3, 60)}</p></div>' for _ in range(rng.randint(1, 5)))),
        "form": ("form", ["subscribe", "newsletter", "search", "login"], f'<label>{_words(rng, 1, 6)}</label><input name="q"><button>Go</button>'),
        "share": ("div", ["share", "social", "breadcrumbs", "tags", "pagination"], _links(rng)),
    }[kind]
    named = f' {rng.choice(["class", "id"])}="{rng.choice(names)}"' if tag == "div" or rng.random() < 0.5 else ""
    tag = tag if tag in ("form", "div") or rng.random() < 0.6 else "div"
    if tag == "div" and not named:
        named = f' class="{rng.choice(names)}"'
    return f'<{tag}{named} data-other="1">{inside}</{tag}>'


def layout(seed: int) -> str:
    """One page. Articles have from one to 40 paragraphs of any length, some with adverts between."""
    rng = random.Random(seed)
    body = []
    for _ in range(rng.choice([1, 1, 2, 4, 10, 40])):
        text = _words(rng, 1, rng.choice([3, 30, 150]))
        if rng.random() < 0.2:
            text = f"<b>{text}</b>" if rng.random() < 0.5 else f'{text} <a href="/x">{_words(rng, 1, 3)}</a> {_words(rng, 1, 9)}'
        tag = rng.choice(["p"] * 12 + ["h2", "blockquote", "div", "pre"])
        body.append(f"<{tag}>{text}</{tag}>" if rng.random() < 0.95 else f"<ul><li>{text}</li><li>{_words(rng, 2, 20)}</li></ul>")
        if rng.random() < 0.05:
            body.append(_other(rng, rng.choice(["advert", "share", "form"])))
    title = f"<h1>{_words(rng, 2, 10)}</h1>" if rng.random() < 0.8 else ""
    tag, name = rng.choice([("article", ""), ("article", ' class="post"'), ("main", ""), *(("div", f' class="{n}"') for n in ("content", "article-body", "post-content", "entry", "story", "text")), ("div", ' id="main"'), ("section", ' class="article"')])
    if rng.random() < 0.3:
        tag, name = "div", ""
    article = f"{title}{''.join(body)}" if rng.random() < 0.15 else f"<{tag}{name}>{title}{''.join(body)}</{tag}>"
    before = [_other(rng, k) for k in ("header", "menu", "notice", "advert", "share") if rng.random() < 0.5]
    after = [_other(rng, k) for k in ("side", "comments", "form", "advert", "footer", "notice") if rng.random() < 0.5]
    inner = "".join([*before, article, *after])
    # Elements around the whole page are often called after a part of it.
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        inner = f'<div class="{rng.choice(_AROUND)}">{inner}</div>'
    return f"<!DOCTYPE html><html><head><title>{_words(rng, 2, 6)}</title><style>p{{}}</style></head><body>{inner}</body></html>"
