"""Labelled training pages: made-up articles inside many page layouts.

Main text carries a mark (a private-use character), so that each block's label can be read off
after parsing. Layouts vary in what holds the article, where menus, adverts, notices, forms and
reader comments stand, whether they have telling names, and how long their texts are.
"""

from __future__ import annotations

import random

MARK = ""
SYLLABLES = "ba ce di fo gu ha jo ki lu me no pa re si tu va we yo za th er an".split()
ARTICLE_BOXES = (
    ("<article>", "</article>"), ("<article class='post'>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"),
    ("<div class='content'>", "</div>"), ("<div id='main-content'>", "</div>"), ("<section class='story'>", "</section>"), ("<div class='entry-content'>", "</div>"),
)


def made_up_page(seed: int) -> str:
    """One page; the same seed gives the same page."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices(SYLLABLES, k=pick.randint(1, 4)))

    def prose(low: int, high: int) -> str:
        out = []
        while len(out) < low or (len(out) < high and pick.random() < 0.9):
            out.append(word() + pick.choice(["", "", "", ",", "."]))
        return " ".join(out).strip(",.").capitalize() + "."

    def links(n: int) -> str:
        return "<ul>" + "".join(f"<li><a href='/{word()}'>{word()}</a></li>" for _ in range(n)) + "</ul>"

    def paragraph() -> str:
        text = MARK + prose(*pick.choice([(1, 3), (4, 12), (15, 60), (40, 120)]))
        return pick.choice([
            f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>", f"<h2>{MARK}{word()} {word()}</h2><p>{text}</p>",
            f"<blockquote>{text}</blockquote>", f"<ul><li>{text}</li><li>{MARK}{prose(2, 9)}</li></ul>", f"<p>{text} <a href='/x'>{word()}</a></p>",
            f"<table><tr><td>{text}</td><td>{MARK}{pick.randint(1, 999)}</td></tr></table>", f"<pre>{text}</pre>", f"<figure><figcaption>{text}</figcaption></figure>",
        ])

    comments = lambda: f"<{(t := pick.choice(['div', 'section']))} {pick.choice(['class', 'id'])}='{pick.choice(['comments', 'comment-list', 'reader-comments'])}'>" + "".join(
        pick.choice(["<p>{}</p>", "<div class='comment'><p>{}</p></div>", "<article class='comment'><p>{}</p></article>"]).format(prose(3, 50)) for _ in range(pick.randint(1, 5))) + f"</{t}>"
    extras = [
        lambda: f"<div class='{pick.choice(['ad', 'ads', 'advert', 'banner', 'sponsored', 'promo'])}'>{prose(2, 30)}</div>",
        lambda: f"<aside>{pick.choice([prose(3, 40), '<h3>' + word() + '</h3>' + links(4), '<p>' + prose(3, 30) + '</p>'])}</aside>",
        lambda: f"<div class='sidebar'><p>{prose(3, 30)}</p>{links(3)}</div>",
        lambda: f"<div class='{pick.choice(['cookie-notice', 'notice', 'consent', 'newsletter', 'popup'])}'><p>{prose(4, 30)}</p><button>OK</button></div>",
        lambda: f"<form><label>{word()}</label><input><p>{prose(2, 12)}</p><button>{word()}</button></form>",
        lambda: f"<div class='{pick.choice(['share', 'social', 'related'])}'>{links(3)}</div>",
        comments,
    ]
    some = lambda n: "".join(pick.choice(extras)() for _ in range(pick.randint(0, n)))
    top = pick.choice([f"<nav>{links(5)}</nav>", f"<header><p>{prose(1, 8)}</p><nav>{links(4)}</nav></header>", f"<div class='menu'>{links(6)}</div>", f"<header>{word()}</header>"])
    opened, closed = pick.choice(ARTICLE_BOXES)
    title = pick.choice(["<h1>{}</h1>", "<header><h1>{}</h1></header>", "<h1>{}</h1>"]).format(MARK + prose(2, 14))
    body = [paragraph() for _ in range(pick.choice([0, 1, 3, 6, 12]))]
    if pick.random() < 0.3:
        body.insert(pick.randint(0, len(body)), pick.choice(extras)())
    bottom = pick.choice([f"<footer>&copy; {word()}.example &middot; {prose(2, 20)}</footer>", f"<footer><p>{prose(3, 30)}</p>{links(3)}</footer>", f"<div class='footer'>{prose(2, 15)}</div>"])
    return f"<html><head><title>{word()}</title></head><body>{top}{some(2)}{opened}{title}{''.join(body)}{closed}{some(3)}{bottom}</body></html>"
