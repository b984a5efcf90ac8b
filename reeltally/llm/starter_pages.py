"""Synthetic labelled HTML pages for training when no labelled data is available.

Pages are generated from placeholder words in common site layouts: semantic elements, descriptive
class names, generic divs, and tables. The main text is recorded during generation and serves as
the ground truth.
"""

import random
from collections.abc import Iterator

# Maps each page region to its semantic element and candidate class names.
_MARKUP = {
    "header": ("header", ["site-header", "masthead", "topbar"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs", "share"]),
    "notice": ("dialog", ["cookie-notice", "consent", "alert"]),
    "advert": ('div class="ad"', ["ad-slot", "advert", "sponsored", "promo"]),
    "main": ("main", ["main", "content", "container", "with-sidebar"]),
    "story": ("article", ["post", "article", "story", "entry"]),
    "title": ("header", ["entry-header", "headline"]),
    "body": ("section", ["entry-content", "text", "post-body"]),
    "comments": ('section id="comments"', ["comments", "discussion", "responses"]),
    "comment": ("article", ["comment", "reply", "item"]),
    "teasers": ("section", ["more", "recommended"]),
    "sidebar": ("aside", ["sidebar", "related", "widget"]),
    "form": ("form", ["newsletter", "signup", "search"]),
    "footer": ("footer", ["footer", "colophon", "legal"]),
}
STYLES = ("semantic", "named", "mixed", "plain", "table")


def generate_synthetic_pages(
    num_pages: int, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs, cycling through ``STYLES``."""
    rng = random.Random(seed)
    for i in range(num_pages):
        builder = _SyntheticPageBuilder(rng, STYLES[i % len(STYLES)])
        yield builder.compose(), "\n".join(builder.main_text)


class _SyntheticPageBuilder:
    def __init__(self, chance: random.Random, style: str) -> None:
        self._chance, self._style = chance, style
        self._paragraph = chance.choice(["p", "p", "p", "p", "div", "br"])
        self.main_text: list[str] = []

    def compose(self) -> str:
        top = self._some(
            self._header(), self._menu(), self._box("notice"), self._box("advert")
        )
        bottom = (
            self._some(self._form(), self._box("notice"), chance=0.3) + self._footer()
        )
        if self._is_marked and self._maybe(0.08):
            return top + bottom
        boilerplate = self._comments(), self._teasers(), self._box("advert")
        main = self._story() + self._some(*boilerplate, chance=0.3)
        main = self._part("main", main) if self._maybe() else main
        columns = [main, self._some(self._chance.choice([self._sidebar, self._menu])())]
        self._chance.shuffle(columns)
        if self._style != "table":
            return f"<html><body>{top}{''.join(columns)}{bottom}</body></html>"
        rows = [self._link() + " | " + self._link()], columns, [self._words(3, 15)]
        table = "".join(
            "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) for row in rows
        )
        return f"{self._some(top, chance=0.3)}<table>{table}</table>"

    def _story(self) -> str:
        title = ""
        if self._maybe(0.7):
            title = self._own("h1" if self._maybe(0.75) else "h2", 1, 12)
            title = self._part("title", title) if self._maybe(0.2) else title
        sections = [
            self._section() for _ in range(self._chance.choice([1, 1, 1, 2, 4]))
        ]
        if len(sections) > 1 or self._maybe(0.3):
            sections = [self._part("body", section) for section in sections]
        extras = [
            self._menu(),
            self._comments(),
            self._sidebar(),
            self._form(),
            self._footer(),
        ]
        boilerplate = self._some(*extras[: None if self._is_marked else 1], chance=0.15)
        story = title + "".join(sections) + boilerplate
        return (
            story
            if self._style == "table" and self._maybe()
            else self._part("story", story)
        )

    def _section(self) -> str:
        blocks = []
        for _ in range(self._chance.choice([1, 2, 3, 5, 9])):
            if self._maybe(0.2):
                blocks.append(self._own(self._chance.choice(["h2", "h3", "h4"]), 1, 8))
            tag = self._chance.choice(
                [self._paragraph] * 12 + ["blockquote", "pre", "figcaption"]
            )
            blocks.append(self._own(tag, 1, self._chance.choice([4, 40, 90, 200])))
            if self._maybe(0.1):
                blocks += ["<ul>", *(self._own("li", 1, 15) for _ in range(3)), "</ul>"]
            if self._maybe(0.04):
                cells = (self._own(cell_tag, 1, 4) for cell_tag in ("th", "td", "td"))
                blocks += ["<table><tbody><tr>", *cells, "</table>"]
            if self._is_marked and self._maybe(0.1):
                blocks.append(
                    self._box(self._chance.choice(["advert", "sidebar", "notice"]))
                )
            if self._is_marked and self._maybe(0.05):
                blocks.append(f"<span class=ad>{self._words(1, 8)}</span>")
        return "".join(blocks)

    def _own(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        self.main_text.append(" ".join(words))
        if len(words) > 3 and self._maybe(0.3):
            link_len = self._chance.randint(1, min(6, len(words) // 2))
            words[1 : 1 + link_len] = [
                f"<a href='/'>{' '.join(words[1 : 1 + link_len])}</a>"
            ]
        text = " ".join(words)
        return f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _header(self) -> str:
        tag = self._chance.choice(["h1", "div", "div", "p"])
        name = self._link() if self._maybe() else self._words(1, 3)
        tagline = f"<p>{self._words(3, 12)}</p>"
        return self._part(
            "header", f"<{tag}>{name}</{tag}>{self._some(tagline, self._menu())}"
        )

    def _menu(self) -> str:
        links = [self._link() for _ in range(self._chance.randint(2, 6))]
        list_html = f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self._part("menu", list_html if self._maybe() else " | ".join(links))

    def _box(self, region: str) -> str:
        text = (
            f"{self._words(2, self._chance.choice([6, 40]))} {self._some(self._link())}"
        )
        return self._part(region, f"<p>{text}</p>" if self._maybe() else text)

    def _comments(self) -> str:
        entries = (
            self._part(
                "comment", f"<div>{self._words(1, 4)}</div><p>{self._words(3, 90)}</p>"
            )
            for _ in range(self._chance.randint(1, 5))
        )
        return self._part("comments", self._some(self._heading()) + "".join(entries))

    def _teasers(self) -> str:
        teasers = (
            f"<h3>{self._link()}</h3><p>{self._words(5, 25)}</p>" for _ in range(3)
        )
        teasers_html = self._some(*(self._part("story", teaser) for teaser in teasers))
        return (
            self._part("teasers", self._heading() + teasers_html)
            if teasers_html
            else ""
        )

    def _sidebar(self) -> str:
        teaser = f"<p>{self._words(5, 60)}</p>"
        return self._part("sidebar", self._heading() + self._some(teaser, self._menu()))

    def _form(self) -> str:
        return self._part(
            "form", f"<label>{self._words(2, 15)}</label><input><button>go</button>"
        )

    def _footer(self) -> str:
        text = self._words(2, self._chance.choice([6, 40]))
        return self._part("footer", self._some(self._menu()) + self._some("<p>") + text)

    def _part(self, region: str, content: str) -> str:
        element, class_names = _MARKUP[region]
        if not self._is_marked:
            element = "div"
        elif self._style == "named" or (self._style == "mixed" and self._maybe()):
            element = f'div class="{self._chance.choice(class_names)}"'
        if (
            self._style == "mixed"
            and region in ("main", "story", "title", "body")
            and self._maybe()
        ):
            element = "div"
        return f"<{element}>{content}</{element.split()[0]}>"

    @property
    def _is_marked(self) -> bool:
        return self._style not in ("plain", "table")

    def _heading(self) -> str:
        tag = self._chance.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._words(1, 3)}</{tag}>"

    def _link(self) -> str:
        return f"<a href='/'>{self._words(1, self._chance.choice([2, 8]))}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        num_words = self._chance.randint(min_words, max_words)
        return " ".join(f"w{self._chance.randrange(10_000)}" for _ in range(num_words))

    def _some(self, *parts: str, chance: float = 0.6) -> str:
        return "".join(part for part in parts if self._maybe(chance))

    def _maybe(self, chance: float = 0.5) -> bool:
        return self._chance.random() < chance
