"""Web pages of invented layouts and words, with a label for each block: the text that a reader came for, or not.

They are what the page reader learns from. Parts carry the tags and class names that sites commonly give them,
but every few pages have plain tags or meaningless names, so that shape and place count as well.
"""

from __future__ import annotations

import random

# Tags and class names that parts of pages commonly have.
PARTS = {
    "menu": ("nav div ul", "nav navbar menu navigation topnav breadcrumb breadcrumbs links tabs toolbar pagination"),
    "header": ("header div", "header masthead top site-header branding logo topbar"),
    "footer": ("footer footer div", "footer bottom copyright site-footer legal colophon"),
    "side": ("aside aside div", "sidebar side widget rail related recommended popular trending tags archive"),
    "notice": ("div section p", "cookie consent notice alert gdpr privacy popup modal warning message banner"),
    "advert": ("div aside section", "ad ads advert advertisement sponsor sponsored promo promotion adbox"),
    "form": ("form form div", "form newsletter subscribe signup search login contact subscription"),
    "comments": ("section div ol", "comments comment discussion replies reader-comments respond responses"),
    "share": ("div ul", "share social sharing follow buttons"),
    "main": ("article article main div section", "content article post entry story text body article-body post-content main-content"),
    "wrap": ("div div section", "wrapper container page site layout row column grid inner"),
}
SYLLABLES = "an be co da el fi go hu is ka le mi no or pa re su ta un ver wo zi é ü ción lich".split()


class _Page:
    def __init__(self, chance: random.Random):
        self.chance, self.html, self.labels = chance, [], []
        self.names = chance.choice(["usual", "usual", "usual", "none", "meaningless"])
        self.plain = chance.random() < 0.3  # no tags that name a part

    def words(self, least: int, most: int) -> str:
        count = int(least * (most / least) ** self.chance.random())
        mark = self.chance.choice([" ", " ", " ", " | "])
        words = ["".join(self.chance.choices(SYLLABLES, k=self.chance.randint(1, 4))) for _ in range(count)]
        return mark.join(w + self.chance.choice(["", "", "", "", "", ",", "."]) for w in words).capitalize() + "."

    def open(self, part: str, main: bool) -> str:
        tags, names = PARTS[part]
        tag = self.chance.choice(tags.split())
        name = self.chance.choice(names.split())
        if self.plain and tag not in ("ul", "ol", "p", "form"):
            tag = "div"
        if self.names == "meaningless":
            name = "".join(self.chance.choices("bcdfghjkx", k=5))
        shown = self.names != "none" and (tag == "div" or self.chance.random() < 0.5)
        self.block(tag, main, f' {self.chance.choice(["class", "class", "id"])}="{name}"' if shown else "")
        return f"</{tag}>"

    def block(self, tag: str, main: bool, attributes: str = "") -> None:
        self.html.append(f"<{tag}{attributes}>")
        self.labels.append(main)

    def text(self, tag: str, main: bool, least: int, most: int) -> None:
        self.block(tag, main)
        inner = self.words(least, most)
        self.html.append(self.chance.choice([inner] * 4 + [f"<b>{inner}</b>", f'{inner} <a href="/x">{self.words(1, 4)}</a>']))
        self.html.append(f"</{tag}>")

    def links(self, count: int) -> None:
        listed = self.chance.random() < 0.7
        if listed:
            self.block("ul", False)
        for _ in range(count):
            if listed:
                self.block("li", False)
            self.html.append(f'<a href="/x">{self.words(1, 5)}</a>' + ("</li>" if listed else " "))
        self.html.append("</ul>" if listed else "")

    def aside(self, part: str) -> None:
        """One part that isn't main text."""
        end = self.open(part, False)
        if part in ("menu", "share") or part == "side" and self.chance.random() < 0.6:
            self.links(self.chance.randint(2, 12))
        elif part == "comments":
            for _ in range(self.chance.randint(1, 8)):
                self.block("div", False, "" if self.names == "none" else ' class="comment"' if self.names == "usual" else "")
                self.text("p", False, 1, 4)
                self.text("p", False, 4, 80)
                self.html.append("</div>")
        elif part == "form":
            self.html.append(f'{self.words(1, 20)}<input name="q"><button>{self.words(1, 2)}</button>')
        elif self.chance.random() < 0.5:
            self.html.append(self.words(2, 40))
        else:
            for _ in range(self.chance.randint(1, 3)):
                self.text(self.chance.choice(["p", "p", "h2", "h3", "h4", "div"]), False, 2, 40)
        self.html.append(end)

    def article(self) -> None:
        end = self.open("main", True)
        if self.chance.random() < 0.8:
            self.text(self.chance.choice(["h1", "h1", "h2"]), True, 2, 14)
        tag = self.chance.choice(["p", "p", "p", "p", "div"])
        for _ in range(int(40 ** self.chance.random())):
            kind = self.chance.random()
            if kind < 0.1:
                self.aside(self.chance.choice(["advert", "share", "side", "form"]))
            elif kind < 0.14:
                self.block("ul", True)
                for _ in range(self.chance.randint(2, 6)):
                    self.text("li", True, 1, 30)
                self.html.append("</ul>")
            else:
                self.text(self.chance.choice([tag] * 8 + ["h2", "h3", "h4", "blockquote", "pre", "section"]), True, 1, 200)
        self.html.append(end)


def labelled_page(seed: int) -> tuple[str, list[bool]]:
    """A page and, for each of its blocks in order, whether it belongs to the main text."""
    chance = random.Random(seed)
    page = _Page(chance)
    page.html.append("<html><head><title>" + page.words(2, 9) + "</title></head>")
    page.block("body", False)
    before = [p for p in ("header", "menu", "notice", "advert", "form", "side") if chance.random() < 0.45]
    after = [p for p in ("share", "comments", "side", "advert", "form", "menu", "notice") if chance.random() < 0.35]
    chance.shuffle(before)
    chance.shuffle(after)
    ends = [page.open("wrap", False) for _ in range(chance.choice([0, 0, 1, 2]))]
    for part in before:
        page.aside(part)
    inner = [page.open("wrap", False) for _ in range(chance.choice([0, 0, 1]))]
    page.article()
    for part in after:
        page.aside(part)
    page.html += inner
    if chance.random() < 0.85:
        page.aside("footer")
    page.html += ends[::-1] + ["</body></html>"]
    return "".join(page.html), page.labels
