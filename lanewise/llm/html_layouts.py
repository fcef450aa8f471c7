"""Generate training examples for the block labeller when a corpus has no labelled pages.

Pages with semantic markup are labelled from that markup. These alone do not generalize to pages
without it, so their words are also used to generate synthetic layouts with some or all of the
semantic markup omitted.
"""

import random
from collections.abc import Sequence
from html import escape

from lanewise.llm.html_blocks import (
    ARTICLE_MASK,
    ARTICLE_WORDS,
    PATH_BITS,
    BOILERPLATE_WORDS,
    Block,
    parse_leaf_blocks,
)

Example = tuple[list[Block], list[bool]]

_BOILERPLATE_TAGS = (
    "aside button dialog footer form iframe menu nav noscript select template".split()
)
_BOILERPLATE_MASK = sum(
    PATH_BITS[name]
    for name in (*_BOILERPLATE_TAGS, "svg", "hidden", "furniture word", "page header")
)
# Unicode private-use character that flags article blocks. It is stripped after parsing.
_SENTINEL = "\ue000"


def self_labelled(blocks: list[Block]) -> Example | None:
    """Label blocks from their markup, or return None unless it marks both article and boilerplate."""
    if not any(block.path & _BOILERPLATE_MASK for block in blocks):
        return None
    for content_mask in (PATH_BITS["article"], ARTICLE_MASK):
        labels = [
            bool(block.path & content_mask and not block.path & _BOILERPLATE_MASK)
            for block in blocks
        ]
        if any(labels):
            return blocks, labels
    return None


class LayoutGenerator:
    """Generates synthetic pages with random layouts and ground-truth article labels."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = [escape(word) for word in words if _SENTINEL not in word] or [
            "text"
        ]
        self._rng = random.Random(seed)
        self._marking = 1.0

    def example(self) -> Example:
        """Generate one page and return its blocks and labels."""
        self._marking = self._rng.choice([0.0, 0.0, 0.5, 0.5, 0.7, 1.0, 1.0])
        header = self._some(
            [self._notice, self._masthead, self._menu, self._menu, self._advert], 0.6
        )
        after_article = self._some(
            [self._comments, self._sidebar, self._form, self._advert], 0.5
        )
        main = (
            self._some([self._sidebar, self._advert], 0.25)
            + self._article()
            + after_article
        )
        if self._marking and self._chance(0.35):
            main = self._part(main, ["main"], ARTICLE_WORDS)
        footer = self._some([self._footer], 0.85) + self._some([self._notice], 0.2)
        page = self._nested(header + self._nested(main) + footer)
        if self._chance(0.05):
            page = self._rng.choice([self._article, self._paragraphs, self._prose])()
        blocks = parse_leaf_blocks(f"<html><body>{page}" if self._chance(0.8) else page)
        labels = [_SENTINEL in block.text for block in blocks]
        return [
            block._replace(text=block.text.replace(_SENTINEL, "")) for block in blocks
        ], labels

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _some(self, builders: list, probability: float) -> str:
        shuffled = self._rng.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(probability))

    def _number(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self._rng.random())

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._rng.choices(self._words, k=self._number(min_words, max_words))
        )

    def _element(self, tags: str, content: str) -> str:
        tag = self._rng.choice(tags.split())
        return f"<{tag}>{content}</{tag}>"

    def _nested(self, content: str) -> str:
        return self._nested(f"<div>{content}</div>") if self._chance(0.3) else content

    def _part(
        self,
        content: str,
        tags: Sequence[str] = (),
        class_names: Sequence[str] = BOILERPLATE_WORDS,
    ) -> str:
        """Wrap ``content`` in a semantic tag, an element with a class, or a generic element."""
        generic_tag = self._rng.choice(["div", "div", "div", "div", "section", "td"])
        if not self._chance(self._marking):
            html = f"<{generic_tag}>{self._nested(content)}</{generic_tag}>"
        elif tags and self._chance(0.5):
            return self._element(" ".join(tags), self._nested(content))
        else:
            html = f'<{generic_tag} class="{self._rng.choice(class_names)}">{self._nested(content)}</{generic_tag}>'
        return f"<table><tr>{html}</tr></table>" if generic_tag == "td" else html

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._text(1, max_words)}</a>" for _ in range(self._number(2, 8))
        ]
        if self._chance(0.3):
            return " | ".join(links)
        item_tag = self._rng.choice(["li", "li", "div", "p"])
        items = "".join(f"<{item_tag}>{link}</{item_tag}>" for link in links)
        return self._element("ul ul ol", items) if item_tag == "li" else items

    def _menu(self) -> str:
        return self._part(self._links(2), ["nav", "nav", "menu"])

    def _masthead(self) -> str:
        tagline = self._element("p div", self._text(3, 15)) * self._chance(0.5)
        return self._part(
            self._element("h1 h2 div a", self._text(1, 4)) + tagline, ["header"]
        )

    def _notice(self) -> str:
        content = self._element("p span", self._text(6, 60))
        if self._chance(0.1):
            return self._rng.choice(["<div hidden>{}</div>", "<svg>{}</svg>"]).format(
                content
            )
        button = self._element("button a", self._text(1, 2)) * self._chance(0.6)
        return self._part(f"{content} {button}", _BOILERPLATE_TAGS)

    def _advert(self) -> str:
        return self._part(self._element("span span a p", self._text(1, 60)), ["aside"])

    def _form(self) -> str:
        prompt = self._element("p label h3", self._text(2, 25))
        return f"<form>{prompt}<input><button>{self._text(1, 2)}</button></form>"

    def _sidebar(self) -> str:
        tags = "p div article" if self._marking == 1 else "p div"
        teaser = self._element(tags, self._text(8, 90)) * self._chance(0.5)
        heading = self._element("h2 h3 h4", self._text(1, 3)) * self._chance(0.7)
        parts = self._rng.sample([self._links(9), teaser], 2)
        return self._part(heading + "".join(parts), ["aside"])

    def _comments(self) -> str:
        item_tag = self._rng.choice(
            ["div", "div", "li", "article" if self._marking == 1 else "div"]
        )
        author = self._element("b a div span h4 p", "{author}") * self._chance(0.8)
        body = self._rng.choice(
            ["<p>{}</p>", "<div>{}</div>", '<p class="content">{}</p>']
        )
        reply = "<a>{author}</a>" * self._chance(0.3)
        comments = "".join(
            self._element(item_tag, author + body + reply).format(
                self._text(5, 120), author=self._text(1, 5)
            )
            for _ in range(self._number(1, 6))
        )
        heading = self._element("h2 h3 h4", self._text(1, 3)) * self._chance(0.7)
        return self._part(
            heading + (f"<ol>{comments}</ol>" if item_tag == "li" else comments)
        )

    def _footer(self) -> str:
        parts = [
            self._element("p span div", self._text(2, 60)),
            self._links(2) * self._chance(0.5),
        ]
        return self._part("".join(self._rng.sample(parts, 2)), ["footer"])

    def _prose(self) -> str:
        link = f" <a>{self._text(1, 3)}</a> {self._text(3, 30)}" * self._chance(0.2)
        return (
            _SENTINEL
            + (self._text(1, 20) if self._chance(0.2) else self._text(20, 160))
            + link
        )

    def _insert(self) -> str:
        """Generate a heading, quote, list or boilerplate element to insert between paragraphs."""
        kind = self._rng.randrange(9 if self._marking else 5)
        if kind < 2:
            return self._element("h2 h2 h3 h4 h5 h6", _SENTINEL + self._text(1, 10))
        if kind == 2:
            return self._element(
                "blockquote pre", self._element("p span", self._prose())
            )
        if kind == 3:
            container_tags, item_prefix = self._rng.choice(
                [
                    ("ul ol", "<li>"),
                    ("ul", "<li>"),
                    ("dl", "<dd>"),
                    ("table", "<tr><td>"),
                ]
            )
            items = (
                item_prefix + _SENTINEL + self._text(1, 40)
                for _ in range(self._number(2, 5))
            )
            return self._element(container_tags, "".join(items))
        if kind > 4:
            # Only markup distinguishes this boilerplate from article text, so always include it.
            start_tag = self._rng.choice(
                ['div class="ad"', 'p class="notice"', "aside", "div hidden"]
            )
            return f"<{start_tag}>{self._nested(self._text(2, 90))}</{start_tag.split()[0]}>"
        if self._marking == 1:
            return self._rng.choice(
                [self._advert, self._sidebar, self._form, self._comments]
            )()
        return self._part(self._links(6))

    def _paragraphs(self) -> str:
        if self._chance(0.1):
            return "<br><br>".join(self._prose() for _ in range(self._number(2, 8)))
        tag = self._rng.choice(["p", "p", "p", "div"])
        return "".join(
            f"<{tag}>{self._prose()}</{tag}>"
            + (self._insert() if self._chance(0.3) else "")
            for _ in range(self._number(1, 18))
        )

    def _article(self) -> str:
        title = self._element(
            "h1 h1 h1 h1 h2 div", _SENTINEL + self._text(1, 16)
        ) * self._chance(0.85)
        body = self._nested(self._paragraphs())
        while self._chance(0.15):
            heading = self._element("h2 h3", _SENTINEL + self._text(1, 20))
            body = self._nested(
                body + self._element("section", heading + self._paragraphs())
            )
        if self._marking == 1 and self._chance(0.15):
            return f"<article><header>{title}</header>{body}</article>"
        return self._part(
            self._nested(title) + body, ["article", "article", "main"], ARTICLE_WORDS
        )
