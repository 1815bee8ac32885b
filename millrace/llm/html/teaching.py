"""Training data generation for an unlabelled crawl.

Pages whose markup identifies the article provide weak labels for the crawl's templates. A model trained on those alone
would only learn to detect that markup, so the crawl's words are also used to generate synthetic pages. Their labels are
known by construction, and their regions are identified by semantic tags, by class names, or not at all.
"""

from __future__ import annotations

import html
import random
import string
from collections.abc import Callable, Sequence

from millrace.llm.html.blocks import CONTENT_ROLES, ROLE_WORDS, Block, parse

# A private-use character that marks article text so it can be identified after parsing.
_MAIN_CONTENT_MARKER = "\ue000"
_ROLE_TAGS = {"menu": "nav", "sidebar": "aside", "notice": "dialog"}
_ROLE_TAGS |= {role: role for role in ("header", "footer", "form", "article", "main")}


def infer_labels_from_markup(page: Sequence[Block]) -> list[bool] | None:
    """Return a main-content label for each block based on the page's markup, or None if it marks no main content."""

    def is_outside_boilerplate(block: Block) -> bool:
        is_headline = block.element.tag == "h1" and block.lies_in("article")
        allowed_roles = (*CONTENT_ROLES, "header") if is_headline else CONTENT_ROLES
        return not any(
            block.lies_in(role) for role in ROLE_WORDS if role not in allowed_roles
        )

    for role in CONTENT_ROLES:
        if any(
            labels := [
                block.lies_in(role) and is_outside_boilerplate(block) for block in page
            ]
        ):
            return labels
    return None


class SyntheticPageGenerator:
    """Generates labelled pages with random layouts from the given words."""

    def __init__(self, words: Sequence[str], seed: int):
        self._random = random.Random(seed)
        self._words = [
            html.escape(word) for word in words if _MAIN_CONTENT_MARKER not in word
        ] or [self._name() for _ in range(500)]
        self._unnamed = 0.0
        self._in_tables = False
        self._marks_article = True

    def page(self) -> tuple[list[Block], list[bool]]:
        """Generate a page and return its blocks and their main-content labels."""
        self._unnamed = self._random.choice([0, 0, 0.3, 0.6, 1])
        self._in_tables = self._chance(0.12)
        # If the article is marked, unmarked boilerplate may look identical to it. Otherwise its structure must differ.
        self._marks_article = not self._unnamed or self._chance(0.45)
        above = self._some(
            0.55, self._notice, self._header, self._menu, self._advert
        ) + self._some(0.15, self._sidebar)
        below = self._some(
            0.35,
            self._sidebar,
            self._comments,
            self._form,
            self._advert,
            self._sharing,
            self._notice,
        )
        before_article = self._some(
            0.15, self._menu, self._advert, self._notice, self._form
        )
        middle = before_article + self._article()
        main_variants = [
            self._region("main", middle) + below,
            self._region("main", middle + below),
        ]
        middle = self._random.choice([middle + below, *main_variants])
        body = (
            above
            + middle
            + self._some(0.85, self._footer)
            + self._some(0.15, self._notice)
        )
        if self._chance(0.08):
            body = self._random.choice(
                [self._article, self._paragraphs, lambda: self._prose(5, 80)]
            )()
        for _ in range(self._random.choice([0, 0, 1, 2])):
            body = f'<div class="{self._name()}">{body}</div>'
        body = self._tag("table", self._tag("tr", body)) if self._in_tables else body
        # Some frameworks wrap the whole page in a form.
        body = f"<form>{body}</form>" if self._chance(0.04) else body
        blocks = parse(
            f"<html><body>{body}</body></html>" if self._chance(0.85) else body
        )
        labels = [_MAIN_CONTENT_MARKER in block.text for block in blocks]
        for block in blocks:
            block.text = block.text.replace(_MAIN_CONTENT_MARKER, "")
        return blocks, labels

    def _article(self) -> str:
        headline = self._tag(
            self._random.choice(["h1", "h1", "h1", "h2"]), self._prose(1, 12, 0.3)
        )
        body = self._paragraphs()
        body = (
            self._region(self._random.choice(CONTENT_ROLES), body)
            if self._chance(0.2)
            else body
        )
        boilerplate = self._named(
            lambda: self._some(0.12, self._sharing, self._footer, self._comments)
        )
        if self._chance(0.12):
            byline = self._some(0.5, lambda: self._tag("p", self._text(2, 6)))
            return f"<article><header><h1>{self._prose(1, 12, 0.3)}</h1>{byline}</header>{body}{boilerplate}</article>"
        role = self._random.choice(["article", "article", "main"])
        return self._region(role, headline * self._chance(0.85) + body + boilerplate)

    def _paragraphs(self) -> str:
        tag = self._random.choice(["p", "p", "p", "p", "div"])
        max_paragraph_words = self._random.choice([12, 40, 80, 150])

        def make_paragraph() -> str:
            link = (
                f' <a href="#">{self._text(1, 5)}</a> {self._text(1, 20, 0.9)}'
                if self._chance(0.15)
                else ""
            )
            return self._tag(tag, self._prose(1, max_paragraph_words) + link)

        def make_items(parent_tag: str, item_tag: str, max_words: int) -> str:
            return self._tag(
                parent_tag,
                self._several(
                    2, 4, lambda: self._tag(item_tag, self._prose(1, max_words, 0.3))
                ),
            )

        content_factories = [
            lambda: self._tag(
                self._random.choice(["h2", "h3", "h4"]), self._prose(1, 8, 0.2)
            ),
            lambda: make_items(self._random.choice(["ul", "ol"]), "li", 15),
            lambda: self._tag(
                "table", make_items("tr", "th", 2) + make_items("tr", "td", 4)
            ),
            lambda: self._tag(
                "dl",
                self._tag("dt", self._prose(1, 3, 0))
                + self._tag("dd", self._prose(2, 20)),
            ),
            lambda: self._tag(
                self._random.choice(["blockquote", "section", "div"]),
                self._several(1, 3, make_paragraph),
            ),
            lambda: self._tag(
                self._random.choice(["blockquote", "pre"]), self._prose(2, 40, 0.5)
            ),
            lambda: self._tag(
                "figure", self._tag("figcaption", self._prose(2, 15, 0.5))
            ),
            lambda: self._prose(3, 60),
            lambda: self._tag(
                "p", self._prose(1, 3, 0) + " " + self._tag("a", self._text(2, 12))
            ),
        ]
        boilerplate_factories = [
            self._advert,
            self._advert,
            self._sidebar,
            self._form,
            self._sharing,
            self._notice,
            self._menu,
        ]
        parts = [
            make_paragraph()
            for _ in range(self._random.choice([1, 1, 2, 3, 4, 6, 8, 12, 25]))
        ]
        for index in reversed(range(len(parts) + 1)):
            if self._chance(0.2):
                parts.insert(index, self._random.choice(content_factories)())
            if self._chance(0.08):
                parts.insert(
                    index, self._named(self._random.choice(boilerplate_factories))
                )
        return "".join(parts)

    def _menu(self) -> str:
        return self._region("menu", self._links(2))

    def _sharing(self) -> str:
        return self._region(
            "sharing", self._some(0.4, lambda: self._text(1, 3)) + self._links(2)
        )

    def _header(self) -> str:
        title = self._tag(self._random.choice(["h1", "div", "a"]), self._text(1, 4))
        extras = self._some(
            0.4, lambda: self._tag("p", self._text(2, 12, 0.4)), self._menu
        )
        return self._region("header", title + extras)

    def _footer(self) -> str:
        links = self._some(0.4, lambda: self._links(3))
        return self._region(
            "footer", links + self._blurb("&copy; " * self._chance(0.6))
        )

    def _notice(self) -> str:
        return self._region(
            "notice",
            self._blurb()
            + self._some(0.5, lambda: self._tag("button", self._text(1, 2))),
        )

    def _advert(self) -> str:
        return self._region(
            "advert",
            (
                self._tag("a", self._text(2, 15, 0.5))
                if self._chance(0.4)
                else self._blurb()
            ),
        )

    def _form(self) -> str:
        fields = self._several(
            1, 2, lambda: f"<label>{self._text(1, 6)}</label><input>"
        )
        return self._region(
            "form",
            self._some(0.5, self._blurb)
            + fields
            + self._tag("button", self._text(1, 2)),
        )

    def _sidebar(self) -> str:
        def make_teaser() -> str:
            heading = self._tag("h3", self._tag("a", self._text(2, 8)))
            return self._tag(
                self._random.choice(["article", "div"]), heading + self._blurb()
            )

        make_content = self._random.choice(
            [
                lambda: self._links(8),
                lambda: self._several(1, 3, make_teaser),
                self._blurb,
            ]
        )
        return self._region("sidebar", self._heading() + make_content())

    def _comments(self) -> str:
        tag = self._random.choice(["div", "li", "article", None, None])
        has_author = self._chance(0.6) or not self._marks_article

        def make_comment() -> str:
            author = (
                self._tag(
                    self._random.choice(["b", "a", "div", "h4"]), self._text(1, 4)
                )
                if has_author
                else ""
            )
            content = author + self._several(
                1, 2, lambda: self._tag("p", self._text(2, 70, 0.8))
            )
            return self._tag(tag, content) if tag else self._region("comments", content)

        return self._region(
            "comments",
            self._heading()
            + self._several(1, 6, make_comment)
            + self._some(0.2, self._form),
        )

    def _heading(self) -> str:
        return self._some(
            0.7,
            lambda: self._tag(
                self._random.choice(["h2", "h3", "h4"]), self._text(1, 3)
            ),
        )

    def _blurb(self, prefix: str = "") -> str:
        if self._marks_article and self._chance(0.3):
            return self._several(1, 4, lambda: self._tag("p", self._text(1, 120, 0.85)))
        text = prefix + self._text(
            1, self._random.choice([10, 25, 90]) if self._marks_article else 20, 0.7
        )
        return self._tag("p", text) if self._chance(0.5) else text

    def _links(self, max_words: int) -> str:
        links = [
            self._tag("a", self._text(1, max_words, 0.1))
            for _ in range(self._random.randint(1, 7))
        ]
        if self._chance(0.65):
            return self._tag("ul", "".join(self._tag("li", link) for link in links))
        return " | ".join(links)

    def _region(self, role: str, content: str) -> str:
        has_role_markup = (
            self._marks_article
            if role in CONTENT_ROLES
            else not self._chance(self._unnamed)
        )
        if not has_role_markup:
            if self._in_tables:
                return self._tag("table", self._tag("tr", self._tag("td", content)))
            return f'<div class="{self._name() * self._chance(0.7)}">{content}</div>'
        if role in _ROLE_TAGS and self._chance(0.5):
            return self._tag(_ROLE_TAGS[role], content)
        tags = [
            "div",
            "div",
            "div",
            "section",
            *["td"] * 4 * self._in_tables,
            *["p", "span"] * ("<" not in content),
        ]
        tag = self._random.choice(tags)
        class_names = f"{self._random.choice(ROLE_WORDS[role].split())} {self._name() * self._chance(0.4)}"
        if role not in CONTENT_ROLES and self._chance(0.15):
            class_names += " " + self._random.choice(["main", "content", "post"])
        return f'<{tag} class="{class_names}">{content}</{tag}>'

    def _named(self, factory: Callable[[], str]) -> str:
        """Call ``factory`` with role markup forced on, as unmarked boilerplate in an article looks like its text."""
        saved_probability, self._unnamed = self._unnamed, 0.0
        content, self._unnamed = factory(), saved_probability
        return content

    def _prose(
        self, min_words: int, max_words: int, full_stop_probability: float = 0.85
    ) -> str:
        return _MAIN_CONTENT_MARKER + self._text(
            min_words, max_words, full_stop_probability
        )

    def _text(
        self, min_words: int, max_words: int, full_stop_probability: float = 0.0
    ) -> str:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        return " ".join(words) + "." * self._chance(full_stop_probability)

    def _name(self) -> str:
        return "x" + "".join(self._random.choices(string.ascii_lowercase, k=4))

    def _some(self, probability: float, *factories: Callable[[], str]) -> str:
        return "".join(
            factory()
            for factory in self._random.sample(factories, len(factories))
            if self._chance(probability)
        )

    def _several(
        self, min_count: int, max_count: int, factory: Callable[[], str]
    ) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _tag(self, name: str, content: str) -> str:
        attributes = f' class="{self._name()}"' if self._chance(0.1) else ""
        return f"<{name}{attributes}>{content}</{name}>"
