"""Synthetic training pages with varied layouts and labelled main text.

Crawled markup only provides labels for pages that use `<article>` or `<main>`, which are the easy cases. Synthetic
pages cover the rest: layouts without semantic tags or descriptive class names, boilerplate inside an article,
comments longer than the article, wrappers with misleading class names, and pages without an article. The words are
placeholders, since only text lengths matter.
"""

from __future__ import annotations

import random

from dunwright.llm.dom import MAIN_TEXT_ATTRIBUTE


def composed_page(seed: int) -> str:
    """Generate a deterministic page from `seed`, with main text elements marked by `MAIN_TEXT_ATTRIBUTE`."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._semantic, self._named = self._chance(0.6), self._chance(0.75)
        self._paragraph_words = self._random.choice((4, 15, 40, 40, 80))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, fragment: str) -> str:
        return fragment if self._chance(probability) else ""

    def _several(self, make_fragment, max_count: int, min_count: int = 1) -> str:
        return "".join(
            make_fragment() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, typical_count: int) -> str:
        count = 1 + int(typical_count * self._random.lognormvariate(-0.3, 0.8))
        return " ".join(
            self._random.choices(
                ("an", "the", "word", "phrase,", "sentence."), (5, 5, 8, 1, 1), k=count
            )
        )

    def _box(self, content: str, class_names: str = "", tag: str = "div") -> str:
        """Wrap `content` in an element, using `tag` and one of `class_names` only if the page style enables them."""
        tag = tag if self._semantic else "div"
        class_name = (
            self._random.choice(class_names.split())
            if class_names and self._named
            else f"c{self._random.randrange(99)}"
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _link(self, n_words: int = 1) -> str:
        return f'<a href="/">{self._words(n_words)}</a> '

    def _links(self, n_words: int = 1) -> str:
        if self._chance(0.3):
            return self._several(lambda: self._link(n_words), 7, 2)
        return (
            "<ul>"
            + self._several(lambda: f"<li>{self._link(n_words)}</li>", 7, 2)
            + "</ul>"
        )

    def _blurb(self, n_words: int) -> str:
        text = self._words(n_words) + self._maybe(0.3, self._link(2))
        return text if self._chance(0.4) else f"<p>{text}</p>"

    def _title(self) -> str:
        return self._maybe(0.6, f"<h3>{self._words(2)}</h3>")

    def _menu(self) -> str:
        return self._box(self._links(), "menu navbar main-nav breadcrumbs", "nav")

    def _advert(self) -> str:
        return self._box(self._blurb(12), "ad advert ad-slot sponsored-content promo")

    def _notice(self) -> str:
        return self._box(
            self._several(lambda: self._blurb(30), 2),
            "cookie-banner notice consent-text",
        )

    def _form(self) -> str:
        return f"<form>{self._title()}{self._blurb(12)}<label>{self._words(2)}</label><input></form>"

    def _related(self) -> str:
        return self._box(
            self._title() + self._links(6),
            "related related-posts share-article post-tags",
            "aside",
        )

    def _site_header(self) -> str:
        site_name = self._link(2) if self._chance(0.6) else self._words(2)
        logo = (
            f"<h1>{site_name}</h1>"
            if self._chance(0.25)
            else self._box(site_name, "logo")
        )
        content = (
            logo + self._maybe(0.4, self._blurb(8)) + self._maybe(0.6, self._menu())
        )
        return self._box(content, "header site-header masthead", "header")

    def _footer(self) -> str:
        content = self._maybe(0.4, self._links()) + self._several(
            lambda: self._blurb(14), 2
        )
        return self._box(content, "footer site-footer entry-footer", "footer")

    def _sidebar(self) -> str:
        def make_teaser() -> str:
            return self._box(
                f"<h3>{self._link(6)}</h3>{self._blurb(20)}", "post teaser", "article"
            )

        def make_widget() -> str:
            content = self._random.choice(
                (self._links(4), self._blurb(45), self._several(make_teaser, 3))
            )
            return (
                self._box(self._title() + content, "widget box")
                if self._chance(0.6)
                else content
            )

        return self._box(self._several(make_widget, 3), "sidebar", "aside")

    def _comments(self) -> str:
        tag = self._random.choice(("div", "article", "li"))
        n_words = self._random.choice((15, 40, 90))

        def make_comment() -> str:
            text = self._several(lambda: f"<p>{self._words(n_words)}</p>", 2)
            author = self._maybe(
                0.8, self._box(self._link() + self._words(2), "author")
            )
            body = (
                self._box(text, "comment-body content text")
                if self._chance(0.4)
                else text
            )
            return self._box(author + body, "comment comment item post", tag)

        content = (
            self._title()
            + self._several(make_comment, 6)
            + self._maybe(0.4, self._form())
        )
        return self._box(
            content, "comments comment-list post-comments discussion", "section"
        )

    def _passage(self) -> str:
        text = self._words(self._paragraph_words) + self._maybe(
            0.2, self._link(3) + self._words(5)
        )
        cell = f"<td>{self._words(2)}</td>"
        variant_weights = {
            f"<p {MAIN_TEXT_ATTRIBUTE}>{text}</p>": 20,
            f"<div {MAIN_TEXT_ATTRIBUTE}>{text}</div>": 2,
            f"<h2 {MAIN_TEXT_ATTRIBUTE}>{self._words(4)}</h2>": 2,
            f"<blockquote {MAIN_TEXT_ATTRIBUTE}><p>{text}</p></blockquote>": 1,
            f"<figure {MAIN_TEXT_ATTRIBUTE}><figcaption>{self._words(9)}</figcaption></figure>": 1,
            f"<ul {MAIN_TEXT_ATTRIBUTE}>"
            + self._several(lambda: f"<li>{self._words(7)}</li>", 5, 2)
            + "</ul>": 2,
            f"<table {MAIN_TEXT_ATTRIBUTE}>"
            + self._several(lambda: f"<tr>{cell * 2}</tr>", 3)
            + "</table>": 1,
        }
        return self._random.choices(
            list(variant_weights), list(variant_weights.values())
        )[0]

    def _article(self) -> str:
        boilerplate_factories = (
            self._advert,
            self._advert,
            self._related,
            self._form,
            self._notice,
            self._sidebar,
            self._menu,
        )

        def make_passages(max_count: int) -> str:
            return self._several(
                lambda: self._passage()
                + self._maybe(0.06, self._random.choice(boilerplate_factories)()),
                max_count,
            )

        if self._chance(0.2):
            body = self._several(
                lambda: self._box(make_passages(4), "section", "section"), 4, 2
            )
        else:
            body = make_passages(self._random.choice((2, 8, 16)))
        headline = f"<h1 {MAIN_TEXT_ATTRIBUTE}>{self._words(7)}</h1>"
        if self._chance(0.25):
            headline = self._box(
                headline + self._maybe(0.3, self._passage()),
                "entry-header title",
                "header",
            )
        body = (
            self._box(body, "entry-content article-body inner")
            if self._chance(0.4)
            else body
        )
        trailing_content = self._maybe(0.2, self._footer()) + self._maybe(
            0.15, self._comments()
        )
        if self._chance(0.06):
            return self._maybe(0.9, headline) + body
        tag = self._random.choice(("article", "article", "article", "main", "div"))
        return self._box(
            self._maybe(0.9, headline) + body + trailing_content,
            "post article story content item",
            tag,
        )

    def page(self) -> str:
        if self._chance(0.1):
            plain_text = (
                f"<div {MAIN_TEXT_ATTRIBUTE}>{self._words(self._paragraph_words)}</div>"
            )
            return self._random.choice(
                (plain_text, self._several(self._passage, 3), self._article())
            )
        is_empty = self._semantic and self._named and self._chance(0.15)
        content = (
            f"<article {MAIN_TEXT_ATTRIBUTE}></article>"
            if is_empty
            else self._article()
        )
        content = (
            self._maybe(0.2, self._advert())
            + content
            + self._maybe(0.3, self._related())
        )
        content += self._maybe(0.5, self._comments())
        content = (
            self._box(content, "main content column", "main")
            if self._chance(0.5)
            else content
        )
        columns = [content, self._maybe(0.6, self._sidebar())]
        self._random.shuffle(columns)
        content = "".join(columns)
        content = (
            self._box(content, "row site-content has-sidebar")
            if self._chance(0.4)
            else content
        )

        header = (
            self._maybe(0.3, self._notice())
            + self._maybe(0.7, self._site_header())
            + self._maybe(0.6, self._menu())
        )
        footer = (
            self._maybe(0.2, self._form())
            + self._maybe(0.9, self._footer())
            + self._maybe(0.2, self._notice())
        )
        body = header + self._maybe(0.4, self._advert()) + content + footer
        for _ in range(self._random.choice((0, 0, 1, 2, 6))):
            body = self._box(body, "page wrapper container")
        body = f"<form>{body}</form>" if self._chance(0.05) else body
        return f'<body class="{self._maybe(0.1, self._random.choice(("no-sidebar", "fixed-header")))}">{body}</body>'
