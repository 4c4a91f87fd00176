"""Synthetic labelled training pages with varied layouts and placeholder text.

Crawled pages can only be labelled if they use semantic markup, and a crawl may cover few layouts. Synthetic
pages train the extractor to recognise sections that are identified only by class names, or not marked at all.
"""

from collections.abc import Callable
from random import Random

# Semantic tag and common class names for each page section.
MARKUP = {
    "article": (
        "article",
        ["post", "entry-content", "article-body", "story", "content", "main-text"],
    ),
    "main": ("main", ["main", "content", "page-content"]),
    "header": ("header", ["header", "site-header", "masthead", "top"]),
    "menu": ("nav", ["nav", "main-menu", "breadcrumbs", "pagination"]),
    "sidebar": ("aside", ["sidebar", "related-posts", "widget text", "share"]),
    "notice": ("dialog", ["cookie-notice", "consent", "alert"]),
    "advert": ("aside", ["ad", "sponsored-content", "promo"]),
    "form": ("form", ["newsletter", "search", "login"]),
    "comments": ("section", ["comments", "post-comments", "discussion"]),
    "comment": ("article", ["comment", "comment-body", "item"]),
    "footer": ("footer", ["footer", "entry-footer", "legal"]),
}
# Per-site probabilities of using (semantic tags, descriptive class names).
MARKUP_PROFILES = [(1, 0.3), (1, 1), (0.5, 0.9), (0, 1), (0, 1), (0, 0.6), (0, 0)]
# Paragraph templates and their sampling weights.
PARAGRAPH_STYLES = {
    "<p>{}</p>": 12,
    "<div>{}</div>": 4,
    "<div><p>{}</p></div>": 2,
    "{}<br>": 1,
}
# Main text and boilerplate use different placeholder words so that their text runs can be distinguished.
MAIN_WORD, OTHER_WORD = "story", "other"


class SyntheticPage:
    """A randomly generated page with its ``html`` and ground-truth ``main_text``."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._tag_habit, self._name_habit = self._random.choice(MARKUP_PROFILES)
        self._variety = self._random.choice([0, 0.3, 0.5])
        self._main_blocks: list[str] = []
        self.html = self._bare_text() if self._chance(0.08) else self._site_page()
        self.main_text = " ".join(self._main_blocks)

    def _bare_text(self) -> str:
        template = self._random.choice(list(PARAGRAPH_STYLES))
        return self._wrapped(self._several(lambda: self._block(template), 3))

    def _site_page(self) -> str:
        main_column = self._some(self._advert, self._menu, rate=0.2) + self._article()
        main_column += self._some(self._comments, rate=0.5) + self._some(
            self._sidebar, self._form, self._advert, rate=0.25
        )
        if self._chance(0.5):
            main_column = self._part("main", main_column)
        columns = [
            self._some(self._sidebar, self._menu, rate=0.15),
            main_column,
            self._some(self._sidebar),
        ]
        top = self._some(self._header, self._menu, self._notice, self._advert, rate=0.5)
        bottom = self._some(self._footer, rate=0.8) + self._some(self._notice, rate=0.2)
        if self._chance(0.15):
            return f"<table>{self._row([top])}{self._row(columns)}{self._row([bottom])}</table>"
        return self._wrapped(top + self._wrapped("".join(columns)) + bottom)

    def _row(self, cells: list[str]) -> str:
        extra_cell = self._some(lambda: self._text(20), self._links)
        return f"<tr>{''.join(f'<td>{cell}</td>' for cell in [*cells, extra_cell] if cell)}</tr>"

    def _chance(self, rate: float) -> bool:
        return self._random.random() < rate

    def _some(self, *builders: Callable[[], str], rate: float = 0.35) -> str:
        return "".join(
            builder()
            for builder in self._random.sample(builders, len(builders))
            if self._chance(rate)
        )

    def _several(self, builder: Callable[[], str], max_count: int) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_count)))

    def _text(self, max_words: int, word: str = OTHER_WORD) -> str:
        num_words = round(max_words ** self._random.random() ** 0.6)
        punctuation = self._random.choices(
            ["", ",", "."], [12, 1, 1], k=num_words - 1
        ) + [self._random.choice(["", ".", "."])]
        return " ".join(word + mark for mark in punctuation)

    def _main(self, max_words: int) -> str:
        self._main_blocks.append(self._text(max_words, MAIN_WORD))
        return self._main_blocks[-1]

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_names = MARKUP[section]
        tag = tag if self._chance(self._tag_habit) else "div"
        class_name = (
            self._random.choice(class_names)
            if self._chance(self._name_habit)
            else "box"
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.3):
            class_name = self._random.choices(
                ["row", "content", "has-sidebar"], [8, 2, "<h1>" in inner_html]
            )[0]
            inner_html = f'<div class="{class_name}">{inner_html}</div>'
        return inner_html

    def _loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.6):
            return f"<ul>{self._several(lambda: f'<li><a>{self._text(max_words)}</a></li>', 6)}</ul>"
        return self._several(lambda: f"<a>{self._text(max_words)}</a> ", 6)

    def _heading(self) -> str:
        tag = self._random.choice(["h2", "h3", "h4", "b"])
        return f"<{tag}>{self._text(4)}</{tag}> "

    def _paragraph(self) -> str:
        return f"<p>{self._text(70)}</p>"

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "div", "a", "p"])
        logo = f"<{tag}>{self._text(4)}</{tag}>"
        return self._part(
            "header", logo + self._some(self._menu, self._form, self._heading)
        )

    def _sidebar(self) -> str:
        inner_html = self._links(9) if self._chance(0.8) else self._paragraph()
        heading = self._some(self._heading, rate=0.6)
        return self._part(
            "sidebar", heading + inner_html + self._some(self._paragraph, self._advert)
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._loose(self._text(40)) + self._some(self._links)
        )

    def _advert(self) -> str:
        text = self._text(25)
        return self._part(
            "advert", self._loose(f"<a>{text}</a>" if self._chance(0.4) else text)
        )

    def _form(self) -> str:
        return self._part(
            "form",
            self._some(self._heading)
            + self._loose(f"<label>{self._text(15)}</label><input>"),
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            name, date = self._text(2), self._text(3)
            byline = self._random.choice(
                ["", f"<b>{name}</b>", f"<div><a>{name}</a> {date}</div>"]
            )
            return self._part("comment", byline + self._several(self._paragraph, 2))

        build_entry = build_comment if self._chance(0.8) else self._paragraph
        return self._part(
            "comments",
            self._some(self._heading, rate=0.7) + self._several(build_entry, 5),
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._loose(self._text(30)) + self._some(self._links, self._paragraph),
        )

    def _block(self, template: str) -> str:
        def build_paragraph() -> str:
            return template.format(self._main(200))

        def build_paragraph_with_link() -> str:
            return template.format(
                f"{self._main(60)} <a>{self._main(6)}</a> <b>{self._main(20)}</b>"
            )

        def build_table_row() -> str:
            return f"<tr><td>{self._main(6)}</td><td>{self._main(12)}</td></tr>"

        variant_builders = [
            lambda: f"<h2>{self._main(30)}</h2>",
            lambda: f"<ul>{self._several(lambda: f'<li>{self._main(80)}</li>', 4)}</ul>",
            lambda: f"<blockquote>{self._loose(self._main(60))}</blockquote>",
            lambda: f"<table>{self._several(build_table_row, 2)}</table>",
            lambda: f"<figure><figcaption>{self._main(20)}</figcaption></figure>",
            lambda: f"<section><h2>{self._main(9)}</h2>{self._several(build_paragraph, 3)}</section>",
            lambda: f"{self._main(100)} ",
            build_paragraph_with_link,
            build_paragraph_with_link,
        ]
        return (
            self._random.choice(variant_builders)()
            if self._chance(self._variety)
            else build_paragraph()
        )

    def _inset(self, template: str, rate: float) -> str:
        """Generate boilerplate to embed in the main text.

        If the paragraphs are also divs, force a descriptive class name, as nothing else would distinguish it.
        """
        original_class_rate = self._name_habit
        self._name_habit = 1 if template.startswith("<div>") else original_class_rate
        boilerplate = self._some(
            self._advert, self._sidebar, self._notice, self._form, rate=rate
        )
        self._name_habit = original_class_rate
        return boilerplate

    def _article(self) -> str:
        def build_blocks(max_count: int) -> str:
            return self._several(
                lambda: self._block(template)
                + self._inset(template, self._variety / 10),
                max_count,
            )

        template = self._random.choices(*zip(*PARAGRAPH_STYLES.items()))[0]
        headline_tag = "h1" if self._chance(0.8) else "h2"
        headline = self._some(
            lambda: f"<{headline_tag}>{self._main(14)}</{headline_tag}>", rate=0.85
        )
        if headline and self._chance(0.15):
            headline = self._part("header", headline)
        body = build_blocks(self._random.choice([3, 14]))
        if self._chance(0.15):
            headline, body = (
                "",
                f"<div>{headline}{body}</div>{self._inset('<div>', 0.2)}<div>{build_blocks(8)}</div>",
            )
        trailing_html = self._some(self._footer, self._comments, self._menu, rate=0.1)
        if template.startswith("<p>") and self._chance(0.15):
            return headline + body + trailing_html
        if self._chance(0.15):
            return self._wrapped(headline + self._part("article", body) + trailing_html)
        return self._part("article", headline + self._wrapped(body) + trailing_html)
