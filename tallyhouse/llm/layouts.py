"""Synthetic labelled pages for training the extractor when no real labelled data is available.

Each page places filler text in a randomly chosen common site layout, so its main text is known.
Page sections may be identified by semantic tags, by class names or not at all, which forces the
model to learn from structure and density as well as from names.
"""

from collections.abc import Callable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import create_literal_df

# Maps each page section to its semantic tag and commonly used class names.
_PAGE_PARTS = {
    "article": ("article", "article content entry post post-content story main-text"),
    "body": ("section", "article-body entry-content story-text prose section"),
    "main": ("main", "main content main-content primary"),
    "title": ("header", "entry-header post-title article-header headline"),
    "header": ("header", "header site-header masthead topbar banner"),
    "menu": ("nav", "menu nav navbar main-menu breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar side widget right-rail sidebar-content"),
    "footer": ("footer", "footer site-footer copyright legal entry-footer"),
    "advert": (
        "div",
        "ad ads advert ad-banner banner sponsored promo sponsored-content",
    ),
    "notice": ("div", "cookie-notice consent alert newsletter modal post-meta byline"),
    "related": ("aside", "related related-posts share social tags trending"),
    "comments": ("section", "comments comment-list discussion responses post-comments"),
    "comment": ("article", "comment reply comment-body item"),
    "wrapper": (
        "div",
        "page wrap container row layout has-sidebar content-sidebar-wrap",
    ),
}


def generate_synthetic_pages(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate `count` pages with `html` and `main_text` columns, deterministically from `seed`."""
    pages = (
        _PageGenerator(Random(f"{seed}/{index}")).compose() for index in range(count)
    )
    return create_literal_df(spark, pages, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: Random) -> None:
        self.random = rng
        self.semantic, self.named = rng.choice(
            [(1, 0), (1, 1), (0, 1), (0.5, 0.7), (0, 0.2)]
        )
        self.wordiness = rng.choice([4, 15, 40, 120])
        self.paragraph = self.random.choice(["p", "p", "p", "div"])
        self.blocks: list[str] = []

    def compose(self) -> tuple[str, str]:
        main_column = self.some(0.2, self.advert, self.menu) + self.article()
        main_column += self.some(0.35, self.related, self.comments, self.advert)
        if self.chance(0.4):
            main_column = self.part("main", main_column)
        columns = [
            self.some(0.2, self.sidebar),
            main_column,
            self.some(0.35, self.sidebar),
        ]
        top = self.some(0.6, self.header, self.menu) + self.some(
            0.3, self.notice, self.advert
        )
        bottom = self.some(0.15, self.comments, self.form, self.notice)
        bottom += self.some(0.8, self.footer)
        if self.chance(0.12):
            header_footer = self.random.choice(
                [(top, bottom), (self.links(1), self.words(10))]
            )
            side_nav = self.some(0.5, lambda: self.links(1))
            body = self.grid(
                [header_footer[:1], [side_nav, *columns], header_footer[1:]]
            )
        else:
            body = self.wrapped(top + self.wrapped("".join(columns)) + bottom)
        if self.chance(0.04):
            body = f"<form>{body}</form>"
        elif self.chance(0.08):
            self.blocks.clear()
            body = self.some(0.5, self.headline) + self.repeated(1, 4, self.passage)
            body = (
                self.some(0.3, self.menu)
                + self.wrapped(body)
                + self.insert(0.3, self.footer)
            )
        return f"<html><body>{body}</body></html>", "\n".join(self.blocks)

    def grid(self, rows: Iterable[Iterable[str]]) -> str:
        """Render a table that is used only for page layout."""
        cells = ("".join(f"<td>{cell}</td>" for cell in row if cell) for row in rows)
        return f"<table><tr>{'</tr><tr>'.join(cells)}</tr></table>"

    def insert(self, probability: float, *builders: Callable[[], str]) -> str:
        """Render in-content boilerplate, always with class names since nothing else identifies it."""
        saved_class_probability, self.named = self.named, 1
        html, self.named = self.some(probability, *builders), saved_class_probability
        return html

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self.chance(probability))

    def repeated(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, mean_words: float) -> str:
        count = 1 + int(self.random.expovariate(1 / mean_words))
        return self.random.randbytes(3 * count).hex(" ", 3)[self.random.randrange(4) :]

    def part(self, name: str, inner_html: str) -> str:
        tag, classes = _PAGE_PARTS[name]
        tag = tag if self.chance(0.5 if name == "body" else self.semantic) else "div"
        # Sections with no dedicated tag get a class name even on sites that rely on semantic tags.
        needs_class = tag in ("div", "section") and name not in ("body", "wrapper")
        has_class = self.chance(max(self.named, self.semantic * needs_class))
        has_class &= name != "body" or self.chance(0.5)
        attribute = (
            f' class="{self.random.choice(classes.split())}"' if has_class else ""
        )
        return f"<{tag}{attribute}>{inner_html}</{tag}>"

    def wrapped(self, inner_html: str) -> str:
        return (
            self.wrapped(self.part("wrapper", inner_html))
            if self.chance(0.3)
            else inner_html
        )

    def content(self, tag: str, mean_words: float) -> str:
        """Render an element and record its text as part of the main text."""
        text = inner_html = self.words(mean_words)
        if self.chance(0.25):
            inline_tag = self.random.choice(["a", "a", "b", "em"])
            inline_text = self.words(2)
            text, inner_html = (
                f"{text} {inline_text}",
                f"{text} <{inline_tag}>{inline_text}</{inline_tag}>",
            )
        self.blocks.append(text)
        return f"<{tag}>{inner_html}</{tag}>"

    def headline(self) -> str:
        return self.content("h1" if self.chance(0.9) else "h2", 6)

    def passage(self) -> str:
        match self.random.randrange(30):
            case 0 | 1:
                return self.content("h2", 4) + self.content("p", self.wordiness)
            case 2:
                return f"<ul>{self.repeated(2, 4, lambda: self.content('li', 7))}</ul>"
            case 3:
                return f"<blockquote>{self.content('p', self.wordiness)}</blockquote>"
            case 4:
                cells = self.repeated(2, 4, lambda: self.content("td", 2))
                return f"<table><tr>{cells}</tr></table>"
            case 5:
                return f"<figure><img>{self.content('figcaption', 6)}</figure>"
            case 6 | 7:
                return self.content("div", self.wordiness)
            case 8:
                return self.content("span", self.wordiness) + "<hr>"
        return self.content(self.paragraph, self.wordiness)

    def passages(self, max_count: int) -> str:
        boilerplate = (self.advert, self.related, self.notice, self.form)
        return self.repeated(
            1, max_count, lambda: self.passage() + self.insert(0.03, *boilerplate)
        )

    def article(self) -> str:
        title = self.some(0.9, self.headline)
        if title and self.chance(0.25):
            title = self.part("title", title + self.insert(0.3, self.notice))
        if self.chance(0.25):
            body = self.repeated(2, 6, lambda: self.part("body", self.passages(3)))
        else:
            body = self.passages(self.random.choice([2, 6, 14, 30]))
        if self.chance(0.3):
            body = self.part("body", body)
        body += self.insert(0.1, self.footer, self.comments)
        if self.chance(0.08):
            return title + self.part("article", body)
        if self.chance(0.15 * max(self.named, self.semantic)):
            return title + body
        return self.part("article", title + body)

    def line(self, mean_words: float) -> str:
        tag = self.random.choice(["p", "p", "div", "span"])
        return f"<{tag}>{self.words(mean_words)} {self.some(0.3, self.link)}</{tag}>"

    def link(self, mean_words: float = 1) -> str:
        return f"<a>{self.words(mean_words)}</a> "

    def links(self, mean_words: float) -> str:
        if self.chance(0.4):
            separator = self.random.choice(["", "| "])
            return self.repeated(2, 7, lambda: self.link(mean_words) + separator)
        return f"<ul>{self.repeated(1, 6, lambda: f'<li>{self.link(mean_words)}</li>')}</ul>"

    def caption(self) -> str:
        return self.some(0.6, lambda: f"<h3>{self.words(1)}</h3>")

    def menu(self) -> str:
        return self.part("menu", self.links(1))

    def header(self) -> str:
        site_name = f"<h1>{self.words(1)}</h1>" if self.chance(0.25) else self.link()
        return self.part(
            "header", site_name + self.some(0.4, lambda: self.line(8), self.menu)
        )

    def footer(self) -> str:
        text = self.line(15) if self.chance(0.6) else self.words(15)
        return self.part("footer", text + self.some(0.3, lambda: self.links(1)))

    def advert(self) -> str:
        return self.part(
            "advert", self.random.choice([self.words, self.line, self.link])(12)
        )

    def notice(self) -> str:
        return self.part("notice", self.random.choice([self.words, self.line])(20))

    def form(self) -> str:
        return f"<form><label>{self.words(2)}</label>{self.some(0.5, lambda: self.line(15))}</form>"

    def teaser(self) -> str:
        return self.part("article", f"<h3>{self.link(5)}</h3>{self.line(15)}")

    def related(self) -> str:
        items = self.repeated(1, 3, self.teaser) if self.chance(0.25) else self.links(5)
        return self.part("related", self.caption() + items)

    def sidebar(self) -> str:
        builders = lambda: self.line(40), lambda: self.links(3), self.advert
        return self.part("sidebar", self.caption() + self.some(0.55, *builders))

    def comment(self) -> str:
        author = self.random.choice(
            ["", f"<div>{self.link()}</div>", f"<b>{self.words(1)}</b> "]
        )
        return self.part("comment", author + self.line(40))

    def comments(self) -> str:
        build_comment = self.comment if self.chance(0.7) else lambda: self.line(40)
        return self.part(
            "comments", self.caption() + self.repeated(1, 6, build_comment)
        )
