"""Generate synthetic labelled pages from crawled prose and random layouts, for training without annotated data.

A layout may mark its parts with semantic tags, descriptive class names or neither, and mostly fills them
with the same kind of prose as the article. This forces the labeller to learn from structure and context too.
"""

import html
import random
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.draws import DEFAULT_SEED
from latewatch.llm.html_blocks import Page
from latewatch.llm.learning import ProseSampler, sample_prose
from latewatch.llm.tasks import apply_kernel
from latewatch.sources.scratch import materialize

# Semantic tags and CSS class names commonly used for each part of a page.
PART_MARKUP = {
    "wrapper": ("div", "page wrapper container site layout row wrap inner grid"),
    "main": ("main", "main content primary column main-content"),
    "article": (
        "article article main section",
        "article post entry story content text hentry",
    ),
    "title": ("header", "title headline entry-header post-title"),
    "lead": ("p p div h2", "lead intro standfirst subtitle summary"),
    "body": (
        "div section",
        "entry-content article-body post-content story-body text prose",
    ),
    "header": (
        "header",
        "header masthead site-header top topbar branding logo head hd",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumb breadcrumbs pagination tabs links",
    ),
    "notice": (
        "div dialog aside",
        "cookie cookies consent notice banner alert gdpr popup modal disclaimer hidden",
    ),
    "advert": (
        "div aside",
        "ad ad ads advert advertisement sponsor sponsored promo banner adslot",
    ),
    "sidebar": ("aside", "sidebar side aside rail widget widgets secondary"),
    "related": (
        "aside nav",
        "related recommended more popular trending teaser teasers",
    ),
    "share": ("div footer", "share sharing social tags tools meta"),
    "form": ("form", "newsletter subscribe signup search login form"),
    "comments": (
        "section",
        "comments comment-list discussion responses replies thread feedback",
    ),
    "comment": ("article div", "comment reply response comment-body"),
    "footer": ("footer", "footer foot site-footer bottom copyright legal colophon ft"),
}

# Misleading CSS classes on page-level wrappers: they mention a part but only describe page state.
STATE_CLASSES = (
    "has-sidebar",
    "with-ads",
    "comments-open",
    "nav-closed",
    "sticky-header",
)

# Boilerplate phrases commonly found in each part.
PART_PHRASES = {
    "menu": (
        "Home",
        "About us",
        "Contact",
        "Log in",
        "Skip to content",
        "Privacy policy",
        "Next",
        "Share",
    ),
    "notice": (
        "We use cookies to improve your experience.",
        "By continuing you accept our terms of use.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save 20%"),
    "related": ("Related articles", "Read more", "Most popular", "You may also like"),
    "form": ("Subscribe to our newsletter", "Your email", "Sign up", "Search"),
    "comments": ("Comments", "3 comments", "Leave a reply"),
    "comment": ("Reply", "2 days ago", "Anonymous says:"),
    "footer": ("© 2024 All rights reserved.", "Terms of use · Privacy policy"),
}

# Templates for alternatives to a plain <p> paragraph, and for table-based page layouts.
PARAGRAPH_TEMPLATES = [
    "<div>{}</div>",
    "<div>{}</div>",
    "{}<br><br>",
    "<div><p>{}</p></div>",
]
TABLE_TEMPLATES = [
    "<table><tr><td>{top}<tr>{columns}<tr>{cell}</table>",
    "{top}<table><tr>{columns}</table>{part}",
]

MarkupWriter = Callable[[], str]


class _PageStyle:
    """Random markup helpers for one page, with per-page rates of semantic tags and descriptive class names."""

    def __init__(self, prose: ProseSampler, rng: random.Random) -> None:
        self._prose, self.rng = prose, rng
        self._tag_rate, self._class_rate = rng.choice(
            [(1, 0), (1, 0.6), (0.5, 0.8), (0, 1), (0.2, 0.3), *[(0, 0)] * 3]
        )

    def maybe(self, probability: float, writer: MarkupWriter) -> str:
        return writer() if self.rng.random() < probability else ""

    def several(self, min_count: int, max_count: int, writer: MarkupWriter) -> str:
        return "".join(writer() for _ in range(self.rng.randint(min_count, max_count)))

    def one_of(self, *writers: MarkupWriter) -> str:
        return self.rng.choice(writers)()

    def some_of(self, probabilities: dict[MarkupWriter, float]) -> str:
        parts = [
            self.maybe(probability, writer)
            for writer, probability in probabilities.items()
        ]
        return "".join(
            parts if self.rng.random() < 0.6 else self.rng.sample(parts, len(parts))
        )

    def tagged(self, tags: str, content: str, class_name: str = "") -> str:
        """Wrap `content` in a tag chosen from `tags`. A span creates no block, so it is equivalent to no wrapper."""
        tag = self.rng.choice(tags.split())
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def part(self, kind: str, content: str, plain_tag: str = "div") -> str:
        rng, (tags, class_names) = self.rng, PART_MARKUP[kind]
        is_semantic = plain_tag == "div" and rng.random() < self._tag_rate
        lacks_semantic_tag = kind in ("advert", "notice", "comments")
        has_descriptive_class = rng.random() < max(
            self._class_rate, 0.8 * is_semantic * lacks_semantic_tag
        )
        class_name = rng.choice(
            class_names.split()
            if has_descriptive_class
            else ["", "".join(rng.choices("qxzjkvw", k=8))]
        )
        return self.tagged(tags if is_semantic else plain_tag, content, class_name)

    def named_part(self, kind: str, content: str) -> str:
        """Render a part that always has a descriptive class, for when nothing else distinguishes it from the article."""
        tags, class_names = PART_MARKUP[kind]
        return self.tagged(tags, content, self.rng.choice(class_names.split()))

    def words(self, min_words: int, max_words: int, kind: str = "") -> str:
        if kind in PART_PHRASES and self.rng.random() < 0.3:
            return self.rng.choice(PART_PHRASES[kind])
        length_multiplier = 10 if max_words > 20 and self.rng.random() < 0.02 else 1
        punctuation = self.rng.choice(["", ".", "."]) * (max_words > 6)
        return html.escape(
            self._prose.words(self.rng, min_words, length_multiplier * max_words)
            + punctuation
        )


class _BoilerplateWriter:
    """Renders the non-article parts of a page."""

    def __init__(self, style: _PageStyle) -> None:
        self._style = style

    def _link(self, most_words: int = 2) -> str:
        return f"<a href=/>{self._style.words(1, most_words, 'menu')}</a> "

    def _links(self, most_words: int = 2) -> str:
        style = self._style
        item_tag = self._style.rng.choice(
            ["li", "li", "li", "span", "span", "div", "p"]
        )
        items = style.several(
            1, 6, lambda: style.tagged(item_tag, self._link(most_words))
        )
        return style.tagged("ul" if item_tag == "li" else "span", items)

    def _heading(self, kind: str = "") -> str:
        return self._style.maybe(
            0.6,
            lambda: self._style.tagged(
                "h2 h3 h3 h4 div", self._style.words(1, 4, kind)
            ),
        )

    def _blurb(self, kind: str = "", most_words: int = 40) -> str:
        style = self._style
        return style.tagged(
            "p p div span span",
            f"{style.words(2, most_words, kind)} {style.maybe(0.3, self._link)}",
        )

    def _teaser(self) -> str:
        return self._style.tagged(
            "div article span",
            self._style.tagged("h2 h3 h4 div", self._link(8)) + self._blurb(),
        )

    def _about(self) -> str:
        return self._heading() + self._blurb(most_words=80)

    def menu(self) -> str:
        return (
            self._style.part(
                "menu", self._links(), self._style.rng.choice(["div"] * 5 + ["span"])
            )
            + "<hr>"
        )

    def header(self) -> str:
        style = self._style
        site_name = style.tagged(
            "div div p span h2 h1", style.one_of(self._link, lambda: style.words(1, 3))
        )
        tagline = style.maybe(0.4, lambda: self._blurb(most_words=15))
        return style.part("header", site_name + tagline + style.maybe(0.5, self.menu))

    def notice(self) -> str:
        button = self._style.maybe(
            0.4, lambda: self._style.tagged("button", self._style.words(1, 2))
        )
        return self._style.part("notice", self._blurb("notice", 60) + button)

    def advert(self) -> str:
        return self._style.part("advert", self._blurb("advert", 25))

    def form(self) -> str:
        style = self._style
        fields = style.several(
            1, 3, lambda: style.tagged("label button option", style.words(1, 3, "form"))
        )
        form = style.tagged(
            "form",
            self._heading("form")
            + style.maybe(0.6, lambda: self._blurb("form"))
            + fields,
        )
        return style.rng.choice([form, style.part("form", form)])

    def related(self) -> str:
        entries = self._style.maybe(0.6, lambda: self._links(9)) or self._style.several(
            2, 4, self._teaser
        )
        return self._style.part("related", self._heading("related") + entries)

    def share(self) -> str:
        return self._style.part("share", self._links())

    def insert(self) -> str:
        """Render boilerplate that can appear anywhere in the article, including directly below the headline."""
        kind = self._style.rng.choice(
            ["advert", "advert", "advert", "notice", "sidebar", "share", "menu"]
        )
        return self._style.named_part(
            kind, self._links() if kind in ("share", "menu") else self._blurb(kind)
        )

    def sidebar(self, plain_tag: str) -> str:
        style = self._style
        widgets = (
            self.related,
            self.advert,
            self.form,
            self._links,
            *[self._about] * 3,
        )
        content = style.one_of(
            lambda: style.words(2, 80),
            lambda: style.several(1, 3, lambda: style.tagged("p", style.words(2, 80))),
            *[lambda: style.several(1, 3, lambda: style.one_of(*widgets))] * 3,
        )
        return style.part("sidebar", content, plain_tag)

    def comments(self) -> str:
        style = self._style
        choice = self._style.rng.choice
        comment_template = choice(
            [style.part("comment", "{}")] * 4 + ["<li>{}</li>", "{}"]
        )
        author_template = choice(["", style.tagged("div p b h4 span", "{} ")])
        paragraph_template = style.tagged("p p div", "{}")
        reply_link = style.maybe(0.4, self._link)
        max_paragraphs = choice([1, 1, 2])

        def render_comment() -> str:
            paragraphs = style.several(
                1, max_paragraphs, lambda: paragraph_template.format(style.words(3, 90))
            )
            return comment_template.format(
                author_template.format(style.words(1, 4, "comment"))
                + paragraphs
                + reply_link
            )

        thread = style.tagged(
            "ol ul" if comment_template.startswith("<li") else "span span div",
            style.several(1, 7, render_comment),
        )
        return style.part(
            "comments", self._heading("comments") + thread + style.maybe(0.2, self.form)
        )

    def footer(self, plain_tag: str = "div") -> str:
        lines = self._style.several(1, 2, lambda: self._blurb("footer"))
        return self._style.part(
            "footer", self._style.maybe(0.4, self._links) + lines, plain_tag
        )


class _ArticleWriter:
    """Renders an article. `lines` accumulates the text of each block, so blocks must be rendered in page order."""

    def __init__(self, style: _PageStyle, boilerplate: _BoilerplateWriter) -> None:
        self._style = style
        self._surroundings = boilerplate
        self.lines = []
        self._paragraph_frame = style.rng.choice(
            ["<p>{}</p>"] * 9 + PARAGRAPH_TEMPLATES
        )

    def _text(self, most_words: int) -> str:
        rng = self._style.rng
        words = self._style.words(1, most_words).split()
        self.lines.append(html.unescape(" ".join(words)))
        for index in rng.sample(
            range(len(words)), min(rng.choice([0, 0, 0, 1, 3, 9]), len(words) // 3)
        ):
            words[index] = f"<a href=/>{words[index]}</a>"
        return " ".join(words)

    def line(self, tags: str, most_words: int) -> str:
        return self._style.tagged(tags, self._text(most_words))

    def paragraph(self) -> str:
        return self._paragraph_frame.format(
            self._text(self._style.rng.choice([8, 40, 80, 150]))
        )

    def _group(self, tags: str, max_count: int, writer: MarkupWriter) -> str:
        return self._style.tagged(tags, self._style.several(2, max_count, writer))

    def _table(self) -> str:
        style = self._style
        caption = style.maybe(0.3, lambda: self.line("caption", 10))
        rows = style.several(
            2, 3, lambda: self._group("tr", 3, lambda: self.line("td td th", 4))
        )
        return style.tagged("table", caption + style.tagged("tbody span", rows))

    def _nested_item(self) -> str:
        text = self._text(10)
        return f"<li>{text}{self._style.maybe(0.5, lambda: self._group('ul ol', 3, lambda: self.line('li', 8)))}</li>"

    def _special(self) -> str:
        style = self._style
        boilerplate = self._surroundings
        return style.one_of(
            *[lambda: self.line("h2 h2 h2 h3 h3 h4 h5", 8) + self.paragraph()] * 2,
            lambda: self._group("ul ol", 5, lambda: self.line("li", 20)),
            lambda: self._group("ul ol", 5, lambda: self.line("li", 6)),
            lambda: self._group("ul ol", 3, self._nested_item),
            lambda: self._group(
                "dl", 3, lambda: self.line("dt", 6) + self.line("dd", 25)
            ),
            lambda: style.tagged(
                "details", self.line("summary", 8) + style.several(1, 3, self.paragraph)
            ),
            self._table,
            lambda: style.tagged("blockquote", self.line("p span", 50)),
            lambda: style.tagged("figure", self.line("figcaption", 14)),
            lambda: self.line("pre", 30),
            lambda: style.tagged(
                "section section div",
                self.line("h2", 8) + style.several(1, 4, self.paragraph),
            ),
            lambda: style.one_of(
                boilerplate.advert,
                boilerplate.advert,
                boilerplate.related,
                boilerplate.form,
            )
            + self.paragraph(),
            lambda: boilerplate.insert() + self.paragraph(),
        )

    def _run(self, max_count: int, special_rate: float) -> str:
        first_paragraph = self.paragraph()
        style = self._style
        return first_paragraph + style.several(
            0,
            max_count,
            lambda: style.maybe(special_rate, self._special) or self.paragraph(),
        )

    def _body(self) -> str:
        """Render one sequence of paragraphs, or several in identical containers with optional adverts between them."""
        style = self._style
        special_rate = self._style.rng.choice([0, 0.2, 0.5])
        body_template = style.part("body", "{}")
        if style.rng.random() < 0.88:
            return style.rng.choice(["{}", "{}", body_template]).format(
                self._run(style.rng.choice([1, 4, 8, 14, 40]), special_rate)
            )

        def render_section() -> str:
            return body_template.format(self.paragraph() + self._run(4, special_rate))

        return render_section() + style.several(
            1, 2, lambda: style.maybe(0.6, self._surroundings.advert) + render_section()
        )

    def whole(self, trailing_html: str, in_cell: bool) -> str:
        """Render the full article with `trailing_html` inside its wrapper, which is usually omitted in a table cell."""
        style = self._style
        title = style.maybe(0.9, lambda: self.line("h1 h1 h1 h1 h1 h1 h2 h2 div", 12))
        title += style.maybe(0.12, lambda: style.named_part("lead", self._text(30)))
        title = style.rng.choice([title] * 3 + [style.part("title", title)])
        title = style.maybe(0.06, self._surroundings.insert) + title
        body = (
            style.maybe(0.15, self._surroundings.insert) + self._body() + trailing_html
        )
        variants = (
            style.part("article", title + body),
            title + style.part("article", body),
            f"<hr>{title}{body}<hr>",
        )
        return style.rng.choices(variants, [4, 1, 15] if in_cell else [15, 2, 3])[0]


def _render_layout(
    style: _PageStyle, boilerplate: _BoilerplateWriter, article: _ArticleWriter
) -> str:
    rng = style.rng
    column_tag = style.rng.choice(["div"] * 5 + ["td"])
    extras = style.some_of(
        {boilerplate.advert: 0.15, boilerplate.related: 0.3, boilerplate.comments: 0.5}
    )
    trailing_parts = [style.maybe(0.25, boilerplate.share), extras]
    n_inside = rng.choice([0, 0, 0, 1, 1, 2])
    article_html = article.whole(
        "".join(trailing_parts[:n_inside]), in_cell=column_tag == "td"
    )
    main = (
        style.maybe(0.15, boilerplate.menu)
        + article_html
        + "".join(trailing_parts[n_inside:])
    )
    if column_tag == "td" or rng.random() < 0.5:
        main = style.part("main", main, column_tag)
    left, right = (
        style.maybe(probability, lambda: boilerplate.sidebar(column_tag))
        for probability in (0.3, 0.5)
    )
    columns = left + main + right
    top_probabilities = {
        boilerplate.notice: 0.35,
        boilerplate.header: 0.6,
        boilerplate.menu: 0.6,
        boilerplate.advert: 0.4,
        boilerplate.form: 0.1,
    }
    top = style.some_of(top_probabilities)
    if column_tag == "td":
        return rng.choice(TABLE_TEMPLATES).format(
            top=top,
            columns=columns,
            cell=boilerplate.footer("td"),
            part=boilerplate.footer(),
        )
    bottom = style.some_of(
        {
            boilerplate.advert: 0.15,
            boilerplate.form: 0.2,
            boilerplate.footer: 0.85,
            boilerplate.notice: 0.2,
        }
    )
    content = top + rng.choice([columns, style.part("wrapper", columns)]) + bottom
    for _ in range(rng.choice([0, 0, 1, 2])):
        misleading_wrapper = style.tagged(
            "div div form", content, rng.choice(STATE_CLASSES)
        )
        content = (
            misleading_wrapper if rng.random() < 0.2 else style.part("wrapper", content)
        )
    return content


def generate_page(prose: ProseSampler, rng: random.Random) -> tuple[str, str]:
    """Return the HTML and main text of a page with a random layout. About 5% of pages contain only the article."""
    style = _PageStyle(prose, rng)
    boilerplate = _BoilerplateWriter(style)
    article = _ArticleWriter(style, boilerplate)
    if rng.random() < 0.95:
        content = _render_layout(style, boilerplate, article)
    else:
        title = style.maybe(0.5, lambda: article.line("h1", 12))
        content = style.tagged(
            "span article main div", title + style.several(1, 4, article.paragraph)
        )
    return rng.choice(["<html><body>{}</body></html>"] * 9 + ["{}"]).format(
        content
    ), "\n".join(article.lines)


def generate_synthetic_pages(
    pages: DataFrame,
    n_pages: int = 6_000,
    column: str = "html",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate `n_pages` rows of `page_id`, `html` and main `text` for `fit_block_labeller`, sampling words from `pages`."""

    def extract_visible_text(page_html: str) -> str:
        return " ".join(block.text for block in Page(page_html).blocks)

    def generate_batch(page_ids: Sequence[str]) -> list[tuple[str, ...]]:
        return list(
            zip(
                *(
                    generate_page(prose, random.Random(f"{seed}:{page_id}"))
                    for page_id in page_ids
                )
            )
        )

    prose = sample_prose(pages, "page_id", column, extract_visible_text, seed=seed)
    ids_df = pages.sparkSession.range(n_pages).toDF("page_id")
    return materialize(
        apply_kernel(
            ids_df,
            generate_batch,
            "html string, text string",
            F.col("page_id").cast("string"),
        )
    )
