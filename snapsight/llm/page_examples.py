"""Synthetic labelled pages for users who don't have their own training data yet.

Pages are generated from common web layouts and class names. The text is random filler, since the
content model uses text length rather than meaning.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from snapsight.sources.literals import create_small_dataframe

# Common class names and ids for articles, their wrapper elements and boilerplate.
ARTICLE_NAMES = (
    "article article-body content entry entry-content post post-body story text".split()
)
CONTAINER_NAMES = (
    "col container content inner layout main page row site wrap wrapper".split()
)
MENU_NAMES = """breadcrumb breadcrumbs links menu nav navbar navigation pager pagination
    recommended related related-posts share social tags toc""".split()
NOTICE_NAMES = (
    """ad ads advert advertisement alert banner byline complementary consent contentinfo
    cookie cookie-banner cookies copyright dialog disclaimer foot footer header legal login masthead
    modal newsletter notice popup promo side sidebar site-footer site-header sponsor sponsored
    subscribe teaser topbar widget""".split()
)
COMMENT_NAMES = "comment comment-list comments discussion replies responses".split()


def generate_synthetic_pages(
    spark: SparkSession, count: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate pages with varied layouts, as a DataFrame of ``html`` and its main ``text``."""
    generator = _PageGenerator(random.Random(seed))
    return create_small_dataframe(
        spark, (generator.page() for _ in range(count)), "html string, text string"
    )


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._main_text: list[str] = []
        self._uses_names = True

    def page(self) -> dict[str, str]:
        self._main_text = []
        choice = self._chance.choice
        self._uses_names = self._chance.random() < 0.75
        body = (
            self._article()
            if self._chance.random() < 0.97 or not self._uses_names
            else ""
        )
        for _ in range(choice((0, 0, 0, 1, 4))):
            body = self._element("div", body) if body else ""
        for _ in range(choice((0, 0, 1, 2))):
            wrapper = choice(("main", "div", "section", *CONTAINER_NAMES))
            body = self._element(wrapper, self._clutter(1) + body + self._clutter(1))
        if self._chance.random() < 0.08:
            cells = self._words(4), self._links(), body, self._words(12)
            body = "<table><tr><td>{}<tr><td>{}<td>{}</td><tr><td>{}</table>".format(
                *cells
            )
        body = self._clutter(3) + body + self._clutter(3)
        page = f"<html><head><title>{self._words(6)}</title></head><body>{body}</body></html>"
        is_fragment = self._chance.random() < 0.25
        return {
            "html": body if is_fragment else page,
            "text": " ".join(self._main_text),
        }

    def _article(self) -> str:
        choice = self._chance.choice
        name = choice((*["article"] * 6, "div", "div", "", "", "main", *ARTICLE_NAMES))
        # Without a semantic tag or class name, an article can only be identified by its length.
        is_named = self._uses_names and name not in ("div", "")
        max_words = choice((1, 3, 15, 60, 150) if is_named else (30, 60, 150))
        title = (
            f"<h1>{self._content(min(max_words, 10))}</h1>"
            if choice((1, 1, 1, 0))
            else ""
        )
        paragraph_template = choice((*["<p>{}</p>"] * 6, "<div>{}</div>", "{}<br><br>"))
        blocks = ""
        for _ in range(self._chance.randint(1 if is_named else 2, 6)):
            blocks += self._article_block(paragraph_template, max_words)
            if self._uses_names and self._chance.random() < 0.15:
                blocks += self._boilerplate(named=True)
        if self._chance.random() < 0.3:
            blocks = self._element(choice(("div", "section", *ARTICLE_NAMES)), blocks)
            blocks += (
                self._boilerplate(named=True)
                if self._uses_names and choice((0, 1))
                else ""
            )
        return self._element(name, title + blocks) if name else title + blocks

    def _article_block(self, paragraph_template: str, max_words: int) -> str:
        templates = (
            *[paragraph_template] * 14,
            '<p>{} <a href="/">{}</a> {}</p>',
            '<p>{} <span class="term">{}</span></p>',
            "<h2>{}</h2>",
            "<h3>{}</h3>",
            "<pre>{}</pre>",
            "<blockquote><p>{}</p></blockquote>",
            "<ul><li>{}</li><li>{}</li></ul>",
            "<ol><li>{}</li><li>{}</li></ol>",
            "<dl><dt>{}</dt><dd>{}</dd></dl>",
            "<section><h2>{}</h2><p>{}</p></section>",
            "<figure><figcaption>{}</figcaption></figure>",
            "<table><thead><tr><th>{}</th></tr></thead><tbody><tr><td>{}</td></tr></tbody></table>",
        )
        template = self._chance.choice(templates)
        return template.format(
            *(self._content(max_words) for _ in range(template.count("{}")))
        )

    def _clutter(self, max_blocks: int) -> str:
        return "".join(
            self._boilerplate(named=False)
            for _ in range(self._chance.randint(0, max_blocks))
        )

    def _boilerplate(self, named: bool) -> str:
        choice = self._chance.choice
        generic_tags = () if named else ("div", "div")
        kind = self._chance.random()
        if kind < 0.3:
            name = choice(
                (
                    "nav",
                    "nav",
                    "nav",
                    "header",
                    "footer",
                    "aside",
                    *generic_tags,
                    *MENU_NAMES,
                )
            )
            template = choice(
                ("{0}", "{0}", "<h3>{1}</h3>{0}", "<h3>{1}</h3>{0}<p>{2}</p>")
            )
            return self._element(
                name, template.format(self._links(), self._words(3), self._words(20))
            )
        if kind < 0.8:
            name = choice(
                (
                    *["header", "footer", "aside"] * 4,
                    "hidden",
                    *generic_tags,
                    *NOTICE_NAMES,
                )
            )
            template = choice(
                ("{0}", "{0}", "<p>{0}</p>", "<h1>{1}</h1>", "<h3>{1}</h3><p>{0}</p>")
            )
            max_words = choice(
                (8, 25, 80) if self._uses_names and name != "div" else (6, 25)
            )
            return self._element(
                name, template.format(self._words(max_words), self._words(4))
            )
        if kind < 0.86:
            template = "<p>{}</p><label>{}</label><select><option>{}</select><button>{}</button>"
            fields = template.format(*(self._words(limit) for limit in (20, 4, 2, 2)))
            return choice(
                (f"<form>{fields}</form>", f"<button>{self._words(2)}</button>")
            )
        reply_name = choice(("comment", "article", "div", "p"))
        replies = f"<h3>{self._words(2)}</h3>"
        for _ in range(self._chance.randint(1, 4)):
            text = self._words(100 if self._uses_names else 40)
            author = (
                f'<a href="/">{self._words(1)}</a> {self._words(3)}'
                if choice((1, 1, 0))
                else ""
            )
            replies += self._element(
                reply_name, text if reply_name == "p" else f"{author}<p>{text}</p>"
            )
        return self._element(choice(COMMENT_NAMES), replies)

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(4)}</a>'
            for _ in range(self._chance.randint(1, 5))
        ]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self._chance.choice((list_html, " | ".join(links)))

    def _element(self, name: str, inner_html: str) -> str:
        """Wrap HTML in an element, usually using ``name`` as the tag if supported, else the class.

        Pages without semantic names simulate sites with auto-generated class names.
        """
        name = name if self._uses_names else "div"
        is_semantic_tag = name in ("article", "footer", "header", "main", "nav")
        if (
            name in ("aside", "div", "p", "section")
            or is_semantic_tag
            and self._chance.random() < 0.8
        ):
            return f"<{name}>{inner_html}</{name}>"
        tag = self._chance.choice(("div", "div", "div", "section"))
        if name in NOTICE_NAMES and "<" not in inner_html:
            tag = self._chance.choice((tag, tag, tag, "p", "span"))
        return f'<{tag} class="{name}">{inner_html}</{tag}>'

    def _content(self, max_words: int) -> str:
        self._main_text.append(self._words(max_words))
        return self._main_text[-1]

    def _words(self, max_words: int) -> str:
        count = self._chance.randint(1 + max_words // 5, max_words)
        return self._chance.randbytes(3 * count).hex(" ", 3)
