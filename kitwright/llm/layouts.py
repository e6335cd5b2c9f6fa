"""Synthetic labelled pages, as starter training data for users who have none of their own.

Pages are generated at random from common news site and blog components and filled with random words, so a model
can learn only from the page structure and shallow text features. A third of the pages mark their parts with semantic
HTML5 tags, a third use descriptive class names, and a third leave them unmarked. Any page may include article sections
and wrappers with misleading names that resemble those of other parts.
"""

import random
from collections.abc import Callable
from string import ascii_lowercase

from kitwright.llm.blocks import PART_NAMES

_TAG_BY_PART = {
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "header": "header",
    "form": "form",
}
_BOILERPLATE_PHRASES = {
    "advert": ["Advertisement", "Sponsored"],
    "notice": ["We use cookies.", "Read our privacy policy."],
    "form": ["Subscribe to our newsletter", "Sign up", "Log in"],
    "extra": ["Related", "Share", "Read more"],
    "byline": ["Posted by", "By"],
    "comment": ["Comments", "Reply", "says:", "wrote:"],
    "footer": ["©", "Copyright", "All rights reserved."],
}


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and its main text, with one block per line."""
    builder = _PageBuilder(random.Random(seed))
    return builder.html(), "\n".join(builder.main_blocks)


class _PageBuilder:
    def __init__(self, rng: random.Random) -> None:
        self.main_blocks: list[str] = []
        self._chance = rng
        self._marking = rng.choice(["tags", "names", "none"])
        self._is_grid = self._marking == "none" and rng.random() < 0.3
        self._paragraph_tag = (
            "div" if self._marking != "tags" and rng.random() < 0.25 else "p"
        )
        # Many articles contain only a title and paragraphs.
        self._is_plain = rng.random() < (0.5 if self._paragraph_tag == "div" else 0.1)
        self._longest_paragraph = rng.choice([8, 30, 60, 120])
        self._vocabulary = [
            "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(60)
        ]
        self._namings: dict[str, str] = {}

    def html(self) -> str:
        if self._chance.random() < 0.06:
            return self._chance.choice([self._article, lambda: self._passage(1)])()
        top = self._some(0.7, self._header, self._menu) + self._some(
            0.3, self._notice, self._advert, self._form
        )
        column = self._some(0.2, self._menu, self._advert) + self._some(
            0.97, self._article
        )
        column += self._some(
            0.3, self._advert, self._extra, self._form, self._notice
        ) + self._some(0.5, self._comments)
        column += self._some(
            0.12,
            lambda: self._part("extra", self._teaser() + self._teaser(), "teasers"),
        )
        if self._chance.random() < 0.6:
            column = (
                f"<main>{column}</main>"
                if self._marking == "tags"
                else self._part("content", column, "column")
            )
        columns = [
            self._some(0.2, self._sidebar, self._menu),
            column,
            self._some(0.4, self._sidebar),
        ]
        bottom = self._some(0.85, self._footer) + self._some(0.2, self._notice)
        if self._is_grid:
            rows = [
                "".join(f"<td>{cell}" for cell in cells)
                for cells in ([top], columns, [bottom])
            ]
            return f"<html><body><table><tr>{'<tr>'.join(rows)}</table></body></html>"
        middle = "".join(columns)
        if self._chance.random() < 0.4:
            middle = self._part(
                (
                    "sidebar"
                    if self._marking == "names" and self._chance.random() < 0.2
                    else ""
                ),
                middle,
            )
        wrapper = self._chance.choices(
            ["{}", "<div>{}</div>", "<form>{}</form>"], [30, 9, 1]
        )[0]
        return f"<html><body>{wrapper.format(top + middle + bottom)}</body></html>"

    def _article(self) -> str:
        rng = self._chance
        title_tag = rng.choice(
            ["h1"] * 5 + ["h2"] + ["div"] * 4 * (self._paragraph_tag == "div")
        )
        header = self._some(0.88, lambda: self._main(title_tag, self._text(1, 12, 0.3)))
        header += self._some(0.25, self._byline)
        if header and self._marking != "none" and rng.random() < 0.25:
            header = self._part("header", header)
        if self._is_plain:
            return self._part(
                "content",
                header + "".join(self._paragraph() for _ in range(rng.randint(1, 6))),
            )
        if rng.random() < 0.1:
            wrapper = self._misnamed_wrapper()
            header = wrapper.format(header) if rng.random() < 0.3 else header
            body = "".join(
                wrapper.format(self._passage(4))
                for _ in range(rng.choice([1, 1, 2, 4]))
            )
        elif rng.random() < 0.2:
            chunks = [
                self._part("", self._passage(3), "chunk")
                for _ in range(rng.randint(2, 4))
            ]
            body = "".join(chunk + self._some(0.25, self._insert) for chunk in chunks)
        else:
            body = self._passage(rng.choice([0, 3, 8, 14]))
        body += self._some(0.25, self._sections) + self._some(0.12, self._misnamed_rest)
        if rng.random() < 0.35:
            body = self._part(rng.choice(["content", ""]), body, "body")
        body += self._some(
            0.12, self._extra, self._footer, self._comments, self._titled_box
        )
        prefix, content = (header, body) if rng.random() < 0.1 else ("", header + body)
        return prefix + (
            f"<article>{content}</article>"
            if self._marking == "tags"
            else self._part("content", content)
        )

    def _sections(self) -> str:
        """Generate sections or headings with topic-based ids or classes, some containing a ``PART_NAMES`` keyword."""
        rng = self._chance
        tag = rng.choice(["section", "section", "div", "h2"])
        attribute = rng.choice(["id"] * 6 + ["class"])
        sections = []
        for _ in range(rng.randint(1, 3)):
            name = self._loose(self._part_word() if rng.random() < 0.7 else "notes")
            title = (
                name.replace("-", " ").capitalize()
                if rng.random() < 0.6
                else self._text(1, 5, 0)
            )
            content = (
                self._linked_heading("h2", title)
                + self._paragraph()
                + self._some(0.5, lambda: self._passage(2))
            )
            start_tag = f'<{tag} {attribute}="{name}">'
            sections.append(
                content.replace("<h2>", start_tag, 1)
                if tag == "h2"
                else f"{start_tag}{content}</{tag}>"
            )
        return "".join(sections) + self._some(0.3, self._paragraph)

    def _misnamed_rest(self) -> str:
        """Generate paywalled or "read more" paragraphs, with the class or id on a wrapper or on each paragraph."""
        rng = self._chance
        class_name = rng.choice(
            [
                "paywall",
                "paywall",
                self._loose(self._part_word("notice", "form", "extra")),
            ]
        )
        attribute = rng.choice(
            [
                f'class="{class_name}"',
                f'class="{class_name}"',
                f'id="more-{rng.randrange(999)}"',
            ]
        )
        paragraphs = "".join(
            self._main("p", self._text(8, 60, 0.95)) for _ in range(rng.randint(1, 4))
        )
        if rng.random() < 0.4:
            return paragraphs.replace("<p>", f"<p {attribute}>")
        return f"<div {attribute}>{paragraphs}{self._some(0.4, lambda: self._passage(4))}</div>"

    def _misnamed_wrapper(self) -> str:
        """Return a template for the wrapper divs that a page builder adds around each piece of the article."""
        word = self._chance.choice(
            [
                "widget",
                self._part_word("sidebar", "extra", "footer", "byline", "notice"),
            ]
        )
        depth = self._chance.randint(1, 2)
        return (
            "".join(f'<div class="{self._loose(word)}">' for _ in range(depth))
            + "{}"
            + "</div>" * depth
        )

    def _titled_box(self) -> str:
        """Generate boilerplate that looks like an article section and is identifiable only by its name."""
        part = self._chance.choice(
            ["advert", "byline", "comment", "extra", "form", "notice", "sidebar"]
        )
        prose = "".join(
            f"<p>{self._phrased(part, 40)}</p>"
            for _ in range(self._chance.randint(1, 2))
        )
        return (
            ""
            if self._marking == "none"
            else self._part(part, self._heading(part) + prose, "box", 1)
        )

    def _part_word(self, *parts: str) -> str:
        return self._chance.choice(
            PART_NAMES[self._chance.choice(parts or list(PART_NAMES))].split()
        )

    def _loose(self, word: str) -> str:
        words = [
            word,
            *self._chance.choices(self._vocabulary, k=self._chance.choice([1, 1, 2])),
        ]
        return "-".join(self._chance.sample(words, len(words)))

    def _linked_heading(self, tag: str, text: str) -> str:
        heading = self._main(tag, text)
        return (
            f'<{tag}><a href="#here">{text}</a></{tag}>'
            if self._chance.random() < 0.15
            else heading
        )

    def _passage(self, max_extra_elements: int) -> str:
        builders = [
            self._paragraph,
            self._subheading,
            self._list,
            self._quote,
            self._table,
            self._insert,
        ]
        sampled = self._chance.choices(
            builders, [20, 3, 2, 2, 1, 2], k=self._chance.randint(0, max_extra_elements)
        )
        return "".join(
            [
                build()
                for build in [*self._chance.choices(builders[:2], [4, 1]), *sampled]
            ]
        )

    def _paragraph(self) -> str:
        rng = self._chance
        text = self._text(1, self._longest_paragraph, 0.85)
        if rng.random() < 0.08:
            text = f"{rng.choice(rng.choice(list(_BOILERPLATE_PHRASES.values())))} {self._text(1, 8, 0.85)}"
        element = self._main(self._paragraph_tag, text)
        link_text = " ".join(
            text.split()[2 : 2 + min(rng.randint(1, 5), text.count(" ") // 2)]
        )
        return (
            element.replace(f" {link_text}", f" {self._link(link_text)}", 1)
            if rng.random() < 0.25
            else element
        )

    def _subheading(self) -> str:
        return (
            self._main(
                self._chance.choice(["h2", "h2", "h3", "h4"]), self._text(1, 8, 0.3)
            )
            + self._paragraph()
        )

    def _list(self) -> str:
        outer, inner = self._chance.choice(
            [("ul", ["li"])] * 3 + [("ol", ["li"])] * 2 + [("dl", ["dt", "dd"])]
        )
        items = [
            self._main(tag, self._text(1, 20, 0.5))
            for tag in inner * self._chance.randint(2, 5)
        ]
        return f"<{outer}>{''.join(items)}</{outer}>"

    def _quote(self) -> str:
        tag_pairs = [
            ("blockquote", "p"),
            ("", "blockquote"),
            ("", "pre"),
            ("figure", "figcaption"),
            ("div", "p"),
        ]
        outer, inner = self._chance.choice(tag_pairs)
        element = self._main(inner, self._text(3, 40, 0.6))
        return f"<{outer}>{element}</{outer}>" if outer else element

    def _table(self) -> str:
        tags = [self._chance.choice(["th", "td"]), *["td"] * self._chance.randint(0, 2)]
        rows = [
            "".join(self._main(tag, self._text(1, 6, 0.2)) for _ in range(2))
            for tag in tags
        ]
        return f"<table><tr>{'<tr>'.join(rows)}</table>"

    def _insert(self) -> str:
        unmarked = [
            self._extra,
            self._form,
            lambda: self._part("advert", self._link(self._text(2, 12, 0.5))),
        ]
        marked = [
            self._advert,
            self._advert,
            self._sidebar,
            self._notice,
            self._titled_box,
        ]
        return self._chance.choice(
            unmarked if self._marking == "none" else unmarked + marked
        )()

    def _header(self) -> str:
        name = self._text(1, 4, 0.1)
        tag = self._chance.choice(["h1", "div", "div", "p"])
        title = f"<{tag}>{self._link(name) if self._chance.random() < 0.6 else name}</{tag}>"
        return self._part(
            "header",
            title + self._some(0.35, lambda: self._prose("header", 14), self._menu),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _byline(self) -> str:
        return self._part(
            "byline",
            f"{self._chance.choice(_BOILERPLATE_PHRASES['byline'])} {self._link(self._text(1, 2, 0))}",
        )

    def _advert(self) -> str:
        text = self._phrased("advert", 25)
        return self._part(
            "advert",
            self._chance.choice([text, text, self._link(text), f"<p>{text}</p>"]),
        )

    def _notice(self) -> str:
        action_link = self._some(0.4, lambda: self._link(self._text(1, 2, 0)))
        return self._part("notice", self._prose("notice", 45) + action_link)

    def _form(self) -> str:
        fields = f"<label>{self._text(1, 4, 0)}</label><input>"
        form = (
            f"<form>{self._some(0.6, lambda: self._prose('form', 25))}{fields}</form>"
        )
        return form if self._marking == "tags" else self._part("form", form)

    def _extra(self) -> str:
        link_list = self._some(0.6, lambda: self._heading("extra")) + self._links(9)
        return (
            self._part("extra", link_list) if self._chance.random() < 0.7 else link_list
        )

    def _sidebar(self) -> str:
        builders = [
            lambda: self._links(8),
            lambda: self._prose("sidebar", 50),
            self._teaser,
            self._advert,
        ]
        widgets = [
            build()
            for build in self._chance.choices(builders, k=self._chance.randint(1, 3))
        ]
        return self._part(
            "sidebar",
            "".join(
                self._some(0.6, lambda: self._heading("extra")) + w for w in widgets
            ),
        )

    def _teaser(self) -> str:
        tag = "article" if self._marking == "tags" else "div"
        return f"<{tag}><h3>{self._link(self._text(3, 9, 0.2))}</h3>{self._prose('extra', 35)}</{tag}>"

    def _comments(self) -> str:
        rng = self._chance
        tag = rng.choice(
            ["div", "div", "li", "article" if self._marking == "tags" else "div"]
        )
        author_tag = rng.choice(["div", "p", "h4", "b"])
        has_reply = rng.random() < 0.5

        def build_comment() -> str:
            text = "".join(
                f"<p>{self._text(2, 70, 0.8)}</p>" for _ in range(rng.choice([1, 1, 2]))
            )
            author = f"<{author_tag}>{self._phrased('comment', 3)}</{author_tag}>"
            return f"<{tag}>{author}{text}{self._link('Reply') if has_reply else ''}</{tag}>"

        thread = "".join(build_comment() for _ in range(rng.randint(1, 5)))
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        heading = self._some(0.7, lambda: self._heading("comment"))
        return self._part("comment", heading + thread + self._some(0.3, self._form))

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._some(0.4, lambda: self._links(3)) + self._prose("footer", 30),
        )

    def _part(
        self, part: str, content: str, role: str = "", name_probability: float = 0.93
    ) -> str:
        """Wrap content using the page's markup style. Parts with the same type and role reuse the same class or id."""
        rng = self._chance
        if self._marking == "tags" and part in _TAG_BY_PART:
            return f"<{_TAG_BY_PART[part]}>{content}</{_TAG_BY_PART[part]}>"
        if self._is_grid and part in ("content", "footer") and rng.random() < 0.7:
            return content
        if part and self._marking != "none" and rng.random() < name_probability:
            name = self._part_word(part)
            name = self._loose(name) if rng.random() < 0.25 else name
            attribute = f'{rng.choice(["class"] * 4 + ["id"])}="{name}"'
        else:
            attribute = rng.choice(["", *[f'class="c{len(self._namings)}"'] * 2])
        tag = "section" if self._marking == "tags" and rng.random() < 0.3 else "div"
        return f"<{tag} {self._namings.setdefault(part + role, attribute)}>{content}</{tag}>"

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _heading(self, part: str) -> str:
        tag = self._chance.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._phrased(part, 3)}</{tag}>"

    def _prose(self, part: str, max_words: int) -> str:
        template = self._chance.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{} "]
        )
        return template.format(self._phrased(part, max_words))

    def _links(self, max_words: int) -> str:
        links = [
            self._link(self._text(1, max_words, 0.15))
            for _ in range(self._chance.randint(1, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance.random() < 0.7
            else f"<p>{' | '.join(links)}</p>"
        )

    def _phrased(self, part: str, max_words: int) -> str:
        text = self._text(1, max_words, 0.7 if max_words > 5 else 0.1)
        has_phrase = part in _BOILERPLATE_PHRASES and self._chance.random() < 0.5
        return (
            f"{self._chance.choice(_BOILERPLATE_PHRASES[part])} {text}"
            if has_phrase
            else text
        )

    def _text(
        self, min_words: int, max_words: int, full_stop_probability: float
    ) -> str:
        words = self._chance.choices(
            self._vocabulary, k=self._chance.randint(min_words, max_words)
        )
        return " ".join(words).capitalize() + "." * (
            self._chance.random() < full_stop_probability
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            [build() for build in builders if self._chance.random() < probability]
        )

    @staticmethod
    def _link(text: str) -> str:
        return f'<a href="/">{text}</a>'
