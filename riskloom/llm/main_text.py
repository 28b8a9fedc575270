"""Extract a page's main text using the per-node statistics of its host's wrapper.

The wrapper records what each node typically contains across the host: text length, link density, and whether the text
is constant. This locates the article even without semantic markup, or when it is short on the current page.
"""

import re
from collections.abc import Iterator

from riskloom.llm.html_tokens import ADVERT_WORDS, HEADINGS, TEXT, Element, parse_page
from riskloom.llm.wrappers import Node, match

# Minimum number and fraction of a host's pages that must have content in the same position for it to be template.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.25
# Score multipliers used to locate the article: for template text, for records such as teasers and replies, and
# for a container that has the headline or is an <article>.
TEMPLATE_WEIGHT = 0.05
RECORD_WEIGHT = 0.1
HEADLINE_WEIGHT = 5
MENU_LINK_SHARE = 0.8
# Text length limits for the author name above a reply, and for a container with only a headline and a byline.
LABEL_CHARS = 60
MASTHEAD_CHARS = 200

_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Words in classes, ids and roles that indicate boilerplate.
_BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination paywall
    popup promo related replies reply search share sharing side sidebar signup skip social subscribe toolbar
    topbar""".split()
)
# Names with these prefixes describe a neighbouring element or the topic of the text, not the element itself.
_MODIFIER_CLASS_PREFIX = re.compile(r"(?:category|has|no|tag|with|without)[-_]")
_CONTENT_WORDS = frozenset(
    "article body caption code content entry intro lead para post quote story text".split()
)
_CONTAINER_TAGS = frozenset("article center div form main section td tr".split())
_LIST_TAGS = frozenset("div ol section ul".split())


class _Part:
    """A page element with aggregate statistics for its subtree and its matching wrapper node, ``usual``."""

    def __init__(self, element: Element, matches: dict[Element, Node], pages: int):
        self.tag = element.tag
        self.label = element.label
        self.text = element.text
        self.usual = matches[element]
        self.parts = [_Part(child, matches, pages) for child in element.children]
        self.tags = {self.tag}.union(*(part.tags for part in self.parts))
        self.chars = len(self.text) + sum(part.chars for part in self.parts)
        self.link_chars = element.link_chars + sum(
            part.link_chars for part in self.parts
        )
        min_pages = max(TEMPLATE_PAGES, TEMPLATE_SHARE * pages)
        self.is_regular = (
            not self.usual.repeated and min_pages <= self.usual.seen <= pages
        )
        self.is_template = self.is_regular and self.usual.constant is not None
        self.weight, self.has_headline = 0.0, False

    def within(self) -> Iterator["_Part"]:
        yield self
        for part in self.parts:
            yield from part.within()

    def outermost(self, tags: frozenset[str] | set[str]) -> Iterator["_Part"]:
        for part in self.parts:
            if not tags.isdisjoint(part.tags):
                yield from [part] if part.tag in tags else part.outermost(tags)

    @property
    def words(self) -> set[str]:
        names = [
            name
            for name in self.label.split()[1:]
            if not _MODIFIER_CLASS_PREFIX.match(name)
        ]
        return (
            {self.tag, *re.findall("[a-z]+", " ".join(names))} if names else {self.tag}
        )

    @property
    def shape(self) -> tuple[str, set[str]]:
        return self.label, {part.label for part in self.parts}

    @property
    def is_box(self) -> bool:
        return (
            self.tag in _CONTAINER_TAGS
            or self.tag == "table"
            and not self.tags.isdisjoint(("p", "h1", "div", "ul"))
        )

    @property
    def is_masthead(self) -> bool:
        """Whether this part contains the headline and little else, both on this page and on average."""
        mean_chars = self.usual.chars / self.usual.seen
        return (
            self.has_headline
            and "p" not in self.tags
            and max(self.chars, mean_chars) < MASTHEAD_CHARS
        )

    @property
    def promise(self) -> float:
        """Content score: the weight on this page plus that weight scaled to the mean non-link text length."""
        scale = (
            (self.usual.chars - self.usual.link_chars)
            / self.usual.seen
            / max(self.chars - self.link_chars, 1)
        )
        return (
            self.weight
            * (1 + scale)
            * (HEADLINE_WEIGHT if self.has_headline or self.tag == "article" else 1)
        )

    def records(self) -> list["_Part"]:
        """Return the repeated children that start with a short label or a link, such as replies and teasers."""
        candidates = [
            part
            for part in self.parts
            if part.tag in ("article", "div", "li") and len(part.parts) > 1
        ]
        candidates = [
            part
            for part in candidates
            if "h1" not in part.tags and part.parts[0].is_label
        ]
        return (
            candidates
            if len(candidates) > 1
            else [part for part in candidates if part.usual.repeated]
        )

    @property
    def is_label(self) -> bool:
        return (
            self.link_chars > self.chars / 2
            or self.chars < LABEL_CHARS
            and self.tags.isdisjoint(("h2", "h3"))
        )


def _strip_boilerplate(root: _Part, page_chars: int, in_article: bool = False) -> None:
    """Remove link lists and elements whose markup identifies them as boilerplate, in place."""

    def is_boilerplate(part: _Part) -> bool:
        words = part.words
        if part.tag in _LIST_TAGS and part.link_chars > MENU_LINK_SHARE * part.chars:
            return "h1" not in part.tags
        if part.tag not in _BOILERPLATE_TAGS and _BOILERPLATE_WORDS.isdisjoint(words):
            return (
                "header" in words
                and not in_article
                and _CONTENT_WORDS.isdisjoint(words)
            )
        # Some sites wrap the whole page in a form, or name the article's container after its sidebar.
        return not (
            {"h1", "p"} <= part.tags
            and (2 * part.chars > page_chars or "article" in part.tags)
        )

    in_article |= (
        root.tag in ("article", "main")
        or "p" in {part.tag for part in root.parts}
        and root.tag != "body"
    )
    root.parts = [
        part
        for part in root.parts
        if part.text or part.chars and ("main" in part.tags or not is_boilerplate(part))
    ]
    for part in root.parts:
        if part.tags != {part.tag, TEXT} or part.tag == "div":
            _strip_boilerplate(part, page_chars, in_article)


def _find_headline(page: _Part, title: str) -> _Part | None:
    """Return the longest non-template heading that matches the title, falling back to the first non-template h1."""

    def score_heading(heading: _Part) -> tuple[int, bool]:
        text = " ".join(part.text for part in heading.within() if part.text)
        return (
            len(text) * (text in title and 3 * len(text) > len(title)),
            heading.tag == "h1",
        )

    best = max(
        (part for part in page.outermost(HEADINGS) if not part.is_template),
        key=score_heading,
        default=None,
    )
    return best if best and any(score_heading(best)) else None


def _assign_weights(part: _Part, headline: _Part | None) -> None:
    for child in part.parts:
        _assign_weights(child, headline)
    part.has_headline = part is headline or any(
        child.has_headline for child in part.parts
    )
    if part.text:
        part.weight = (part.chars - part.link_chars) * (
            TEMPLATE_WEIGHT if part.is_template else 1
        )
        return
    for record in part.records():
        record.weight *= 1 if record.has_headline else RECORD_WEIGHT
    part.weight = sum(child.weight for child in part.parts)


def _is_article_continuation(part: _Part, best: _Part) -> bool:
    """Return whether a part belongs to the same article as its highest-scoring sibling."""
    if part.label == best.label == "section":
        return True
    if best.has_headline:
        return (
            part.is_box
            and part.weight > best.weight
            and not _CONTENT_WORDS.isdisjoint(part.words - {part.tag})
        )
    return not part.is_box or " " in part.label and part.shape == best.shape


def _descend_to_content(root: _Part) -> Iterator[_Part]:
    """Descend into the highest-scoring container until its sibling text scores at least as high.

    The headline and article text found along the path are also yielded.
    """
    containers = [part for part in root.parts if part.is_box and not part.is_masthead]
    best = max(containers, key=lambda part: part.promise, default=None)
    if (
        root.tag == "article"
        or not best
        or best.promise <= sum(part.promise for part in root.parts if not part.is_box)
    ):
        yield root
        return
    for part in root.parts:
        if part is best:
            yield from _descend_to_content(part)
        elif _is_article_continuation(part, best):
            yield part
        elif part.has_headline:
            yield from (
                heading for heading in part.outermost(HEADINGS) if heading.has_headline
            )


def _find_article_regions(page: _Part) -> list[_Part]:
    """Return the parts that make up the article.

    An ``<article>`` element is used directly only if it contains the headline, as it may otherwise be a teaser.
    """
    articles = list(page.outermost({"article"}))
    best_article = max(
        articles, key=lambda part: (part.has_headline, part.promise), default=None
    )
    if best_article and best_article.has_headline:
        return [best_article]
    return list(_descend_to_content(next(page.outermost({"main"}), page)))


def _is_embedded_boilerplate(part: _Part) -> bool:
    """Return whether a part is boilerplate (replies, a widget, an advert) in an article with its own paragraphs."""
    if part.has_headline or part.tag not in ("article", *_LIST_TAGS) or not part.parts:
        return False
    if (
        part.tag == "article"
        or 2 * sum(record.chars for record in part.records()) > part.chars
    ):
        return True
    if part.parts[0].tag in HEADINGS:
        return part.parts[0].is_template or len(part.parts) == 1 and part.is_regular
    is_text_only = all(child.text for child in part.parts)
    return (
        is_text_only
        and part.is_regular
        and " " in part.label
        and _CONTENT_WORDS.isdisjoint(part.words)
    )


def _iter_text_parts(parts: list[_Part], without_insets: bool) -> Iterator[_Part]:
    for part in parts:
        if part.text:
            yield part
        elif not (without_insets and _is_embedded_boilerplate(part)):
            yield from _iter_text_parts(part.parts, without_insets)


def _has_paragraph(part: _Part) -> bool:
    return (
        "p" in part.tags
        and not _is_embedded_boilerplate(part)
        and (part.tag == "p" or any(map(_has_paragraph, part.parts)))
    )


def extract_main_text(html: str, wrapper: Node | None = None) -> str:
    """Return the article's text blocks joined by newlines. Without a wrapper, one is derived from the page itself."""
    body, title = parse_page(html)
    matches = match(wrapper, body)
    page = _Part(body, matches, pages=matches[body].seen)
    _strip_boilerplate(page, page.chars)
    _assign_weights(page, _find_headline(page, title))
    regions = _find_article_regions(page)
    article_parts = [
        part
        for region in regions
        for part in (region.parts if region.tag == "article" else [region])
    ]
    texts = list(
        _iter_text_parts(
            article_parts, without_insets=any(map(_has_paragraph, article_parts))
        )
    )
    non_template_texts = [text for text in texts if not text.is_template]
    # Keep template text if it makes up most of the article: it is then a duplicated article, not a site-wide notice.
    if 2 * sum(text.usual.chars for text in non_template_texts) > sum(
        text.usual.chars for text in texts
    ):
        texts = non_template_texts
    return "\n".join(text.text for text in texts)
