"""Parse HTML into a well-nested tree of block elements and text nodes.

Inline markup is flattened into its text. Scripts, styles, controls and hidden elements are skipped. Missing end
tags are inferred and unmatched ones ignored, so any string can be parsed.
"""

import re
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"

# Deeper elements only act as text separators. This bounds recursion over a wrapper without losing text.
MAX_DEPTH = 48

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsor sponsored".split()
)

_BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_BREAKS = frozenset("br hr".split())
_VOID = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_CONTROLS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_ENDS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("p", *HEADINGS), HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>])(.*?)(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# A numeric character reference that is not a valid code point and may be too long for Python to parse.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role names with digits removed, and whether it is hidden."""
    if not attributes:
        return [], False
    normalized = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", attributes).lower()
    values = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(normalized)}
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
    return sorted(set(re.sub(r"\d+", "", names).split())), is_hidden


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element or text node.

    ``label`` is the tag followed by the class, id and role names. For a text node, ``text`` has its entities
    decoded and its whitespace collapsed.
    """

    tag: str
    label: str
    children: list["Element"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


class _PageParser:
    def __init__(self):
        self._open = [Element("body", "body")]
        self._text: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._too_deep = 0
        # Stack of open tags in the subtree being skipped, starting with its root.
        self._muted: list[str] = []

    def text(self, text: str) -> None:
        if text and not self._muted:
            self._text.append(text := _decode_entities(text))
            self._link_chars += len(text.strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID
            or tag in _DOCUMENT_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCKS | _BREAKS | {"a"}
        ):
            return
        if (
            self._muted == ["p"]
            and tag in _BLOCKS
            or self._muted == [tag]
            and tag in _IMPLIED_ENDS
        ):
            self._muted.clear()
        if self._muted:
            if len(self._muted) < MAX_DEPTH and (
                tag in _BLOCKS or tag == self._muted[0]
            ):
                self._muted.append(tag)
            return
        names, is_hidden = _parse_attributes(attributes)
        if tag in _BREAKS:
            self._end_text()
        elif (
            is_hidden
            or tag in _CONTROLS
            or tag not in _BLOCKS
            and not ADVERT_WORDS.isdisjoint(names)
        ):
            self._muted.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BLOCKS:
            self._end_text()
            while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_ENDS.get(
                tag, ()
            ):
                self._end_element()
            if len(self._open) < MAX_DEPTH:
                self._open.append(Element(tag, " ".join([tag, *names])))
                self._open[-2].children.append(self._open[-1])
            else:
                self._too_deep += tag == self._open[-1].tag

    def end(self, tag: str) -> None:
        if tag in self._muted:
            while self._muted.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCKS:
            self._end_text()
            if self._too_deep and tag == self._open[-1].tag:
                self._too_deep -= 1
            elif any(tag == element.tag for element in reversed(self._open)):
                self._muted.clear()
                while self._end_element() != tag:
                    pass

    def finish(self) -> Element:
        self._end_text()
        return self._open[0]

    def _end_text(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self._open[-1].children.append(
                Element(TEXT, TEXT, [], text, min(self._link_chars, len(text)))
            )
        self._text, self._link_chars = [], 0

    def _end_element(self) -> str:
        self._in_link, self._too_deep = False, 0
        return self._open.pop().tag


def parse_page(html: str) -> tuple[Element, str]:
    """Parse an HTML page and return its body element and title."""
    parser = _PageParser()
    tokens = iter(_MARKUP.split(html))
    title = ""
    parser.text(next(tokens))
    for raw_tag, raw_content, closing_slash, tag, attributes, text in zip(
        *[tokens] * 6
    ):
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title":
            title = title or " ".join(
                _decode_entities(raw_content.partition(">")[2]).split()
            )
        parser.text(text)
    return parser.finish(), title
