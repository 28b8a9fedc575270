"""Wrapper induction: infer page templates as union-free regular expressions over HTML tokens.

Two token streams are aligned. A text mismatch turns a constant into a slot. On a tag mismatch, the extra nodes become
a repetition if they match their neighbours, and optional otherwise (Crescenzi, Mecca and Merialdo, "RoadRunner:
towards automatic data extraction from large web sites", VLDB 2001). A page is itself such a pattern, so pages and
wrappers use the same merge operation, in any grouping.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from riskloom.llm.html_tokens import TEXT, Element

GROUP = "#group"

# Maximum number of nodes in a repeating unit.
MAX_UNIT = 4
# A run of this many similar nodes is treated as a repetition even without a mismatch against another page.
MIN_CONFIDENT_RUN = 6
# A longer sequence is generalised to "any of its nodes, repeated". This bounds wrapper size for any number of pages.
MAX_SEQUENCE = 48


class Node(NamedTuple):
    """An element, group or text slot, with summary statistics for everything it has matched.

    ``constant`` is the content hash, or None once the content has varied. ``matched`` holds the elements it
    matches in the current page.
    """

    label: str
    children: tuple["Node", ...]
    optional: bool
    repeated: bool
    seen: int
    chars: int
    link_chars: int
    constant: int | None
    matched: tuple[Element, ...] = ()

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]


def build_pattern(element: Element, traced: bool = False) -> Node:
    """Build the pattern for a single page. If ``traced``, each node records its source elements in ``matched``."""
    matched = (element,) if traced else ()
    text = element.text
    if text:
        return Node(
            TEXT,
            (),
            False,
            False,
            1,
            len(text),
            element.link_chars,
            xxh3_64_intdigest(text.encode()),
            matched,
        )
    children = [build_pattern(child, traced) for child in element.children]
    if len(children) >= MIN_CONFIDENT_RUN:
        runs = [
            list(run)
            for _, run in groupby(
                children, lambda node: (node.label, _child_labels(node))
            )
        ]
        children = [
            node
            for run in runs
            for node in (
                run if len(run) < MIN_CONFIDENT_RUN else [_make_repeated_node(run)]
            )
        ]
    return _make_parent_node(
        element.label, _limit_sequence_length(children), 1, matched
    )


def _make_parent_node(
    label: str, children: Sequence[Node], seen: int, matched: tuple[Element, ...] = ()
) -> Node:
    child_hashes = [child.constant for child in children]
    content_hash = (
        None if None in child_hashes else xxh3_64_intdigest(repr(child_hashes).encode())
    )
    chars = sum(child.chars for child in children)
    link_chars = sum(child.link_chars for child in children)
    return Node(
        label,
        tuple(children),
        False,
        label == GROUP,
        seen,
        chars,
        link_chars,
        content_hash,
        matched,
    )


def _child_labels(node: Node) -> set[str]:
    return {child.label for child in node.children}


def _are_compatible(one: Node, other: Node) -> bool:
    """Return whether two nodes have the same label and each has all of the other's required child labels."""
    if one.label != other.label:
        return False
    label_diff = _child_labels(one) ^ _child_labels(other)
    return not label_diff or all(
        child.optional
        for child in one.children + other.children
        if child.label in label_diff
    )


def merge(one: Node, other: Node) -> Node:
    """Merge two patterns into one that matches everything either of them matches."""
    return Node(
        one.label,
        _align(one.children, other.children) if one.children or other.children else (),
        one.optional or other.optional,
        one.repeated or other.repeated,
        one.seen + other.seen,
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        one.constant if one.constant == other.constant else None,
        one.matched + other.matched,
    )


def _merge_all(nodes: Sequence[Node]) -> Node:
    mid = len(nodes) // 2
    return merge(_merge_all(nodes[:mid]), _merge_all(nodes[mid:])) if mid else nodes[0]


def _make_repeated_node(nodes: Sequence[Node]) -> Node:
    """Collapse a run into one repeated node. A run with several labels becomes a group with one child per label.

    The repetition accounts for a node being absent from a page, so it stays optional only if an iteration lacks it.
    """
    flattened: list[Node] = []
    for node in nodes:
        flattened += (
            node.children if node.label == GROUP else [node._replace(optional=False)]
        )
    by_label: dict[str, list[Node]] = {}
    for member in flattened:
        by_label.setdefault(member.label, []).append(member)
    members, optional = list(map(_merge_all, by_label.values())), all(
        node.optional for node in nodes
    )
    if len(members) == 1:
        return members[0]._replace(optional=optional, repeated=True)
    if [member.label for member in flattened] != list(by_label) * (
        len(flattened) // len(members)
    ):
        members = [member._replace(optional=True) for member in members]
    return _make_parent_node(
        GROUP, members, max(member.seen for member in members)
    )._replace(optional=optional)


def _limit_sequence_length(nodes: Sequence[Node]) -> Sequence[Node]:
    """Collapse a sequence longer than ``MAX_SEQUENCE``. If too many labels remain, reduce the rarest to their tags."""
    if (
        sum(len(node.children) if node.label == GROUP else 1 for node in nodes)
        <= MAX_SEQUENCE
    ):
        return nodes
    group = _make_repeated_node(nodes)
    if group.label != GROUP or len(group.children) <= MAX_SEQUENCE:
        return [group]
    top_labels = {
        node.label
        for node in sorted(group.children, key=lambda node: -node.seen)[
            : MAX_SEQUENCE // 2
        ]
    }
    return [
        _make_repeated_node(
            [
                node if node.label in top_labels else node._replace(label=node.tag)
                for node in group.children
            ]
        )
    ]


def _similarity_score(one: Node, other: Node) -> float:
    if one.label != other.label:
        return 0
    min_length, max_length = sorted(
        (node.chars - node.link_chars) / node.seen + 1 for node in (one, other)
    )
    same_text = one.constant is not None and one.constant == other.constant
    return 1 + 2 * _are_compatible(one, other) + 2 * same_text + min_length / max_length


def _merge_common_subsequence(
    left: Sequence[Node], right: Sequence[Node]
) -> Iterator[Node]:
    """Merge the maximum-weight common subsequence and mark every other node as optional."""
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            scores[i][j] = max(
                scores[i + 1][j],
                scores[i][j + 1],
                scores[i + 1][j + 1] + _similarity_score(left[i], right[j]),
            )
    i = j = 0
    while i < len(left) or j < len(right):
        if i < len(left) and scores[i][j] == scores[i + 1][j]:
            yield left[i]._replace(optional=True)
            i += 1
        elif j < len(right) and scores[i][j] == scores[i][j + 1]:
            yield right[j]._replace(optional=True)
            j += 1
        else:
            yield merge(left[i], right[j])
            i, j = i + 1, j + 1


def _is_fixed(node: Node) -> bool:
    return (
        node.constant is not None
        and node.seen > 1
        and not node.optional
        and not node.repeated
    )


def _tandem_repeat_length(nodes: list[Node]) -> int:
    """Return the length of a trailing tandem repeat that has an optional or repeated node, or 0 if there is none."""
    for unit_size in range(1, min(MAX_UNIT, len(nodes) // 2) + 1):
        suffix = nodes[-2 * unit_size :]
        if all(map(_are_compatible, suffix, suffix[unit_size:])) and any(
            node.optional or node.repeated for node in suffix
        ):
            if not all(map(_is_fixed, suffix[:unit_size])) and not all(
                map(_is_fixed, suffix[unit_size:])
            ):
                return 2 * unit_size
    return 0


def _collapse_repeats(nodes: Sequence[Node], groups: Sequence[Node]) -> Sequence[Node]:
    """Collapse every run of nodes that one of ``groups`` could match into a group node."""
    for group in groups:
        member_labels = _child_labels(group)

        def matches_group(node: Node) -> bool:
            return (
                _child_labels(node) <= member_labels
                if node.label == GROUP
                else node.label in member_labels and not _is_fixed(node)
            )

        collapsed = []
        for is_match, run in groupby(nodes, matches_group):
            collapsed += (
                [_as_group(_make_repeated_node(list(run)))] if is_match else run
            )
        nodes = collapsed
    return nodes


def _as_group(node: Node) -> Node:
    if node.label == GROUP:
        return node
    return _make_parent_node(GROUP, [node], node.seen)._replace(optional=node.optional)


def _group_nodes(nodes: Sequence[Node]) -> list[Node]:
    return [node for node in nodes if node.label == GROUP]


def _align(left: Sequence[Node], right: Sequence[Node]) -> tuple[Node, ...]:
    if len(left) == len(right) and all(map(_are_compatible, left, right)):
        return tuple(map(merge, left, right))
    known_groups = _group_nodes((*left, *right))
    aligned = []
    for node in _merge_common_subsequence(
        _collapse_repeats(left, known_groups), _collapse_repeats(right, known_groups)
    ):
        aligned.append(node)
        while repeat_length := _tandem_repeat_length(aligned):
            aligned[-repeat_length:] = [_make_repeated_node(aligned[-repeat_length:])]
    return tuple(
        _limit_sequence_length(_collapse_repeats(aligned, _group_nodes(aligned)))
    )


def match(wrapper: Node | None, page: Element) -> dict[Element, Node]:
    """Map each page element to its wrapper node, after generalising the wrapper to cover the page."""
    page_pattern = build_pattern(page, traced=True)
    nodes = [merge(wrapper, page_pattern) if wrapper else page_pattern]
    for node in nodes:
        nodes += [
            child for child in node.children if child.matched or child.label == GROUP
        ]
    return {element: node for node in nodes for element in node.matched}


def expression(node: Node) -> str:
    """A wrapper in the usual notation, such as ``<ul>(<li>#text</li>)+</ul>``."""
    inner = "".join(map(expression, node.children))
    rendered = {TEXT: "#const" if _is_fixed(node) else TEXT, GROUP: inner}.get(
        node.label
    )
    rendered = rendered or f"<{node.label}>{inner}</{node.tag}>"
    quantifier = ("", "?", "+", "*")[node.optional + 2 * node.repeated]
    return f"({rendered}){quantifier}" if quantifier else rendered


def to_json(wrapper: Node) -> str:
    """Serialize a wrapper to JSON, omitting the page-specific ``matched`` field."""

    def encode_node(node: Node) -> list:
        return [node.label, list(map(encode_node, node.children)), *node[2:-1]]

    return json.dumps(encode_node(wrapper), separators=(",", ":"))


def from_json(stored: str) -> Node:
    """Deserialize a wrapper produced by :func:`to_json`."""

    def decode_node(label: str, children: list, *fields) -> Node:
        return Node(label, tuple(decode_node(*child) for child in children), *fields)

    return decode_node(*json.loads(stored))
