"""Wrappers: union-free regular expressions that describe the pages of a site (Crescenzi, Mecca and Merialdo, 2001).

A wrapper starts as the token stream of one page and is generalised by aligning it with each additional stream:

- a token missing from either side becomes optional;
- a token that matches an earlier position closes a repeated group;
- text that varies becomes a slot, while text shared by every page is a template constant.

Two wrappers are aligned in the same way, so partial wrappers can be inferred in parallel and then merged. A node's
statistics depend only on its path, so a wrapper can also be split into branches that are merged independently.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from hashlib import blake2b
from zlib import crc32

from cabstand.llm.html_tree import TEXT, Block, Element

# Minimum number of distinct pages for a constant to count as template text. Duplicate pages do not count.
_TEMPLATE_PAGES = 5
# Two distinct pages are enough if the slot contains only constant text of at most this length.
_NOTICE_CHARS = 300


@dataclass(slots=True)
class Wrapper:
    """An element or text slot node. A child marked ``joined`` forms a repeated group with its previous sibling.

    ``pages`` counts the pages containing this node. For a slot, ``chars`` and ``linked`` total the text and link text
    lengths, ``constants`` maps the checksum of each text shared by all those pages to its length, and ``contents``
    holds the checksums of the first few distinct pages.
    In an excerpt, ``lead_elsewhere`` is the :meth:`constant_lead` of an article's omitted branches.
    """

    name: str
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    pages: int = 0
    chars: int = 0
    linked: int = 0
    constants: dict[str, int] = field(default_factory=dict)
    contents: list[int] = field(default_factory=list)
    children: list[Wrapper] = field(default_factory=list)
    lead_elsewhere: int = 0

    @classmethod
    def of_page(cls, page: Element) -> Wrapper:
        wrapper = cls(page.name)
        wrapper._add_element(page, _content_checksum(page, 0))
        return wrapper

    @classmethod
    def from_json(cls, text: str) -> Wrapper:
        def build_node(fields: list) -> Wrapper:
            return cls(*fields[:-1], [build_node(child) for child in fields[-1]])

        return build_node(json.loads(text))

    def to_json(self) -> str:
        def to_fields(node: Wrapper) -> list:
            structure = (node.name, +node.optional, +node.repeated, +node.joined)
            stats = (node.pages, node.chars, node.linked, node.constants, node.contents)
            return [*structure, *stats, [to_fields(child) for child in node.children]]

        return json.dumps(to_fields(self), separators=(",", ":"))

    def generalise(self, other: Wrapper) -> None:
        """Merge ``other`` into this wrapper so that it matches the pages of both."""
        for node, sample in self._align(other.children):
            node.optional |= sample.optional
            node.repeated |= sample.repeated
            node.generalise(sample)
        if self.name == TEXT:
            candidates = self.constants if self.pages else other.constants
            self.constants = {
                checksum: size
                for checksum, size in candidates.items()
                if checksum in other.constants
            }
            if len(self.contents) < _TEMPLATE_PAGES:
                self.contents = sorted({*self.contents, *other.contents})[
                    :_TEMPLATE_PAGES
                ]
            self.chars += other.chars
            self.linked += other.linked
        self.pages += other.pages

    def size(self) -> int:
        return 1 + sum(child.size() for child in self.children)

    def branches(
        self, path_hash: str = "", articles: Sequence[str] = ()
    ) -> Iterator[tuple[str, Sequence[str], Wrapper]]:
        """Yield each node's path hash, the path hashes of its enclosing articles, and a copy without children."""
        yield path_hash, articles, replace(self, children=[])
        if self.name.partition(".")[0] == "article":
            articles = [*articles, path_hash]
        for child in self.children:
            yield from child.branches(_hash_branch(path_hash, child.name), articles)

    def excerpt(
        self, branch_lookup: Mapping[str, tuple[str, int | None]], path_hash: str = ""
    ) -> Wrapper:
        """Rebuild the part of a split wrapper that matches this wrapper's paths.

        ``branch_lookup`` maps each path hash to the branch's JSON and, for articles, its total :meth:`constant_lead`.
        """
        node_json, total_lead = branch_lookup[path_hash]
        node = Wrapper.from_json(node_json)
        for child in self.children:
            if (child_hash := _hash_branch(path_hash, child.name)) in branch_lookup:
                node.children.append(child.excerpt(branch_lookup, child_hash))
        if total_lead is not None:
            node.lead_elsewhere = total_lead - node.constant_lead()
        return node

    def is_template(self, text: str, is_heading: bool) -> bool:
        """Return whether a text in this slot is boilerplate. Headings need more pages, as articles may share one."""
        if not self.constants or _checksum(text) not in self.constants:
            return False
        is_notice = not is_heading and self.chars <= self.pages * _NOTICE_CHARS
        is_notice = is_notice and self.chars == self.pages * sum(
            self.constants.values()
        )
        return len(self.contents) >= (2 if is_notice else _TEMPLATE_PAGES)

    def constant_lead(self) -> int:
        """Return the number of constant characters minus variable characters in this subtree, across all pages."""
        node_lead = 2 * self.pages * sum(self.constants.values()) - self.chars
        return (
            node_lead
            + self.lead_elsewhere
            + sum(child.constant_lead() for child in self.children)
        )

    def expression(self) -> str:
        """Render the wrapper as a regular expression over the tokens ``<name>``, ``</>`` and ``#text``."""
        if self.name == TEXT:
            return TEXT
        groups: list[list[Wrapper]] = []
        for child in self.children:
            groups.append(
                [*groups.pop(), child] if child.joined and groups else [child]
            )
        return f"<{self.name}>{''.join(map(_group_expression, groups))}</>"

    def _add_element(self, element: Element, page_checksum: int) -> None:
        for node, child in self._align(element.children):
            if isinstance(child, Block):
                node.pages, node.contents = 1, [page_checksum]
                node.chars += len(child.text)
                node.linked += child.linked
                node.constants[_checksum(child.text)] = len(child.text)
            else:
                node._add_element(child, page_checksum)
        self.pages = 1

    def _align(self, samples: Sequence) -> Iterator[tuple[Wrapper, object]]:
        """Pair each sample with a child, updating the children in place to resolve mismatches."""
        children, cursor = self.children, -1
        names = [child.name for child in children]
        for sample in samples:
            if sample.name not in names:
                index = cursor + 1
                in_group = index < len(children) and children[index].joined
                children.insert(
                    index,
                    Wrapper(sample.name, optional=self.pages > 0, joined=in_group),
                )
                names.insert(index, sample.name)
            elif (index := names.index(sample.name)) == cursor:
                children[index].repeated = True
            if index < cursor or getattr(sample, "joined", False):
                for child in children[min(index, cursor) + 1 : max(index, cursor) + 1]:
                    child.joined = True
            cursor = index
            yield children[index], sample
        if len(seen := {sample.name for sample in samples}) < len(children):
            for child in children:
                child.optional |= child.name not in seen


def infer_wrapper(wrappers: Iterable[Wrapper]) -> Wrapper:
    """Merge wrappers into one. They must all describe either whole pages or the same branch."""
    result = Wrapper("body")
    for wrapper in wrappers:
        result.name = wrapper.name
        result.generalise(wrapper)
    return result


def _hash_branch(parent_hash: str, name: str) -> str:
    return blake2b(f"{parent_hash}/{name}".encode(), digest_size=16).hexdigest()


def _group_expression(group: list[Wrapper]) -> str:
    def apply_quantifier(node: Wrapper, optional: bool) -> str:
        quantifier = ("*" if optional else "+") if node.repeated else "?" * optional
        return f"({node.expression()}){quantifier}" if quantifier else node.expression()

    if len(group) == 1:
        return apply_quantifier(group[0], group[0].optional)
    return f"({''.join(apply_quantifier(node, True) for node in group)})+"


def _checksum(text: str) -> str:
    return f"{crc32(text.encode()):x}"


def _content_checksum(element: Element, checksum: int) -> int:
    """Compute a running checksum of a page's text, ignoring boilerplate such as adverts and menus."""
    for child in element.children:
        if isinstance(child, Block):
            checksum = crc32(child.text.encode(), checksum)
        elif child.mark != "furniture":
            checksum = _content_checksum(child, checksum)
    return checksum
