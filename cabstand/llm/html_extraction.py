"""Main text extraction from web pages, using one inferred wrapper (page template) per host.

A host's wrapper distinguishes slots with page-specific prose from constant text and link lists. The article is the
smallest element that contains most of that prose. Elements the markup identifies as boilerplate are always excluded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import Batches, rebatch_by_size
from cabstand.llm.frames import digest, store
from cabstand.llm.html_tree import HEADINGS, TEXT, Block, Element, parse
from cabstand.llm.wrappers import Wrapper, infer_wrapper
from cabstand.shipping import ship_package

# Salt buckets per merge round. The last round merges the branches split off in the previous one.
_SALTS = (4096, 64, 1, 1)
_GROUP = ("host", "branch", "salt")
_WRAPPERS = "host string, branch string, salt bigint, articles string, wrapper string"
_WRAPPER_FIELDS = pa.schema(
    {
        "host": pa.string(),
        "branch": pa.string(),
        "salt": pa.int64(),
        "articles": pa.string(),
        "wrapper": pa.string(),
    }
)
_WRAPPERS_AT_ONCE = 256
# Wrappers above this node count are stored as one row per branch. This does not affect the extracted text.
_MAX_NODES = 2000
_TEXTS = "page_id bigint, url string, text string"
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

_PROSE_TAGS = HEADINGS | {"p", "blockquote", "pre"}
_BARE_LAYOUT = frozenset("div table tr td".split())
_MENU_LINK_SHARE = 0.8
_ARTICLE_LEAD = 1.5
_MARKED_ARTICLE_WEIGHT = 10


def extract_main_text(
    pages_df: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are joined with newlines, with character references decoded and whitespace collapsed. ``wrappers_df`` may
    come from an earlier crawl; by default it is inferred from ``pages_df``. A page not covered by its host's wrapper
    is aligned with it first. Null or empty HTML produces empty text, and pages without a host are treated as one site.
    Duplicate rows are preserved, other columns are dropped, and empty input produces empty output.
    """

    def extract_with_wrapper(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "html"):
            texts = map(
                main_text,
                batch["html"].to_pylist(),
                (wrapper.as_py() for wrapper in batch["wrapper"]),
            )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    def extract_with_branches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "html"):
            texts = map(
                _extract_text_with_branches,
                batch["html"].to_pylist(),
                (rows.as_py() for rows in batch["branches"]),
            )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    ship_package(pages_df.sparkSession)
    wrappers_df = infer_wrappers(pages_df) if wrappers_df is None else wrappers_df
    pages_df = _with_hosts(pages_df)
    is_host_row = F.isnull("branch") if "branch" in wrappers_df.columns else F.lit(True)
    hosts_df = wrappers_df.where(is_host_row).select("host", "wrapper")
    branches_df = wrappers_df.where(~is_host_row)
    if branches_df.isEmpty():
        texts_df = pages_df.join(hosts_df, "host", "left").mapInArrow(
            extract_with_wrapper, _TEXTS
        )
    else:
        split_hosts_df = hosts_df.where(F.isnull("wrapper"))
        unsplit_df = pages_df.join(split_hosts_df, "host", "left_anti").join(
            hosts_df, "host", "left"
        )
        split_df = _with_branches(
            pages_df.join(split_hosts_df, "host", "left_semi"), branches_df
        )
        texts_df = unsplit_df.mapInArrow(extract_with_wrapper, _TEXTS).union(
            split_df.mapInArrow(extract_with_branches, _TEXTS)
        )
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def infer_wrappers(pages_df: DataFrame) -> DataFrame:
    """Infer a JSON ``wrapper`` for each ``host`` from all of its pages and return the materialized table.

    If a wrapper is too large for one row, its host row has a null wrapper and each ``branch`` gets its own row. Article
    branch rows also have a ``lead`` value: the sum of :meth:`Wrapper.constant_lead` over the article's subtree.

    Only page outlines are shuffled. Each host is salted into thousands of groups, whose wrappers are merged over
    several rounds. Each group is streamed through its task in sorted order, so the result is deterministic.
    """

    @F.arrow_udf("bigint")
    def constant_lead(payloads: pa.Array) -> pa.Array:
        return pa.array(
            (
                Wrapper.from_json(payload).constant_lead()
                for payload in payloads.to_pylist()
            ),
            pa.int64(),
        )

    def build_outlines(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "html"):
            wrappers = (
                Wrapper.of_page(parse(html)).to_json()
                for html in batch["html"].to_pylist()
            )
            yield batch.drop_columns("html").append_column(
                "wrapper", pa.array(wrappers, pa.string())
            )

    ship_package(pages_df.sparkSession)
    salted_df = _with_hosts(pages_df).select(
        "host", F.xxhash64("page_id", "url").alias("salt"), "html"
    )
    wrappers_df = salted_df.mapInArrow(
        build_outlines, "host string, salt bigint, wrapper string"
    )
    null_string = F.lit(None).cast("string")
    wrappers_df = wrappers_df.withColumns(
        {"branch": null_string, "articles": null_string}
    ).select(_WRAPPER_FIELDS.names)
    merge_groups = partial(_merge_wrapper_groups, max_nodes=_MAX_NODES)
    for num_buckets in _SALTS:
        partitioned_df = wrappers_df.withColumn(
            "salt", F.pmod("salt", F.lit(num_buckets))
        ).repartition(*_GROUP)
        wrappers_df = partitioned_df.sortWithinPartitions(
            *_GROUP, "wrapper"
        ).mapInArrow(merge_groups, _WRAPPERS)
    wrappers_df = store(wrappers_df.drop("salt"), "joined-wrappers")

    article_nodes_df = wrappers_df.where("articles != ''").withColumn(
        "branch", F.explode(F.split("articles", " "))
    )
    leads_df = store(
        article_nodes_df.groupBy("host", "branch").agg(
            F.sum(constant_lead("wrapper")).alias("lead")
        ),
        "article-leads",
    )
    branches_df = wrappers_df.where(F.isnotnull("branch")).join(
        leads_df, ["host", "branch"], "left"
    )
    wrappers_df = wrappers_df.where(F.isnull("branch")).unionByName(
        branches_df, allowMissingColumns=True
    )
    return store(wrappers_df.drop("articles"), "wrappers")


def main_text(html: str | None, wrapper: str | None = None) -> str:
    """Extract the article text from one page, using its host's JSON wrapper if provided."""
    return _extract_page_text(
        parse(html),
        _parse_wrapper(wrapper),
        lambda: _parse_wrapper.__wrapped__(wrapper),
    )


def _extract_text_with_branches(html: str | None, branches: list[dict]) -> str:
    page = parse(html)
    branch_lookup = {row["branch"]: (row["wrapper"], row["lead"]) for row in branches}
    page_wrapper = Wrapper.of_page(page).excerpt(branch_lookup)
    return _extract_page_text(page, page_wrapper, lambda: page_wrapper)


def _extract_page_text(
    page: Element, wrapper: Wrapper, get_mutable_wrapper: Callable[[], Wrapper]
) -> str:
    """Extract the article text from a parsed page.

    If the page does not match ``wrapper``, ``get_mutable_wrapper`` supplies an instance that is safe to extend.
    """
    try:
        root = _match(page, wrapper)
    except KeyError:
        extended_wrapper = get_mutable_wrapper()
        extended_wrapper.generalise(Wrapper.of_page(page))
        root = _match(page, extended_wrapper)
    return "\n".join(_collect_texts(_find_article(root)))


def _with_hosts(pages_df: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1)).alias(
        "host"
    )
    column_types = {"page_id": "bigint", "url": "string", "html": "string"}
    return pages_df.select(
        *(F.col(name).cast(dtype).alias(name) for name, dtype in column_types.items()),
        host,
    )


def _with_branches(pages_df: DataFrame, branches: DataFrame) -> DataFrame:
    """Attach to each page only the ``branches`` it contains, so that no task has to load an entire wrapper."""

    def list_branches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "html"):
            outlines = (
                Wrapper.of_page(parse(html)) for html in batch["html"].to_pylist()
            )
            paths = (
                [branch for branch, _, _ in outline.branches()] for outline in outlines
            )
            yield batch.drop_columns("html").append_column(
                "paths", pa.array(paths, pa.list_(pa.string()))
            )

    join_keys = ["host", "page"]
    pages_df = pages_df.withColumn("page", digest(F.coalesce("html", F.lit(""))))
    paths_df = pages_df.select(*join_keys, "html").mapInArrow(
        list_branches, "host string, page binary, paths array<string>"
    )
    matched_df = paths_df.select(*join_keys, F.explode("paths").alias("branch")).join(
        branches, ["host", "branch"]
    )
    matched_df = matched_df.groupBy(join_keys).agg(
        F.collect_set(F.struct("branch", "wrapper", "lead")).alias("branches")
    )
    # Force a sort-merge join: pages share most branches, so the on-disk size badly underestimates the broadcast size.
    return pages_df.join(store(matched_df, "page-branches").hint("merge"), join_keys)


def _merge_wrapper_groups(batches: Batches, max_nodes: int) -> Iterator[pa.RecordBatch]:
    def iter_merged_rows() -> Iterator[dict]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values())
            for batch in rebatch_by_size(batches, "wrapper")
        )
        for key, group in groupby(rows, itemgetter(0, 1, 2, 3)):
            row, payloads = dict(zip((*_GROUP, "articles"), key)), map(
                itemgetter(4), group
            )
            first, *lookahead = islice(payloads, 2)
            payloads = chain([first], lookahead, payloads)
            if not lookahead:
                yield row | {"wrapper": first}
            elif row["branch"] is None:
                yield from (
                    row | fields
                    for fields in _merge_or_split_wrappers(payloads, max_nodes)
                )
            else:
                yield row | {
                    "wrapper": infer_wrapper(map(Wrapper.from_json, payloads)).to_json()
                }

    merged_rows = iter_merged_rows()
    while chunk := list(islice(merged_rows, _WRAPPERS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(chunk, _WRAPPER_FIELDS)


def _merge_or_split_wrappers(
    payloads: Iterable[str | None], max_nodes: int
) -> Iterator[dict]:
    """Merge one host's JSON wrappers into a single row.

    If the result exceeds ``max_nodes`` or an input is already split, yield branch rows and a null wrapper instead.
    """

    def iter_branch_rows(wrapper: Wrapper) -> Iterator[dict]:
        for branch, articles, node in wrapper.branches():
            yield {
                "branch": branch,
                "articles": " ".join(articles),
                "wrapper": node.to_json(),
            }

    merged, is_split = Wrapper("body"), False
    for count, payload in enumerate(payloads, 1):
        if payload is None:
            is_split = True
        else:
            merged.generalise(Wrapper.from_json(payload))
        if count % 32 == 0 and merged.size() > max_nodes:
            yield from iter_branch_rows(merged)
            merged, is_split = Wrapper("body"), True
    if is_split or merged.size() > max_nodes:
        yield from iter_branch_rows(merged)
        yield {"wrapper": None}
    else:
        yield {"wrapper": merged.to_json()}


@lru_cache(maxsize=64)
def _parse_wrapper(wrapper: str | None) -> Wrapper:
    return Wrapper.from_json(wrapper) if wrapper else Wrapper("body")


@dataclass(slots=True)
class _Match:
    """An element or text block matched to a wrapper. ``prose`` scores its page-specific text, excluding the title."""

    tag: str
    name: str
    prose: float = 0
    children: Sequence[_Match] = ()
    has_title: bool = False
    has_article: bool = False
    text: str = ""

    @property
    def weight(self) -> float:
        return self.prose * _MARKED_ARTICLE_WEIGHT ** (
            self.has_article + self.has_title
        )

    def is_like(self, other: _Match) -> bool:
        """Return whether both nodes are instances of the same repeated element, such as sections.

        Layout tags without a class, id or role must also have the same first child tag.
        """
        base_name = self.name.partition(":")[0]
        return (
            self.name == other.name
            or base_name not in _BARE_LAYOUT
            and base_name == other.name.partition(":")[0]
        )


def _match(element: Element, wrapper: Wrapper, is_revision: bool = False) -> _Match:
    """Match an element to the wrapper's slots, dropping template text, menus and boilerplate.

    If a site's ``article`` elements are mostly constant, they are treated as revisions of one document, and none of
    their text counts as template. Raises ``KeyError`` if the page does not match the wrapper.
    """
    is_revision = (
        is_revision or element.tag == "article" and wrapper.constant_lead() > 0
    )
    nodes_by_name = {node.name: node for node in wrapper.children}
    children = []
    is_heading = element.tag in HEADINGS
    for child in element.children:
        if isinstance(child, Block):
            slot = nodes_by_name[TEXT]
            link_density = slot.linked / slot.chars
            is_menu = (
                link_density >= _MENU_LINK_SHARE and child.linked and not is_heading
            )
            if not is_menu and (
                is_revision or not slot.is_template(child.text, is_heading)
            ):
                prose_score = (
                    0 if element.tag == "h1" else len(child.text) * (1 - link_density)
                )
                children.append(_Match(TEXT, TEXT, prose_score, text=child.text))
        elif (
            child.mark != "furniture"
            and (
                child_match := _match(child, nodes_by_name[child.name], is_revision)
            ).children
        ):
            children.append(child_match)
    match = _Match(
        element.tag,
        element.name,
        0,
        children,
        element.tag == "h1",
        element.mark == "content",
    )
    for child in children:
        match.prose += child.prose
        match.has_title |= child.has_title
        match.has_article |= child.has_article
    return match


def _find_article(match: _Match) -> _Match:
    while match.tag != "article" and match.prose:
        best_child = max(match.children, key=attrgetter("weight"))
        if not _holds_whole_article(
            best_child, [child for child in match.children if child is not best_child]
        ):
            break
        match = best_child
    return match


def _holds_whole_article(candidate: _Match, siblings: list[_Match]) -> bool:
    """Return whether ``candidate`` outscores its siblings and no sibling holds the article's title or continuation."""
    if candidate.tag == TEXT or candidate.tag in _PROSE_TAGS:
        return False
    if (
        candidate.has_article
        and candidate.has_title
        and not any(node.has_article and node.has_title for node in siblings)
    ):
        return True
    if candidate.weight < _ARTICLE_LEAD * sum(node.weight for node in siblings) or any(
        map(candidate.is_like, siblings)
    ):
        return False
    paragraph_scores = [node.prose for node in siblings if node.tag in _PROSE_TAGS]
    if candidate.has_title:
        return candidate.prose > sum(paragraph_scores)
    return not any(node.has_title for node in siblings) and (
        candidate.has_article or not paragraph_scores
    )


def _collect_texts(match: _Match) -> list[str]:
    return (
        [match.text]
        if match.tag == TEXT
        else [text for child in match.children for text in _collect_texts(child)]
    )
