"""Main text of web pages by the style tree of their site.

The pages of a host are merged into one tree: pages that have the same path
of styles (tags and classes) share its node. Per node, entropies over the
pages say how much it matters:

* presentation: how much the structure around its text varies from page to
  page. A template is the same everywhere, an article is not.
* content: how rarely the same text comes again on other pages.

Copies of a page count once.

Menus, discussions, adverts and the like are left out while a page is read,
by the tags, classes, ids and roles that name them. Other names only lower or
raise the importance of a node, so that the entropies can overrule them.
Branches of low importance are then removed from every page, and what is left
is its text. Where a node has too few pages to compare, the names decide.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_exposure.llm.page_text import ARTICLE, DOUBTFUL, PLAIN, page_blocks
from fleet_exposure.llm.url_rules import split_url
from fleet_exposure.session import work_dir

# Nodes below this importance are removed. Each entropy (from 0 to 1) counts
# half. Where all texts differ in a structure that never does, as adverts and
# notices have it, that makes 0.5: enough for a node without a name, also if
# its texts come in a few versions each, but not for one with a doubtful name.
LEAST_IMPORTANCE = 0.35
LEAST_PAGES = 4  # fewer different pages say nothing about a node
NAME_WEIGHTS = {DOUBTFUL: -0.2, PLAIN: 0.0, ARTICLE: 0.3}


def _number(text: str) -> int:
    """A signed 64-bit hash."""
    return (xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) ^ (1 << 63)) - (1 << 63)


@functools.lru_cache(maxsize=100_000)
def _path_number(path: str) -> int:
    return _number(path)


def site_number(url: str | None) -> int:
    return _number(split_url(url)[0])


def _page_nodes(pages: DataFrame) -> DataFrame:
    """Rows (site, page, nodes) of ``pages`` (site, page, html), copies once.

    ``nodes`` holds each node of the page with its surroundings (``is_text``
    false) once, and with each of its texts.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"node": pa.int64(), "kind": pa.int32(), "is_text": pa.bool_(), "feature": pa.int64()}))
        for b in batches:
            nodes = [_features(page.as_py() or "") for page in b["html"]]
            yield pa.record_batch([b["site"], b["page"], pa.array(nodes, kind)], ["site", "page", "nodes"])

    nodes = "array<struct<node: long, kind: int, is_text: boolean, feature: long>>"
    return pages.mapInArrow(read, f"site long, page long, nodes {nodes}").groupBy("site", "page").agg(F.first("nodes").alias("nodes"))


def _features(page: str) -> list[dict]:
    seen, around = set(), {}
    for block in page_blocks(page):
        texts: dict[str, list[str]] = {}
        for c in block:
            texts.setdefault(c.path, []).append(c.text)
            around.setdefault(c.path, (c.kind, {}))[1][id(c.around)] = c.around
        for path, parts in texts.items():
            text = " ".join("".join(parts).split())
            if text:
                seen.add((path, True, _number(text)))
    for path in {path for path, _, _ in seen}:
        seen.add((path, False, _number("|".join(" ".join(e.children) for e in around[path][1].values()))))
    return [{"node": _path_number(p), "kind": around[p][0], "is_text": t, "feature": f} for p, t, f in seen]


def node_importance(nodes: DataFrame) -> DataFrame:
    """Rows (site, node, kind, importance) of the style trees of all hosts, from (site, node, kind, is_text, feature)."""
    counts = nodes.groupBy("site", "node", "is_text", "feature").agg(F.min("kind").alias("kind"), F.count("*").alias("n"))
    shape, text = ~F.col("is_text"), F.col("is_text")
    sums = counts.groupBy("site", "node").agg(
        F.min("kind").alias("kind"),
        F.sum(F.when(shape, F.col("n"))).alias("pages"),
        F.sum(F.when(shape, F.col("n") * F.log("n"))).alias("shape_sum"),
        F.avg(F.when(text, F.log("n"))).alias("text_mean"),
    )
    spread = F.log("pages")
    presentation = 1 - F.col("shape_sum") / F.col("pages") / spread
    content = 1 - F.col("text_mean") / spread
    entropies = F.when(F.col("pages") >= LEAST_PAGES, (presentation + content) / 2).otherwise(0.5)
    weight = F.element_at(F.create_map(*[F.lit(x) for pair in NAME_WEIGHTS.items() for x in pair]), F.col("kind"))
    return sums.select("site", "node", "kind", (weight + entropies).alias("importance"))


def overruled_branches(nodes: DataFrame) -> DataFrame:
    """Rows (site, node) of the nodes whose importance says otherwise than their names."""
    removed, doubtful = F.col("importance") < LEAST_IMPORTANCE, F.col("kind") == DOUBTFUL
    return node_importance(nodes).where(removed != doubtful).select("site", "node")


def of_pages(nodes: DataFrame, branches: DataFrame) -> DataFrame:
    """Rows (site, page, overruled): those of the branches that each page has itself; pages without any are left out."""
    own = nodes.where(~F.col("is_text")).select("site", "page", "node").join(branches, ["site", "node"])
    return own.groupBy("site", "page").agg(F.collect_list("node").alias("overruled"))


def text_without(page: str, overruled: set[int]) -> str:
    """Text of a page without its furniture; one line per block.

    Chunks with a doubtful name are removed and the others kept, but for those
    at the nodes ``overruled``, with which it is the other way round.
    """
    lines = []
    for block in page_blocks(page):
        kept = (c.text for c in block if (c.kind == DOUBTFUL) == (_path_number(c.path) in overruled))
        line = " ".join("".join(kept).split())
        if line:
            lines.append(line)
    return "\n".join(lines)


def _text_column(page: Column, overruled: Column) -> Column:
    @F.arrow_udf("string")
    def text(pages: pa.Array, nodes: pa.Array) -> pa.Array:
        out = [text_without(p.as_py(), set(n.as_py() or ())) for p, n in zip(pages, nodes, strict=True)]
        return pa.array(out, pa.string())

    return text(F.coalesce(page, F.lit("")), overruled)


def main_text(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text) for every row of ``pages`` (page_id, url, html).

    White space within a block becomes one space, and blocks are joined by a
    line break. The text is empty if nothing is left or the page is null.
    Pages without a host make up one site.
    """
    spark = pages.sparkSession

    @F.arrow_udf("long")
    def site(urls: pa.Array) -> pa.Array:
        return pa.array([site_number(u) for u in urls.to_pylist()], pa.int64())

    pages = pages.select("page_id", "url", "html", site("url").alias("site"), F.xxhash64("html").alias("page"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Written and read again, so that the size of the table decides how it is joined."""
        path = work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    nodes = stored(_page_nodes(pages.select("site", "page", "html")), "page-nodes").select("site", "page", F.inline("nodes"))
    branches = stored(overruled_branches(nodes), "overruled-branches")
    joined = pages.join(stored(of_pages(nodes, branches), "overruled-names"), ["site", "page"], "left")
    return joined.select("page_id", "url", _text_column(F.col("html"), F.col("overruled")).alias("text"))
