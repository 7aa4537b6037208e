"""Extract the main text of web pages with the help of their site's style tree.

The pages of a host share templates. Laying their element trees over each other shows which nodes vary:
an article differs from page to page, while a template's boxes repeat. The importance of a node is the
entropy of what its pages show there, in presentation (the elements inside) and in content (the text), and
branches of low importance are cut from every page. Marked frames (navigation, footers, adverts, comments and
the like) go at once, as their text may vary as much as the article's.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.markup import PageReader, article_pieces, stable_hash
from meridian.session import materialize, store

#: Branches below this importance, from 0 (equal on all pages) to 1 (different on all), are part of the template.
MIN_IMPORTANCE = 0.15
#: A node says nothing about a site before this many different pages show it.
MIN_PAGES = 8
#: How much weight a node's own presentation gets with each further style it has.
ATTENUATION = 0.9

_BLOCKS = pa.list_(pa.struct([("node", pa.int64()), ("text", pa.large_string())]))
_NODES = pa.list_(pa.struct([("node", pa.int64()), ("chain", pa.list_(pa.int64())), ("style", pa.int64()), ("text", pa.int64())]))


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, blocks, nodes = [], [], []
        for site, page in zip(batch["site"].to_pylist(), batch["page"]):
            reader = PageReader(site or "").read(page.as_py() or "")
            pieces = article_pieces(reader.pieces)
            blocks.append([{"node": p.node, "text": p.text} for p in pieces])
            # Copies of a page, edited or not, mostly agree in their longest block.
            keys.append(stable_hash(max((p.text for p in pieces), key=len)) if pieces else None)
            shown = {node for p in pieces for node in reader.shapes[p.node].chain}
            nodes.append([{"node": n, "chain": s.chain, "style": s.style, "text": s.text}
                          for n, s in reader.shapes.items() if n in shown] if site else [])
        kept = [batch[name] for name in batch.schema.names if name != "page"]
        names = [name for name in batch.schema.names if name != "page"]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(keys, pa.int64()), pa.array(blocks, _BLOCKS), pa.array(nodes, _NODES)],
                                         names=[*names, "key", "blocks", "nodes"])


def site_style_tree(pages: DataFrame) -> DataFrame:
    """(node, chain, pages, importance) of every node, from pages with ``key`` and ``nodes``.

    Pages with one key count once. ``chain`` lists the nodes from the root down to the node itself. A branch's
    importance weighs the entropy of its own presentation against the mean importance of the contents below it.
    """
    shown = (pages.select("key", F.explode("nodes").alias("n")).select("key", "n.*")
             .groupBy("node", "key").agg(F.min("chain").alias("chain"), F.min("style").alias("style"), F.min("text").alias("text")))
    features = shown.select("node", "chain", F.explode(F.array(
        F.struct(F.lit("style").alias("kind"), F.col("style").alias("value")),
        F.struct(F.lit("text").alias("kind"), F.col("text").alias("value")))).alias("f")).select("node", "chain", "f.*").where("value is not null")
    counts = features.groupBy("node", "kind", "value").agg(F.count("*").alias("n"), F.min("chain").alias("chain"))
    entropy = F.log("pages") - F.col("spread") / F.col("pages")
    measured = (counts.groupBy("node", "kind")
                .agg(F.min("chain").alias("chain"), F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("spread"),
                     F.count("*").alias("kinds"))
                .withColumn("importance", F.when(F.col("pages") > 1, entropy / F.log("pages")).otherwise(1.0)))
    measured = materialize(measured)
    contents = (measured.where("kind = 'text'").select(F.explode("chain").alias("node"), "pages", "importance")
                .groupBy("node").agg((F.sum(F.col("importance") * F.col("pages")) / F.sum("pages")).alias("content")))
    weight = F.pow(F.lit(ATTENUATION), F.col("kinds"))
    return (measured.where("kind = 'style'").join(contents, "node")
            .select("node", "chain", "pages", ((1 - weight) * F.col("importance") + weight * F.col("content")).alias("importance")))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per row of ``pages``: its id and url, the article's ``text`` and ``n_chars``.

    A page's article is what its ``article`` element holds, else ``main``, else an element named like one, else
    the whole page. Marked frames are left out, and so are branches that the site's style tree finds below
    ``min_importance`` once ``min_pages`` different pages show them. Blocks stand in page order, parted by line
    breaks; white space inside a block is one blank, and character references are decoded.

    A null or empty page has an empty text. Pages without a host belong to no site, so only marked frames go.
    Repeated rows each give a row and count once in the tree. An empty table gives an empty result; other
    columns are ignored.
    """
    site = F.nullif(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), site.alias("site"), F.col(html_col).alias("page"))
    fields = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    read = store(rows.mapInArrow(
        _read_pages, f"id {fields['id']}, url {fields['url']}, site string, key long, blocks array<struct<node: long, text: string>>, "
                     "nodes array<struct<node: long, chain: array<long>, style: long, text: long>>")
        .withColumn("row", F.monotonically_increasing_id()), "page-blocks")
    tree = materialize(site_style_tree(read.where("site is not null")))
    low = tree.where((F.col("importance") < min_importance) & (F.col("pages") >= min_pages)).select(F.col("node").alias("branch"))
    template = (tree.select("node", F.explode("chain").alias("branch")).join(low, "branch").select("node").distinct())
    cut = store(read.select("row", F.explode("nodes.node").alias("node")).join(template, "node")
                .groupBy("row").agg(F.collect_set("node").alias("cut")), "page-templates")
    kept = F.filter("blocks", lambda b: F.isnull("cut") | ~F.array_contains(F.col("cut"), b["node"]))
    return (read.join(cut, "row", "left").select("id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars")))
