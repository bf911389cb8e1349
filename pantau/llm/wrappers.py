"""Main text of web pages by wrappers: what the pages of a host have in common, inferred by aligning them.

A wrapper is a regular expression without alternatives over page tokens: tags,
text slots, optional groups and repeated groups. It starts as one page. Each
further page is aligned with it: groups that recur next to each other become
repeated, parts that only one side has become optional, and texts that differ
become slots. The slots show where a host puts its articles, and texts that
stay the same on every page are the template's.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantau.llm.html_tokens import INLINE, Close, Element, Open, Text, tokens
from pantau.llm.texts import by_bytes, read_table

#: Pages of a host that its wrapper is inferred from.
SAMPLE_PAGES = 6
#: Tokens of the longest group that is looked for next to itself.
GROUP = 12
#: Words of the longest text that can belong to a template; the same longer text on all pages is a shared passage.
TEMPLATE_WORDS = 40


@dataclass(frozen=True)
class Part:
    """A token of a wrapper. ``text``: of a text slot, the text if it is always the same, else None."""
    key: str
    path: tuple[Element, ...]
    text: str | None = None
    letters: int = 0
    optional: bool = False
    repeated: bool = False


def tidy(text: str) -> str:
    return " ".join(text.split())


def parts_of(page: str) -> list[Part]:
    """A page as a wrapper of its own, with groups that recur next to each other folded into one."""
    out: list[Part] = []
    path: list[Element] = []
    for token in tokens(page):
        if isinstance(token, Text):
            if text := tidy(token.text):
                out.append(Part("#", tuple(path), text, len(text)))
        elif isinstance(token, Open):
            path.append(token.element)
            if token.element.name not in INLINE:
                out.append(Part(token.element.key, tuple(path)))
        else:
            path.pop()
            if token.element.name in INLINE:
                continue
            out.append(Part("/" + token.element.key, tuple(path)))
            for size in range(2, min(GROUP, len(out) // 2) + 1):
                if all(out[-i].key == out[-i - size].key for i in range(1, size + 1)):
                    out[-2 * size:] = [replace(merged(a, b), repeated=True) for a, b in zip(out[-2 * size:-size], out[-size:])]
                    break
    return out


def merged(a: Part, b: Part) -> Part:
    """One part for two that stand for each other: a slot if their texts differ."""
    return replace(a, text=a.text if a.text == b.text else None, letters=a.letters + b.letters,
                   optional=a.optional or b.optional, repeated=a.repeated or b.repeated)


def align(wrapper: list[Part], page: list[Part]) -> list[Part]:
    """The wrapper that fits what ``wrapper`` fits and the page: parts of only one of them become optional."""
    # Longest common subsequence of the keys.
    best = [[0] * (len(page) + 1) for _ in range(len(wrapper) + 1)]
    for i in range(len(wrapper) - 1, -1, -1):
        row, below, key = best[i], best[i + 1], wrapper[i].key
        for j in range(len(page) - 1, -1, -1):
            row[j] = below[j + 1] + 1 if key == page[j].key else max(below[j], row[j + 1])
    out, i, j = [], 0, 0
    while i < len(wrapper) or j < len(page):
        if i < len(wrapper) and j < len(page) and wrapper[i].key == page[j].key:
            out.append(merged(wrapper[i], page[j]))
            i, j = i + 1, j + 1
        elif j == len(page) or i < len(wrapper) and best[i + 1][j] >= best[i][j + 1]:
            out.append(replace(wrapper[i], optional=True))
            i += 1
        else:
            out.append(replace(page[j], optional=True))
            j += 1
    return out


def infer(pages: list[str], longest: int = 400) -> dict:
    """What extraction needs of the pages' wrapper: the path of the element that holds the articles (``region``),
    and the template's texts in it (``fixed``).

    Pages that are still over ``longest`` tokens when folded are only used if no shorter one is there.
    """
    folded = sorted((parts_of(page) for page in dict.fromkeys(pages)), key=len)
    folded = [p for p in folded if len(p) <= longest] or folded[:1]
    wrapper = folded[0] if folded else []
    for page in folded[1:]:
        wrapper = align(wrapper, page)
    slots = [p for p in wrapper if p.key == "#" and not any(e.outside for e in p.path)]
    marked = [p for p in slots if any(e.inside for e in p.path)]
    held: Counter = Counter()
    for part in marked or slots:
        if marked:
            depth = next(i for i, e in enumerate(part.path) if e.inside) + 1
            named = [i + 1 for i, e in enumerate(part.path) if e.name == "article"]
            held[tuple(e.key for e in part.path[:named[0] if named else depth])] += part.letters
        elif part.text is None or len(folded) == 1:
            for depth in range(1, len(part.path) + 1):
                if part.path[depth - 1].name not in INLINE | {"p", "li", "ul", "ol", "blockquote", "h1", "h2", "h3", "h4", "pre"}:
                    held[tuple(e.key for e in part.path[:depth])] += part.letters
    if not held:
        return {"region": [], "fixed": []}
    # Without a marked element: the innermost one that holds nearly all of what changes.
    most = max(held.values())
    region = max((r for r, n in held.items() if n >= (most if marked else 0.9 * most)), key=len)
    fixed = [p.text for p in slots if len(folded) > 2 and not marked and p.text and not p.optional and not p.repeated
             and len(p.text.split()) <= TEMPLATE_WORDS]
    return {"region": list(region), "fixed": sorted(set(fixed))}


def blocks(page: str, wrapper: dict) -> list[str]:
    """The texts of the blocks in the wrapper's region, without those of the template."""
    region, fixed = wrapper["region"], set(wrapper["fixed"])
    found: list[str] = []
    line: list[str] = []
    path: list[Element] = []
    outside = reached = 0  # elements around that are no part of an article; of the region's path those that are open

    def end() -> None:
        if (text := tidy("".join(line))) and text not in fixed:
            found.append(text)
        line.clear()

    for token in tokens(page):
        if isinstance(token, Text):
            if not outside and reached == len(region):
                line.append(token.text)
            continue
        own = token.element
        if own.name not in INLINE:
            end()
        elif own.name == "br":
            line.append(" ")
        if isinstance(token, Open):
            if reached == len(path) and reached < len(region) and region[reached] == own.key:
                reached += 1
            path.append(own)
            outside += own.outside or own.name == "header" and not any(e.name == "article" for e in path)
        else:
            outside -= own.outside or own.name == "header" and not any(e.name == "article" for e in path)
            path.pop()
            reached = min(reached, len(path)) if reached > len(path) else reached
    end()
    return found


def main_text(page: str | None, wrapper: dict | None) -> str:
    """The page's article; a page that its host's wrapper doesn't fit is taken by a wrapper of its own."""
    if not page:
        return ""
    return "\n\n".join((blocks(page, wrapper) if wrapper and wrapper["region"] else []) or blocks(page, infer([page])))


def learn_wrappers(pages: DataFrame, key: str, html: str, most: int = SAMPLE_PAGES) -> DataFrame:
    """A wrapper (``wrapper``, JSON) for each ``host`` from ``most`` of its pages, picked by a hash of their keys."""
    pick = Window.partitionBy("host").orderBy(F.xxhash64(key), key)
    sample = (pages.where(F.length(html) > 0).select("host", key, html).withColumn("_n", F.row_number().over(pick))
              .where(F.col("_n") <= most).groupBy("host").agg(F.sort_array(F.collect_list(html)).alias("pages")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [json.dumps(infer(p.as_py())) for p in batch.column("pages")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.string())], names=["host", "wrapper"])

    return sample.mapInArrow(read, "host string, wrapper string")


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Key, url and main text (``text``, ``n_chars``) of every page; "" where there is none.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out. White space within a block becomes one space; blocks are joined by an
    empty line. Pages without a url share one wrapper.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    rows = pages.select(key, url, html).withColumn("host", host)
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, `{url}` string, text string, n_chars long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, dict | None] = {None: None}
        for batch in by_bytes(batches, html):
            texts = []
            for page, wrapper in zip(batch.column(html), batch.column("wrapper").to_pylist()):
                if wrapper not in known:
                    known = {None: None} if len(known) > 10_000 else known
                    known[wrapper] = json.loads(wrapper)
                texts.append(main_text(page.as_py(), known[wrapper]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column(url), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[key, url, "text", "n_chars"])

    return rows.join(learn_wrappers(rows, key, html), "host", "left").drop("host").mapInArrow(read, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
