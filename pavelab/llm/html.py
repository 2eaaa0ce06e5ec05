"""Extract the article text of web pages, with a template deduced for each host.

Tokens of a page are its elements, told apart by their path, and its text blocks. Tokens
that occur equally often on each page of a host form an equivalence class: their
occurrence vectors are equal, compared by a fingerprint that tasks can merge. A class
is part of the template if it covers most pages and nests, that is, holds
elements that enclose its texts. What the template leaves are slots, and the
slots of the article make up the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab.llm.words import slices
from pavelab.sources.storage import materialize

# elements whose content is no markup; an open one runs to the end
RAW = "script|style|noscript|template|textarea|title|iframe|svg|math|object|select|option"
MARKUP = re.compile(
    rf"<!--.*?(?:--!?>|\Z)|<({RAW})\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S,
)
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta meter nobr output "
    "picture q ruby rp rt s samp small source span strike strong sub sup time track tt u var wbr".split()
)
VOID = {"br", "hr", "base", "area", "col", "embed", "param", "frame"}
SKIPPED = set("nav header footer aside form button dialog menu head fieldset".split())
#: words of classes and ids that mark other things than the article, wherever they are
SURE_LABELS = set(
    "ad ads adv advert advertisement advertising sponsor sponsored promo cookie cookies consent gdpr newsletter signup comment comments disqus".split()
)
#: further ones, which can also name what an article is about
LABELS = SURE_LABELS | set(
    "promotion banner notice alert popup modal subscribe subscription login sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "pagination pager footer header masthead toolbar widget share sharing social related recommended reply replies respond copyright disclaimer".split()
)
#: words that go with them and name no subject
PLAIN_LABELS = set("posts links articles stories items list box bar block section container wrapper buttons icons area content inner".split())
ARTICLE = {"article", "main"}
#: with their levels
HEADINGS = {"h1": 1, "h2": 2, "h3": 3, "h4": 4, "h5": 5, "h6": 6}


class Block(NamedTuple):
    path: str
    text: str
    heading: int
    skipped: bool
    labelled: bool
    article: bool


def labels(attributes: str) -> list[list[str]]:
    """The words of each class, id and role."""
    values = ["".join(found) for found in LABEL.findall(attributes)]
    return [[word.lower() for word in LABEL_WORD.findall(label)] for value in values for label in value.split()]


def marks_other_things(found: list[list[str]], article: bool) -> bool:
    """Whether labels mark an element as no part of the article.

    Inside an article an unsure word must not stand beside a subject: ``related-posts`` marks other things, ``related-work`` a section.
    """
    return any(
        not SURE_LABELS.isdisjoint(words) or not LABELS.isdisjoint(words) and (not article or LABELS.union(PLAIN_LABELS).issuperset(words))
        for words in found
    )


def read_blocks(html: str) -> tuple[list[Block], Counter]:
    """Text blocks in page order, and how often each path of elements opens.

    Elements may be left open: an end tag closes all that is open inside its element.
    Blocks are ``skipped`` for the kind of an element around them, and ``labelled`` if
    a class or id marks other things than the article. An article inside a labelled element
    is none of these things, unless it is labelled so itself, as comments are. A path is
    a digest of the names on it, so deep pages take no more memory than flat ones.
    """
    stack: list[tuple[str, str, bool, bool, bool]] = []  # name, path, skipped, labelled, in an article
    blocks, paths, parts, at, is_open = [], Counter(), [], 0, Counter()

    def close_block() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            name, path, *rest = stack[-1] if stack else ("", "", False, False, False)
            blocks.append(Block(path, text, HEADINGS.get(name, 0), *rest))
        parts.clear()

    def close_element() -> str:
        name = stack.pop()[0]
        is_open[name] -= 1
        return name

    for found in MARKUP.finditer(html):
        parts.append(html[at : found.start()])
        at = found.end()
        closing, name, attributes = found[2], (found[3] or "").lower(), found[4]
        if not name:
            continue
        if name in INLINE:
            marked = not closing and marks_other_things(labels(attributes), bool(stack) and stack[-1][4])
            if not marked and not (closing and is_open[name]):
                continue  # does not part a block
        if name in VOID:
            if name == "br":
                parts.append(" ")
            else:
                close_block()
            continue
        close_block()
        if closing:
            while is_open[name] and close_element() != name:
                pass
            continue
        if stack and stack[-1][0] == "p" or stack and stack[-1][0] == name and name in ("li", "dt", "dd", "tr", "td", "th"):
            close_element()
        words = labels(attributes)
        _, path, skipped, labelled, article = stack[-1] if stack else ("", "", False, False, False)
        marked = marks_other_things(words, article)
        article |= name in ARTICLE
        # an article's own header holds its title
        own_header = name == "header" and article
        skipped |= name in SKIPPED and not own_header
        if name in ARTICLE:
            labelled &= marked
        elif name not in ("html", "body") and not own_header:
            labelled |= marked
        step = ".".join([name, *(word for label in words for word in label)])
        path = blake2b(f"{path}/{step}".encode("utf-8", "replace"), digest_size=8).hexdigest()
        stack.append((name, path, skipped, labelled, article))
        is_open[name] += 1
        paths[path] += 1
    parts.append(html[at:])
    close_block()
    return blocks, paths


def without_template(slots: list[Block], fixed: list[int]) -> list[Block]:
    """The blocks that are no part of the template. An article's headings stay if their section has text of its own."""
    known = np.isin(text_hashes([(b.path, b.text) for b in slots]), fixed)
    # from the end: for each level of headings, whether its section so far has own text
    kept, own = [], [False] * 7
    for block, is_known in zip(reversed(slots), reversed(known.tolist()), strict=True):
        keep = not is_known or bool(block.heading) and block.article and own[block.heading]
        if keep:
            kept.append(block)
            own = [True] * 7 if not block.heading else [True] * block.heading + own[block.heading :]
        if block.heading:
            own[block.heading :] = [False] * (7 - block.heading)
    return kept[::-1]


def text_hashes(texts: Iterable[tuple[str, str]]) -> np.ndarray:
    return pd.util.hash_array(np.array(["\n".join(key) for key in texts], object), categorize=False).view(np.int64)


def token_hashes(blocks: list[Block], paths: Counter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, count and kind (whether an element) of each token of a page."""
    texts = Counter((block.path, block.text) for block in blocks)
    hashes = np.concatenate([np.array([int(path, 16) for path in paths], np.uint64).view(np.int64), text_hashes(texts)])
    return hashes, np.array([*paths.values(), *texts.values()], np.int64), np.arange(len(hashes)) < len(paths)


def host_templates(pages: DataFrame, share: float, least_pages: int) -> DataFrame:
    """For each ``host``, the hashes of the ``fixed`` text blocks of its template.

    Classes count from ``share`` of a host's pages on, so a template is no longer than
    ``1 / share`` average pages. A host with fewer than ``least_pages`` has none, since a
    few pages can agree by chance. Copies of a page count once, since they agree in their article too.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The tokens of each page; those of elements come first."""
        for batch in batches:
            for part in slices(batch, "html", 16_000_000):
                distinct = part.select(["host", "page"]).to_pandas().drop_duplicates().index.to_numpy()
                part = part.take(pa.array(distinct))
                found = [token_hashes(*read_blocks(html)) for html in part.column("html").to_pylist()]
                yield pa.record_batch(
                    [part.column("host"), part.column("page"), pa.array([int(element.sum()) for _, _, element in found], pa.int64()),
                     pa.array([hashes.astype("<i8").tobytes() for hashes, _, _ in found], pa.binary()),
                     pa.array([counts.astype("<i4").tobytes() for _, counts, _ in found], pa.binary())],
                    names=["host", "page", "elements", "hashes", "counts"],
                )

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "hashes", 16_000_000):
                # token 0 counts the host's pages
                found = [
                    (np.append(np.frombuffer(hashes, "<i8"), 0), np.append(np.frombuffer(counts, "<i4"), 1).astype(np.int64))
                    for hashes, counts in zip(part.column("hashes").to_pylist(), part.column("counts").to_pylist(), strict=True)
                ]
                sizes = [len(hashes) for hashes, _ in found]
                token, count = (np.concatenate([x[k] for x in found]) for k in range(2))
                element = np.concatenate([np.arange(size) < n for size, n in zip(sizes, part.column("elements").to_pylist(), strict=True)])
                element[np.cumsum(sizes) - 1] = True
                host, names = pd.factorize(part.column("host").to_pandas())
                host, page = np.repeat(host, sizes), np.repeat(part.column("page").to_numpy(), sizes)
                vector = pd.util.hash_array(count * 2**40 + page).view(np.int64)
                order = np.lexsort((element, token, host))
                host, token, element = host[order], token[order], element[order]
                new = (np.diff(host, prepend=-1) != 0) | (np.diff(token, prepend=~token[:1]) != 0) | (np.diff(element, prepend=~element[:1]))
                starts = np.flatnonzero(new)
                yield pa.record_batch(
                    [pa.array(names[host[starts]], pa.string()), token[starts], element[starts],
                     np.diff(np.append(starts, len(order))), np.bitwise_xor.reduceat(vector[order], starts)],
                    schema=schema,
                )

    schema = pa.schema([
        ("host", pa.string()), ("token", pa.int64()), ("element", pa.bool_()), ("pages", pa.int64()), ("vector", pa.int64())])
    html = F.coalesce("html", F.lit(""))
    distinct = (
        pages.select("host", F.xxhash64(html).alias("page"), html.alias("html"))
        .mapInArrow(read, "host string, page long, elements long, hashes binary, counts binary")
        .dropDuplicates(["host", "page"])
    )
    counted = distinct.mapInArrow(tokens, "host string, token long, element boolean, pages long, vector long")
    counted = materialize(counted.groupBy("host", "token", "element").agg(
        F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector")))
    sizes = counted.where((F.col("token") == 0) & (F.col("pages") >= least_pages)).select("host", F.col("pages").alias("all_pages"))
    classes = (
        counted.where("token != 0").join(sizes, "host").where(F.col("pages") >= share * F.col("all_pages"))
        .groupBy("host", "vector", "pages")
        .agg(F.max("element").alias("nests"), F.collect_list(F.when(~F.col("element"), F.col("token"))).alias("texts"))
    )
    return classes.where("nests").groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("fixed"))


def extract_articles(pages: DataFrame, share: float = 0.9, least_pages: int = 10, broadcast_bytes: int = 32 << 20) -> DataFrame:
    """One row per page: ``page_id``, ``url`` and the article's ``text``.

    The article's blocks are the slots that the host's template leaves, without menus,
    adverts and the like; where a page marks an article, only slots in it count. If classes
    and ids mark all slots of a page without an article element, the template alone decides.
    Blocks are joined by an empty line.
    A null or empty page gives an empty text; pages without a host in their url share a
    template. Repeated rows stay; further columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^(?:[a-zA-Z][^:/]*:)?//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host")
    )
    templates = materialize(host_templates(pages.select("host", "html"), share, least_pages))
    size = templates.agg(F.coalesce(F.sum(F.length("host") + 8 * F.size("fixed") + 32), F.lit(0))).first()[0]
    joined = pages.join(F.broadcast(templates) if size <= broadcast_bytes else templates, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html", 16_000_000):
                texts = []
                for html, fixed in zip(part.column("html").to_pylist(), part.column("fixed").to_pylist(), strict=True):
                    blocks, _ = read_blocks(html or "")
                    slots = [block for block in blocks if not block.skipped]
                    if fixed and slots:
                        slots = without_template(slots, fixed)
                    plain = [block for block in slots if not block.labelled]
                    if plain or any(block.article for block in slots):
                        slots = plain
                    if any(block.article for block in slots):
                        slots = [block for block in slots if block.article]
                    texts.append("\n\n".join(block.text for block in slots))
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return joined.select("page_id", "url", "html", "fixed").mapInArrow(extract, "page_id long, url string, text string")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page and its length in characters."""
    found = extract_articles(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
