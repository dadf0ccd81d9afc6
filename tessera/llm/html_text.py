"""HTML extraction: main text of web pages, without what a site repeats around it.

Subtrees of every page's text are hashed and counted per host in Spark; those that recur on
many different pages of a host are the site's template and are deleted.  Elements whose name
or class says that they are page furniture go at once; a weaker hint lowers the number of
pages on which a subtree has to recur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import fresh, pages, stored

#: A tag whose quotes don't close ends at the next ``>``.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?:>|\Z)|[^>]*(?:>|\Z))""", re.S | re.X)
ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = set("script style textarea title xmp noframes iframe noembed".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text, and those that do only inside an article.
FURNITURE = set("head nav aside form script style noscript iframe svg button select textarea template dialog menu object canvas audio video map fieldset footer noframes noembed title xmp".split())
OUTSIDE = {"header"}
#: Words in class, id or role that mark furniture.
MARKS = set("""ad ads adv advert adverts advertisement advertising adsense sponsor sponsored sponsors promo promotion banner
 cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup login
 comment comments commentlist disqus respond replies sidebar menu nav navbar navigation breadcrumb breadcrumbs footer
 share sharing social related recommended widget widgets masthead toolbar pagination pager search complementary contentinfo""".split())
OUTSIDE_MARKS = {"header", "topbar"}
#: Words that say nothing beside a mark, as in "share-buttons".
PLAIN_WORDS = set("""area bar block body box button buttons col column container content entry group inner item items left link links list
 main module outer panel post posts right row section side text top bottom user view wrap wrapper""".split())
#: Elements that hold text of their own; a class alone does not make them furniture.
TEXTUAL = set("html body main article p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre".split())
COMMENTS = {"comment", "comments", "commentlist", "reply", "replies", "disqus", "respond"}
CLOSES_P = set("address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements that end an open one of the same kind, unless one of the containers given was opened since.
SIBLINGS = {"li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}
BARRIERS = {"ul": ["li"], "ol": ["li"], "menu": ["li"], "dl": ["dt"], "table": ["tr", "td", "p"], "tr": ["td"], "select": ["option"],
            "td": ["p"], "th": ["p"], "button": ["p"], "object": ["p"]}
#: Containers whose recurrence on a site shows a template; a lone paragraph's does not.
CONTAINERS = set("div section ul ol dl table nav aside header footer form center details figure".split())
BLANK = re.compile(r"\s+")


class Element:
    """An open or closed element: its name, whether it is furniture or may be, and its parts in order."""

    __slots__ = ("name", "drop", "hinted", "article", "parts")

    def __init__(self, name: str, drop: bool = False, hinted: bool = False, article: bool = False):
        self.name, self.drop, self.hinted, self.article = name, drop, hinted, article
        self.parts: list[Element | str] = []


def describe(name: str, attributes: str, inside: bool) -> tuple[bool, bool, set[str]]:
    """Whether the element is furniture, whether a word hints at it, and the words of its class, id and role.

    A class such as "ad" or "share-buttons" tells; "search-trees" only hints.
    """
    known = name in FURNITURE or name in OUTSIDE and not inside
    if not attributes.strip(" />"):
        return known, False, set()
    marks = MARKS if inside else MARKS | OUTSIDE_MARKS
    words, telling, hidden = set(), False, False
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        if key in ("class", "id", "role"):
            for token in value.split():
                parts = set(re.split(r"[^a-z]+", token)) - {""}
                words |= parts
                telling |= bool(parts & marks) and parts <= marks | PLAIN_WORDS
        hidden |= key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and "display:none" in value.replace(" ", "")
    drop = known or hidden or telling and name not in TEXTUAL
    return drop, bool(words & marks) and not drop, words


def parse(html: str) -> Element:
    """The page's element tree.  Missing end tags are supplied as browsers do; an article ends open furniture before it.

    Each open element knows the nearest open ones that a later tag could end, so time grows in line with the page.
    """
    root = Element("")
    # Open elements, each with: in an article; the outermost open furniture; the nearest open siblings and paragraph.
    stack: list[tuple[Element, bool, int, dict[str, int]]] = [(root, False, 0, {})]
    names: Counter = Counter()

    def close(depth: int) -> None:
        names.subtract(e.name for e, *_ in stack[depth:])
        del stack[depth:]

    at = 0
    while at < len(html):
        tag = MARKUP.search(html, at)
        text = html[at:tag.start() if tag else len(html)]
        if text:
            stack[-1][0].parts.append(unescape(text))
        if not tag:
            break
        at = tag.end()
        if tag["name"] is None:
            if tag[0].startswith("<![CDATA["):
                stack[-1][0].parts.append(tag[0][9:].removesuffix("]]>"))
            continue
        name = tag["name"].lower()
        if tag["end"]:
            if names[name] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0].name == name))
            continue
        kind = "p" if name in CLOSES_P else SIBLINGS.get(name)
        if kind in stack[-1][3]:
            close(stack[-1][3][kind])
        _, inside, furniture, near = stack[-1]
        drop, hinted, words = describe(name, tag["attributes"], inside)
        main = name in ("article", "main") and not words & COMMENTS
        if main and not inside:
            if furniture and stack[furniture][0].name != "head" and not any(e.name == "section" for e, *_ in stack[furniture:]):
                close(furniture)
                _, inside, furniture, near = stack[-1]
            drop = False
        element = Element(name, drop, hinted, main and not drop)
        stack[-1][0].parts.append(element)
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}\\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID:
            place = len(stack)
            if name in BARRIERS or name in SIBLINGS or name == "p":
                near = {k: i for k, i in near.items() if k not in BARRIERS.get(name, ())}
                if name == "p" or name in SIBLINGS:
                    near[SIBLINGS.get(name, "p")] = place
            stack.append((element, inside or element.article, furniture or (place if drop else 0), near))
            names[name] += 1
    return root


def mains(element: Element) -> list[Element]:
    """The outermost articles that are not within furniture."""
    found, todo = [], [element]
    while todo:
        e = todo.pop()
        if e.article:
            found.append(e)
        else:
            todo += [p for p in reversed(e.parts) if isinstance(p, Element) and not p.drop]
    return found


Subtree = tuple[bytes, int, int, bool]


def page_blocks(html: str) -> tuple[list[str], list[Subtree]]:
    """Text blocks of a page's articles, or of the whole page without one, and the subtrees that may be the site's.

    Each subtree has its hash, made from the hashes of its parts, the blocks it spans, and whether its class hints at furniture.
    """
    root = parse(html)
    blocks: list[str] = []
    trees: list[Subtree] = []
    hashes: list[bytes] = []
    inline: list[str] = []

    def close() -> None:
        text = BLANK.sub(" ", "".join(inline)).strip()
        inline.clear()
        if text:
            blocks.append(text)
            hashes.append(xxhash.xxh3_128_digest(text.encode()))

    todo: list = [(part, None) for part in reversed(mains(root) or [root])]
    while todo:
        part, start = todo.pop()
        if isinstance(part, str):
            inline.append(part)
        elif start is not None:
            if part.name not in INLINE:
                close()
            first, known = start
            if (part.name in CONTAINERS or part.hinted) and len(blocks) > first:
                hashes[known:] = [xxhash.xxh3_128_digest(b"".join([part.name.encode(), *hashes[known:]]))]
                trees.append((hashes[-1], first, len(blocks), part.hinted))
        elif not part.drop:
            if part.name not in INLINE:
                close()
            todo.append((part, (len(blocks), len(hashes))))
            todo += [(p, None) for p in reversed(part.parts)]
    close()
    return blocks, trees


def without(blocks: list[str], trees: list[Subtree], gone: set[bytes]) -> list[str]:
    """The blocks outside the subtrees that are gone."""
    depth = [0] * (len(blocks) + 1)
    for tree, start, stop, _ in trees:
        if tree in gone:
            depth[start] += 1
            depth[stop] -= 1
    return [block for block, d in zip(blocks, accumulate(depth)) if not d]


def extract_text(pages: DataFrame, min_pages: int = 10, min_hinted: int = 3) -> DataFrame:
    """``pages`` with column ``text``, the main text, in place of ``html``.

    White space within a block becomes one space and blocks are joined by line feeds.  Container
    subtrees that occur on at least ``min_pages`` pages of one host with different texts are taken
    for its template; for elements whose class hints at furniture, ``min_hinted`` pages are enough.

    Pages are read twice, so that only hashes of subtrees are stored in between.

    A null or empty page has an empty text.  Pages without a URL, or with one without a
    host, are compared with each other.  Repeated rows are extracted alike and count
    once for the template.  An existing column ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]
    host, page, gone = fresh(pages, "host"), fresh(pages, "page"), fresh(pages, "gone")
    site = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    located = pages.select(*kept, "html", site.alias(host), F.xxhash64("html").alias(page))

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for site, page, html in zip(*(batch.column(i) for i in range(3))):
                blocks, trees = page_blocks(html.as_py() or "")
                if trees:
                    content = xxhash.xxh3_64_intdigest("\n".join(blocks).encode()) - 2**63
                    rows += [(site.as_py(), page.as_py(), content, tree, hinted) for tree, _, _, hinted in trees]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()))],
                                      ["host", "page", "content", "tree", "hinted"])

    found = stored(located.select(host, page, "html").mapInArrow(
        hash_subtrees, "host string, page long, content long, tree binary, hinted boolean"), "page-subtrees")
    template = (found.groupBy("host", "tree", "content").agg(F.max("hinted").alias("hinted"))
                .groupBy("host", "tree").agg(F.count("*").alias("n"), F.max("hinted").alias("hinted"))
                .filter((F.col("n") >= min_pages) | F.col("hinted") & (F.col("n") >= min_hinted)))
    hits = (found.select("host", "page", "tree").distinct().join(template.select("host", "tree"), ["host", "tree"])
            .groupBy(F.col("host").alias(host), F.col("page").alias(page)).agg(F.collect_list("tree").alias(gone)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = ["\n".join(without(*page_blocks(html.as_py() or ""), set(trees.as_py() or ())))
                         for html, trees in zip(part.column("html"), part.column(gone))]
                yield pa.record_batch([*map(part.column, kept), pa.array(texts, pa.string())], [*kept, "text"])

    # Stored, so that a site without a template needs no exchange of its pages.
    joined = located.join(stored(hits, "site-templates"), [host, page], "left").select(*kept, "html", gone)
    return joined.mapInArrow(read, pages.select(*kept).withColumn("text", F.lit("")).schema)


def page_texts(spark, root: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    return extract_text(pages(spark, root)).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
