"""Main text of web pages, by deducing each host's page template.

Pages of one host are made from a template, so its parts occur together. For
every element (by its path of tags and classes) and every text block of a host,
the counts over all pages form an occurrence vector. Elements and texts with
the same vector are one equivalence class. A class is valid when enough pages
have it and it contains markup; valid classes nest inside the class of the page
body, and their texts (notices, labels, credits) belong to the template. What
is left in the template's main slot, the element that holds most of the host's
text, is the page's own text. Names of elements and classes only break ties
between nested slots and mark furniture inside the main one.

Copies of a page count as one page, since their own text occurs together too.
Vectors are compared by fingerprints, sums of one hash per page, so a host with
any number of pages is reduced by map-side sums and never gathered.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stormcast.llm.storage import stored
from stormcast.llm.words import mix64
from stormcast.operators.sizing import broadcast_if_small

# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
# Elements that a start tag of the same name closes.
SELF_CLOSING = frozenset("p li dd dt tr td th".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Names of elements, classes and ids that hold something else than the page's own text.
FURNITURE = frozenset("""ad ads advert advertisement alert aside banner breadcrumb breadcrumbs button comment comments
    consent cookie cookies dialog disclaimer discussion footer form header menu menubar modal nav navbar navigation
    newsletter notice notices notification popup promo promoted related replies respond share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget widgets""".split())
# Names of elements, classes and ids that hold the page's own text.
MAIN = frozenset("article main content post entry story".split())

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|select|iframe)\b
    .*?(?:</\1\s*>|\Z)|<!\[CDATA\[|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
                     re.I | re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"
_VECTOR_BITS = 40


def _label(tag: str, attributes: str) -> str:
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if attributes else ""
    return ".".join([tag, *names.split()])


def page_blocks(page: str | None) -> tuple[list[tuple[str, str]], Counter]:
    """Text blocks with the path of the elements around them, and how often each path is opened."""
    blocks, opened, stack, text, at = [], Counter(), [], [], 0

    def end_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            blocks.append(("/".join(stack), words))
        text.clear()

    page = page or ""
    for found in _MARKUP.finditer(page):
        text.append(page[at:found.start()])
        at = found.end()
        if not found[3]:
            continue
        tag = found[3].lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        end_block()
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].split(".")[0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in VOID:
            if tag in SELF_CLOSING and stack and stack[-1].split(".")[0] == tag:
                stack.pop()
            stack.append(_label(tag, found[4]))
            opened["/".join(stack)] += 1
    text.append(page[at:])
    end_block()
    return blocks, opened


_SEEN_LABELS: dict[str, set[str]] = {}


def _names(label: str) -> set[str]:
    if label not in _SEEN_LABELS:
        if len(_SEEN_LABELS) >= 1 << 14:
            _SEEN_LABELS.clear()
        _SEEN_LABELS[label] = {part for name in label.split(".") for part in (name, *re.split("[-_]+", name))}
    return _SEEN_LABELS[label]


def _own_text(path: str, main: str | None) -> bool:
    """Whether a block at ``path`` is inside the main element, if there is one, and outside furniture."""
    inside = main is not None
    if inside:
        if path != main and not path.startswith(main + "/"):
            return False
        path = path[len(main) + 1:]
    for label in path.split("/"):
        # A plain <header> inside the main element is the article's own heading.
        if label and not (inside and label == "header") and _names(label) & FURNITURE:
            return False
        inside = inside or _is_main(label)
    return True


def _is_main(path: str) -> bool:
    return not MAIN.isdisjoint(path.rpartition("/")[2].split("."))


def _text_key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _main_text(blocks: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """What the names of elements alone tell to be the page's own text; all blocks if they tell nothing."""
    free = [block for block in blocks if _own_text(block[0], None)] or blocks
    inside = [block for block in free if any(_names(label) & MAIN for label in block[0].split("/"))]
    size = lambda chosen: sum(len(text) for _, text in chosen)
    return inside if 2 * size(inside) >= size(free) else free


def slot_sizes(blocks: list[tuple[str, str]], opened: Counter) -> dict[str, int]:
    """Characters of text in the page as a whole (path "") and in each element that can be the main one.

    Such an element is opened once and contains other elements or is named as
    the main one. Text in elements named as furniture counts only if the page
    has no other.
    """
    sizes = Counter()
    for path, text in [block for block in blocks if _own_text(block[0], None)] or blocks:
        sizes[path] += len(text)
    total = Counter()
    for path, size in sizes.items():
        while path:
            total[path] += size
            path = path.rpartition("/")[0]
    around = {path.rpartition("/")[0] for path in opened}
    return {"": sum(sizes.values())} | {path: size for path, size in total.items() if opened[path] == 1
                                        and (path in around or _is_main(path))}


def page_tokens(pages: DataFrame) -> DataFrame:
    """One row per host and main text: ``host``, ``content`` (hash of that text) and the page's tokens.

    ``pages`` hold ``host`` and ``html``. Copies of a page count once, also if
    something around their main text differs: what only copies share is their
    own text, not the template's. Tokens are elements' paths and blocks' texts,
    as ``tokens`` (hashes), ``counts``, ``paths`` (null for a text) and ``sizes``
    (what ``slot_sizes`` gives, else null). The path "" stands for the page.
    """
    def parse(batches):
        for batch in batches:
            contents, found = [], []
            for page in batch.column(1).to_pylist():
                blocks, opened = page_blocks(page)
                contents.append(_text_key("\n".join(text for _, text in _main_text(blocks))))
                texts = Counter(_text_key(text) for _, text in blocks)
                sizes = slot_sizes(blocks, opened)
                found.append([(_text_key(path), n, path, sizes.get(path)) for path, n in (("", 1), *opened.items())]
                             + [(key, n, None, None) for key, n in texts.items()])
            ends = pa.array(np.append(0, np.cumsum([len(x) for x in found])).astype(np.int32))
            tokens, counts, paths, sizes = zip(*(x for page in found for x in page)) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(contents, pa.int64()),
                 *[pa.ListArray.from_arrays(ends, pa.array(values, kind)) for values, kind in (
                     (tokens, pa.int64()), (counts, pa.int32()), (paths, pa.string()), (sizes, pa.int64()))]],
                names=["host", "content", "tokens", "counts", "paths", "sizes"])

    return (pages.select("host", "html").mapInArrow(
        parse, "host string, content long, tokens array<long>, counts array<int>, paths array<string>, sizes array<long>")
        .dropDuplicates(["host", "content"]))


def occurrence_vectors(pages: DataFrame) -> DataFrame:
    """Per host and token: fingerprint of its counts over the pages that ``page_tokens`` gives.

    Returns ``host``, ``token``, ``path``, ``pages``, ``slots`` (pages whose main element
    it can be), ``size`` (characters in it on those pages) and ``vector``.
    """
    def count(batches):
        for batch in batches:
            sums: dict[tuple, list[int]] = {}
            for host, place, tokens, counts, paths, sizes in zip(*(column.to_pylist() for column in batch.columns)):
                numbers = np.array(counts, np.uint64) + np.uint64(place & (1 << 64) - 1)
                marks = (mix64(mix64(numbers)) >> np.uint64(64 - _VECTOR_BITS)).tolist()
                for token, path, size, mark in zip(tokens, paths, sizes, marks):
                    total = sums.setdefault((host, token, path), [0, 0, 0, 0])
                    total[0] += 1
                    total[1] += size is not None
                    total[2] += size or 0
                    total[3] += mark
            if sums:
                hosts, tokens, paths = zip(*sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hosts, pa.string()), pa.array(tokens, pa.int64()), pa.array(paths, pa.string()),
                     *[pa.array(x, pa.int64()) for x in zip(*sums.values())]],
                    names=["host", "token", "path", "pages", "slots", "size", "vector"])

    return (pages.select("host", "content", "tokens", "counts", "paths", "sizes")
            .mapInArrow(count, "host string, token long, path string, pages long, slots long, size long, vector long")
            .groupBy("host", "token", "path")
            .agg(*[F.sum(name).alias(name) for name in ("pages", "slots", "size")],
                 F.sum(F.col("vector").cast("decimal(28,0)")).alias("vector")))


def host_templates(vectors: DataFrame, least_pages: int = 10) -> DataFrame:
    """Per host: ``main`` (path of the element that holds the text, null if none) and ``fixed`` (keys of template texts).

    The main element is a slot of the template: it occurs once on half or more
    of the host's pages and holds half or more of all their text. Of several
    such elements, one inside the other, one named as the main element is
    taken first, then the deepest. A text is the template's when at least
    ``least_pages`` pages have it and some element has the same vector.
    """
    tags, texts = vectors.where("path is not null"), vectors.where("path is null")
    hosts = tags.where("path = ''").select("host", F.col("pages").alias("all"), F.col("size").alias("text"))
    named = F.exists(F.split(F.element_at(F.split("path", "/"), -1), r"\."), lambda name: name.isin(*sorted(MAIN)))
    main = (tags.where("slots > 0 and path != ''").join(broadcast_if_small(hosts), "host")
            .where("2 * slots >= all and 2 * size >= text")
            .groupBy("host").agg(F.max_by("path", F.struct(named, F.length("path"), "path")).alias("main")))
    fixed = (texts.where(F.col("pages") >= least_pages).join(tags.where("path != ''"), ["host", "vector"], "left_semi")
             .groupBy("host").agg(F.collect_set("token").alias("fixed")))
    return main.join(fixed, "host", "full")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 least_pages: int = 10) -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col``, ``text`` and ``n_chars``.

    Blocks are in page order, joined by a newline, with character references
    decoded and white space inside a block as one space. Null and empty pages,
    and pages without text of their own, give an empty text. Pages without a
    valid URL share a template. Repeated rows each give their result; other
    columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), _HOST, 1))
    pages = pages.select(F.col(id_col).alias("key"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         host.alias("host"))
    vectors = stored(occurrence_vectors(page_tokens(pages)))  # read four times below; parsing the pages is the costly part
    templates = stored(host_templates(vectors, least_pages))

    def extract(batches):
        for batch in batches:
            texts = []
            for page, main, fixed in zip(*(batch.column(name).to_pylist() for name in ("html", "main", "fixed"))):
                blocks, opened = page_blocks(page)
                main, fixed = main if opened[main] == 1 else None, set(fixed or ())
                texts.append("\n".join(text for path, text in blocks
                                       if _own_text(path, main) and not (fixed and _text_key(text) in fixed)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["key", "url", "text", "n_chars"])

    kind = pages.schema["key"].dataType.simpleString()
    return (pages.join(broadcast_if_small(templates), "host", "left").select("key", "url", "html", "main", "fixed")
            .mapInArrow(extract, f"key {kind}, url string, text string, n_chars long")
            .withColumnsRenamed({"key": id_col, "url": url_col}))
