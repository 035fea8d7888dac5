"""The main text of web pages by tag-path ratios.

The text of a page is gathered by its root-to-leaf tag paths. A path scores high if its nodes hold much text and much
punctuation, as running text does and menus do not. Scores are smoothed over neighbouring text in page order, both ratios
are fused, and paths above a threshold hold the content. A block that is mostly links has a path of its own, which ends in the
link and never scores. The article is the smallest element around all content nodes, without the other blocks that are mostly
links, and without the parts that its markup names as something else (menus, notices, adverts, forms, comments and the like). A
name does not count if the element holds most of the page's content. What an article element holds is never judged by its links.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<!\[CDATA\[|\]\]>|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:\"[^\"<]*\"|'[^'<]*'|[^'\"<>])*)>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
#: A start tag that ends its element at once; in <a href=/> the slash is a value.
_CLOSED = re.compile(r"""(?:^|[\s"'])/$""")
_PUNCTUATION = re.compile(r"[.,;:!?、。，！？…]")

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not break a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr label img".split()
)
#: Elements that are never part of an article.
OTHER = frozenset(
    "head nav footer aside form script style noscript template button select option input textarea iframe object svg "
    "canvas menu dialog audio video".split()
)
#: Words in class, id and role that name such parts.
OTHER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside widget footer header masthead cookie cookies consent notice notices alert popup "
    "modal overlay newsletter subscribe signup login search share sharing social related recommended comment comments "
    "disqus replies respond pagination pager toolbar complementary contentinfo dialog disclaimer gdpr form".split()
)
#: Words that say where such a part is, as in site-footer. With any other word a name says something else, as has-sidebar does.
PLACES = frozenset("site page main top bottom left right primary secondary global".split())
#: Names of parts that hold running text of their own, so that much content does not speak against the name.
REPLIES = frozenset("comment comments disqus replies respond".split())
#: A start tag that ends an open element of the same kind.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
#: Whether an element's text counts, is left out for a name, or is never shown as part of an article.
SHOWN, NAMED, HIDDEN = range(3)
SMOOTHING = (0.25, 0.5, 0.25)
THRESHOLD = 0.25
#: As in browsers, elements nested deeper than this count as part of the last one above.
MOST_DEPTH = 512
#: A block with more than this share of its letters in links is mostly links; its tag path ends in LINK.
MOST_LINKED = 0.5
LINK = "a"


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in reversed(list(_ATTRIBUTE.finditer(text)))}


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden", "").strip().lower() == "true":
        return True
    return bool(_NOT_SHOWN.search(attributes.get("style", "")))


def _other_names(attributes: dict[str, str]) -> set[str]:
    """The words by which an element is named as no part of an article."""
    found = set(re.split(r"[^a-z]+", attributes.get("aria-label", "").lower())) & OTHER_NAMES
    for token in " ".join(attributes.get(a, "") for a in ("class", "id", "role")).split():
        words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", token).lower())) - {""}
        if words <= OTHER_NAMES | PLACES:
            found |= words & OTHER_NAMES
    return found


def text_blocks(page: str, overruled: frozenset[int] = frozenset()) -> tuple[list[tuple[tuple[int, ...], str, str]], frozenset[int]]:
    """The blocks of text of a page, in order: the numbers of the elements around it, its tag path, its text.

    Also returns the numbers of the elements that hold most of the page's letters and were left out for their names. The names
    of the elements in `overruled` do not count.
    """
    blocks: list[tuple[tuple[int, ...], str, str]] = []
    stack: list[tuple[str, int, int]] = []
    pending: list[str] = []
    before: dict[int, int] = {}
    inside: dict[int, int] = {}
    opened: Counter[str] = Counter()
    places: dict[tuple[int, bool], tuple[tuple[int, ...], str]] = {}
    number = at = letters = linked = 0

    def read(end: int) -> None:
        nonlocal letters, linked
        left_out = stack[-1][2] if stack else SHOWN
        if left_out != HIDDEN:
            letters += len(page[at:end].strip())
        if left_out == SHOWN:
            pending.append(page[at:end])
            if opened[LINK]:
                linked += sum(map(len, pending[-1].split()))

    def close(k: int) -> None:
        for name, n, _ in stack[k:]:
            opened[name] -= 1
            if n in before:
                inside[n] = letters - before[n]
        del stack[k:]

    def flush() -> None:
        nonlocal linked
        if stack and stack[-1][2]:
            return
        raw = "".join(pending)
        text = " ".join(html.unescape(raw).split())
        pending.clear()
        if text:
            is_linked = linked > MOST_LINKED * sum(map(len, raw.split()))
            key = (stack[min(len(stack), MOST_DEPTH) - 1][1] if stack else -1, is_linked)
            if key not in places:
                around = [e for e in stack[:MOST_DEPTH] if e[0] not in INLINE]
                places[key] = tuple(e[1] for e in around), "/".join([e[0] for e in around] + [LINK] * is_linked)
            blocks.append((*places[key], text))
        linked = 0

    for mark in _MARKUP.finditer(page):
        read(mark.start())
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        if mark[2] and opened[tag]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    close(k)
                    break
        elif not mark[2] and tag not in VOID and not _CLOSED.search(mark[4][-2:]):
            if tag in CLOSES_ITSELF:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == tag:
                        close(k)
                        break
                    if stack[k][0] not in INLINE:
                        break
            left_out = stack[-1][2] if stack else SHOWN
            if left_out != HIDDEN:
                attributes = _attributes(mark[4]) if mark[4] else {}
                if tag in OTHER or (tag == "header" and not any(e[0] in ("article", "main") for e in stack)):
                    left_out = HIDDEN
                elif attributes and tag not in ("html", "body"):
                    if _is_hidden(attributes):
                        left_out = HIDDEN
                    elif tag not in ("article", "main") and number not in overruled and (names := _other_names(attributes)):
                        left_out = NAMED
                        if not names & REPLIES:
                            before[number] = letters
            stack.append((tag, number, left_out))
            opened[tag] += 1
            number += 1
    read(len(page))
    while stack and stack[-1][2]:
        close(len(stack) - 1)
    flush()
    close(0)
    return blocks, frozenset(n for n, size in inside.items() if 2 * size > letters)


def _is_links(path: str) -> bool:
    """Whether a tag path is that of blocks that are mostly links, outside an article element."""
    return f"/{path}".endswith(f"/{LINK}") and "/article/" not in f"/{path}/"


def _smooth(values: list[float]) -> list[float]:
    left, mid, right = SMOOTHING
    return [
        left * values[max(0, i - 1)] + mid * v + right * values[min(len(values) - 1, i + 1)] for i, v in enumerate(values)
    ]


def _content(blocks: list[tuple[tuple[int, ...], str, str]]) -> list[tuple[tuple[int, ...], str, str]]:
    """The blocks whose tag paths score as running text; if all are mostly links, these are judged like others."""
    if not blocks:
        return []
    nodes: dict[str, int] = defaultdict(int)
    letters: dict[str, int] = defaultdict(int)
    marks: dict[str, int] = defaultdict(int)
    for _, path, text in blocks:
        nodes[path] += 1
        letters[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
    by_text = _smooth([letters[path] / nodes[path] for _, path, _ in blocks])
    by_marks = _smooth([(1 + marks[path]) / nodes[path] for _, path, _ in blocks])
    judged = [not _is_links(path) for _, path, _ in blocks]
    if not any(judged):
        judged = [True] * len(blocks)
    fused = [(a * b) ** 0.5 if own else 0.0 for a, b, own in zip(by_text, by_marks, judged)]
    best: dict[str, float] = defaultdict(float)
    for (_, path, _), score in zip(blocks, fused):
        best[path] = max(best[path], score)
    least = THRESHOLD * max(fused)
    return [block for block in blocks if best[block[1]] >= least]


def _overruled(page: str, named: frozenset[int]) -> frozenset[int]:
    """Of the elements in `named`, those that hold most of the page's content, or of its article if the markup names one."""
    blocks, _ = text_blocks(page, named)
    content = _content([block for block in blocks if {"article", "main"} & set(block[1].split("/"))] or blocks)
    letters = sum(len(text) for _, _, text in content)
    return frozenset(n for n in named if 2 * sum(len(text) for elements, _, text in content if n in elements) > letters)


def main_text(page: str | None) -> str:
    """The article of a page as one line of text; empty if there is none.

    Character references are decoded, white space is turned into single spaces, and blocks are joined in page order.
    """
    page = page or ""
    blocks, named = text_blocks(page)
    if named and (overruled := _overruled(page, named)):
        blocks, _ = text_blocks(page, overruled)
    if not blocks:
        return ""
    content = _content(blocks)
    around = list(dict.fromkeys(elements for elements, _, _ in content))
    chosen = {path for _, path, _ in content}
    shared = 0
    while all(len(e) > shared and e[shared] == around[0][shared] for e in around):
        shared += 1
    for elements, path in dict.fromkeys((elements, path) for elements, path, _ in blocks):
        tags = path.split("/")
        if elements[:shared] == around[0][:shared] and "article" in tags[:shared]:
            shared = tags.index("article") + 1
            break
    inside = [(path, text) for elements, path, text in blocks if elements[:shared] == around[0][:shared]]
    return " ".join(text for path, text in inside if path in chosen or not _is_links(path))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            texts = [main_text(page) for page in rows.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text, n_chars (code points).

    `pages` needs page_id, url and html; other columns are ignored. A null or empty page, and one without an article, has an
    empty text. Every input row gives one row; an empty table gives none.
    """
    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )
