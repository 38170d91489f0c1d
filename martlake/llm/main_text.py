"""Main text of web pages by the distribution of text over lines.

Markup turns into lines, one per block of text.  Menus, adverts, forms and the
like count as empty lines.  The text length summed over a sliding window of
lines surges where the article begins and dives where it ends; the lines
between are the main text.  An ``<article>`` or ``<main>`` is a hint, which a
longer text elsewhere on the page overrules.
"""

from __future__ import annotations

import html
import re
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martlake.sources.extracts import read_extract

WINDOW = 3
# Characters in a window of lines that mark a surge.
SURGE = 120
COMMENTS = 1.0

_RAW = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|iframe|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
                  r"|<(svg|object|select|noscript|template)(?=[\s/>])(?:[^<>]*/>|.*?</\2\s*>)"
                  r"|<!\[CDATA\[|\]\]>|<[!?][^>]*>")
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+>|[^>]*>)""")
_NAMES = re.compile(r"""(?is)\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")

BLOCKS = frozenset("""address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table
tbody tfoot thead title tr ul""".split())
CELLS = frozenset(("td", "th"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ASIDE_TAGS = frozenset("head nav footer aside form menu dialog button".split())
# Words in class, id or role that mark a part of the page which isn't the article.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
ASIDE_NAMES = COMMENT_NAMES | frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs
consent contentinfo cookie cookies footer gdpr header login masthead menu modal nav navbar navigation newsletter
notice notification overlay pagination popup promo promotion recommended related search share sharing sidebar signup
social sponsor sponsored subscribe toolbar widget""".split())
# A name with one of these tells how a page is set up, such as has-sidebar or comments-closed.
STATE_NAMES = frozenset("has with without no not is closed open enabled disabled hidden visible show hide".split())
# A header of one of these is the article's own.
ARTICLE_NAMES = frozenset("entry post article story content page".split())


def _aside_share(attributes: str, in_article: bool) -> float | None:
    """How much of the page's text an element may hold and still be an aside by its names; None if they mark none.

    Comments, often longer than the article, aren't part of that text and may have any length.
    """
    found = []
    if "=" in attributes:
        for name in " ".join("".join(m) for m in _NAMES.findall(attributes)).split():
            parts = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())) - {""}
            marks = parts & ASIDE_NAMES
            if marks == {"header"} and (in_article or parts & ARTICLE_NAMES) or parts & STATE_NAMES:
                continue
            if marks:
                found.append(COMMENTS if marks & COMMENT_NAMES else 0.9 if len(parts) == 1 else 0.5)
    return max(found, default=None)


def page_lines(page: str) -> list[tuple[str, bool, float]]:
    """A line for each block with text: the text (empty if it isn't content),
    whether it lies in an article, and the share of its characters in links."""
    page = _RAW.sub(" ", page)
    # Pieces of text with whether they are linked and the named elements around them, by line.
    lines: list[tuple[list[tuple[str, bool, tuple[int, ...]]], bool, bool]] = []
    held: list[tuple[str, bool, tuple[int, ...]]] = []
    skipped = False
    open_tags: list[tuple[str, bool, bool]] = []
    named: tuple[int, ...] = ()
    shares: list[float] = []
    sizes: list[int] = []
    asides = articles = links = whole = 0

    def flush() -> None:
        nonlocal skipped, held
        if held or skipped:
            lines.append((held, skipped, articles > 0))
        held, skipped = [], False

    def add(text: str) -> None:
        nonlocal skipped, whole
        if asides:
            skipped = skipped or not text.isspace()
        else:
            held.append((text, links > 0, named))
            whole += len(text)
            for i in named:
                sizes[i] += len(text)

    at = 0
    for m in _TAG.finditer(page):
        if m.start() > at:
            add(page[at: m.start()])
        at = m.end()
        closing, tag = m[1], m[2].lower()
        if tag in BLOCKS:
            flush()
        elif tag in CELLS:
            add(" ")
        if tag in VOID:
            continue
        if not closing:
            if tag == "body":  # ends a head that was left open
                open_tags, asides, named = [], 0, ()
            aside = tag in ASIDE_TAGS or tag == "header" and not articles
            share = None if aside or tag in ("html", "body", "article", "main") else _aside_share(m[3], articles > 0)
            aside = aside or share == COMMENTS
            if share is not None and not aside:
                named += (len(shares),)
                shares.append(share)
                sizes.append(0)
            open_tags.append((tag, aside, share is not None and not aside))
            asides, articles, links = asides + aside, articles + (tag in ("article", "main")), links + (tag == "a")
        elif any(tag == t for t, _, _ in reversed(open_tags)):
            while True:  # also closes what was left open inside
                t, aside, has_name = open_tags.pop()
                asides, articles, links = asides - aside, articles - (t in ("article", "main")), links - (t == "a")
                named = named[:-1] if has_name else named
                if t == tag:
                    break
    add(page[at:])
    flush()

    dropped = {i for i, (size, share) in enumerate(zip(sizes, shares)) if size <= share * whole}
    out = []
    for pieces, empty, inside in lines:
        kept = [(text, linked) for text, linked, around in pieces if dropped.isdisjoint(around)]
        text = " ".join(html.unescape("".join(text for text, _ in kept)).split())
        if text or empty or any(not text.isspace() for text, _, around in pieces if not dropped.isdisjoint(around)):
            out.append((text, inside, sum(len(text) for text, linked in kept if linked) / max(1, len(text))))
    return out


def stretches(texts: list[str]) -> list[list[str]]:
    """Runs of lines without a whole window of empty ones; the empty lines are left out."""
    found: list[list[str]] = []
    empty = WINDOW
    for text in texts:
        if text:
            if empty >= WINDOW:
                found.append([])
            found[-1].append(text)
        empty = 0 if text else empty + 1
    return found


def surges(texts: list[str]) -> bool:
    """Whether some window of lines has ``SURGE`` characters or more."""
    sizes = [len(t) for t in texts]
    return any(sum(sizes[i: i + WINDOW]) >= SURGE for i in range(len(sizes)))


def main_text(page: str) -> str:
    """The main text, one line per block; empty if the page has none.

    Text ends where a whole window of lines is empty, and where an
    ``<article>`` or ``<main>`` begins or ends; outside of these, lines of links
    count as empty.  The main text goes from the first stretch with a surge to
    the last one, with all short stretches between; a page without a surge gives
    its longest stretch.  Articles are the whole main text, short or long, unless
    a stretch outside of them surges and is longer than all of them together.
    """
    found: list[tuple[bool, list[str]]] = []
    for inside, part in groupby(page_lines(page), key=lambda line: line[1]):
        if inside:
            found.append((True, [text for text, _, _ in part if text]))
        else:
            found += [(False, texts) for texts in stretches([text if share < 0.6 else "" for text, _, share in part])]
    size = [sum(map(len, texts)) for _, texts in found]
    surging = [i for i, (_, texts) in enumerate(found) if surges(texts)]
    marked = sum(n for n, (inside, _) in zip(size, found) if inside)
    if marked and all(found[i][0] or size[i] <= marked for i in surging):
        kept = [texts for inside, texts in found if inside]
    elif found:
        surging = surging or [size.index(max(size))]
        kept = [texts for _, texts in found[surging[0]: surging[-1] + 1]]
    else:
        kept = []
    return "\n".join(text for texts in kept for text in texts)


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(p) if isinstance(p, str) else "" for p in pages], dtype=object)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` to every row; NULL and empty pages have an empty text.

    Columns of these two names are replaced.
    """
    return (pages.withColumn("text", _main_texts(pages[f"`{html_column}`"]))
            .withColumn("n_chars", F.length("text").cast("long")))


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder."""
    pages = read_extract(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
