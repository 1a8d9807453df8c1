"""Main text of web pages by two passes of rules over their blocks.

A page falls into blocks at block-level tags.  The first pass decides blocks
that speak for themselves: those inside navigation, headers, footers, asides,
forms and the like, or within elements named as adverts, comments, notices or
sidebars, are boilerplate, as are blocks made of links; long blocks with
enough common words are text.  Names are compared as whole words of a class, id
or role, and a name doesn't count on an element around the article, nor on one
around everything that could be text.  The second pass gives each short block that is
still open the label of the nearest decided blocks around it.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm.divergence import COMMON_WORDS
from glowgrid.llm.tables import unused, with_columns
from glowgrid.sources.tables import table

TOKENS = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|svg|title|iframe)\b[^>]*>.*?(?:</\1\s*>|$)"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>", re.S | re.I)
INLINE = set("a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
             "time tt u var wbr del".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = set("nav header footer aside form menu button dialog head".split())
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAMED = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disclaimer|footer|header|menu|nav|navbar|"
                   r"navigation|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget")
#: Words that only say where or how such an element stands, as in "site-footer" or "sidebar-left".
BESIDE_NAME = set("site main top bottom left right global primary secondary list container wrapper area block box bar links".split())
COMMON = {w for words in COMMON_WORDS.values() for w in words} | {"la", "de", "en", "un"}
LONG_CHARS = 70
COMMON_SHARE = 0.12
LINK_SHARE = 0.4


def is_named(attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role names something beside the article; an article's own header belongs to it."""
    for match in NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            parts = [x for x in re.split("[-_]+", name) if x and x not in BESIDE_NAME]
            if parts and all(NAMED.fullmatch(x) and not (in_article and x == "header") for x in parts):
                return True
    return False


def blocks(page: str) -> list[list]:
    """Text, linked characters, whether it is outside the article, and whether it is a heading, for each block in order."""
    found: list[list] = []
    # of each open element: tag, whether the tag and whether its name sets it apart, and its place in articles
    open_tags: list[tuple[str, bool, bool, int | None]] = []
    # named elements by number, each with the number of the next one around it; 0 stands for the page
    around, named = [0], 0
    # tag, innermost named element and characters of each article and main element
    articles: list[list] = []
    in_article = size = 0
    text: list[str] = []
    linked, in_link, heading, outside = 0, 0, False, 0

    def close() -> None:
        nonlocal text, linked, size
        content = " ".join(html.unescape("".join(text)).split())
        if content:
            found.append([content, linked, outside > 0, heading, named])
            size += 0 if outside else len(content)
        text, linked = [], 0

    def leave(k: int) -> None:
        nonlocal outside, named, in_article
        for tag, apart, by_name, article in reversed(open_tags[k:]):
            outside -= apart
            named = around[named] if by_name else named
            in_article -= tag == "article"
            if article is not None:
                articles[article][2] += size
        del open_tags[k:]

    at = 0
    for match in TOKENS.finditer(page):
        piece = page[at:match.start()]
        at = match.end()
        text.append(piece)
        linked += len(piece) if in_link else 0
        name = (match[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
            heading = not match[2] and re.fullmatch("h[1-6]", name) is not None
        if match[2]:
            if name == "a":
                in_link = max(0, in_link - 1)
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == name:
                    leave(k)
                    break
        elif name == "a":
            in_link = 1
        elif name not in EMPTY and name not in INLINE and name != "p":
            apart = name in OUTSIDE and not (name == "header" and in_article)
            by_name = not apart and name not in ("html", "body", "article", "main") and is_named(match[4], in_article > 0)
            if by_name:
                around.append(named)
                named = len(around) - 1
            article = None
            if name in ("article", "main"):
                article = len(articles)
                articles.append([name, named, -size])
            in_article += name == "article"
            open_tags.append((name, apart, by_name, article))
            outside += apart
    text.append(page[at:])
    close()
    leave(0)

    # the longest main element and the longest article are the page's own, unless that article is a mere teaser beside longer text
    holders = {0}
    for kind in ("main", "article"):
        _, holder, chars = max((x for x in articles if x[0] == kind), key=lambda x: x[2], default=("", 0, 0))
        if kind == "main" or 2 * chars > sum(len(x[0]) for x in found if not x[2] and x[4] in holders):
            while holder:
                holders.add(holder)
                holder = around[holder]
    depth = [0] * len(around)
    for k in range(1, len(around)):
        depth[k] = 0 if k in holders else depth[around[k]] + 1
    least = min((depth[x[4]] for x in found if not x[2] and x[1] <= LINK_SHARE * len(x[0])), default=0)
    return [[content, linked, apart or depth[inner] > least, heading] for content, linked, apart, heading, inner in found]


def main_text(page: str) -> str:
    """The article's blocks in page order, joined by one space."""
    found = blocks(page)
    labels: list[bool | None] = []
    for content, linked, outside, heading in found:
        words = [w.strip(".,;:!?()*#$%&|").lower() for w in content.split(" ")]
        common = sum(w in COMMON for w in words) / len(words)
        if outside or linked > LINK_SHARE * len(content):
            labels.append(False)
        elif len(content) >= LONG_CHARS and common >= COMMON_SHARE:
            labels.append(True)
        else:
            labels.append(None)
    # what the page's frame says tells nothing about the blocks beside it
    decided = [k for k, x in enumerate(labels) if x is not None and not found[k][2]]
    kept, after = [], 0
    for k, label in enumerate(labels):
        while after < len(decided) and decided[after] < k:
            after += 1
        if label is None:
            near = [labels[decided[j]] for j in (after - 1, after) if 0 <= j < len(decided)]
            # inside the body, a text neighbour on either side is enough
            label = any(near) if near else True
        if label:
            kept.append(found[k][0])
    return " ".join(kept)


def extract(pages: DataFrame, page: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of every whole page; null and empty pages give an empty text."""
    return with_columns(pages, f"`{unused(pages, name)}` string", lambda batch: [
        pa.array([main_text(x or "") for x in batch.column(page).to_pylist()], pa.string())])


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    found = extract(table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
