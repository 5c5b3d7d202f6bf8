"""Main text of web pages by rules over blocks.

A page is read as a row of blocks: the text between tags that start a new paragraph.
Parts that are never article text (scripts, menus, forms, ...) are left out by their
tag or by a class, id or role that names such a part. The rest is classified in two passes:

1. A block with many links is boilerplate. A long one with enough stop words is
   article text; stop words show running text, which lists of terms lack.
2. Blocks that the first pass leaves open, mostly short ones such as headings, take
   the label of the nearest decided block; between two that are equally near, the
   article's. Where nothing is decided, all stay.

White space in a block becomes one space, and blocks are joined by line breaks. Null
html counts as empty and gives empty text. Nothing is cut short.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.llm.code import share_code

LONG_BLOCK = 70
STOP_WORD_SHARE = 0.1
LINK_SHARE = 0.4

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about all an and are as at be been but by can for from had has have he her his i if in into is it its more not of on one
or our she so some than that the their them there they this to was we were what when which who will with would you
aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer es für hat ich im ist mit nach
nicht noch nur oder sich sie sind über um und von vor war wie wird zu zum zur
au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous ou où par pas plus pour qu que qui
sa se ses son sur un une vous
al como con del el ella era esta este ha hay la las lo los más me mi muy no o para pero por se ser si sin sobre son su sus
también una uno y ya
""".split())

#: Elements whose content is no article text, and those whose content isn't markup.
LEFT_OUT = frozenset("head nav header footer aside form button select iframe svg object canvas template noscript menu dialog audio video map".split())
RAW = ("script", "style", "textarea", "title")
#: Elements without an end tag, which never hold text.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others start a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img br".split())
#: Elements whose end tag may be missing, and the elements whose start then ends them.
_ROWS = frozenset("tr tbody thead tfoot".split())
ENDED_BY = {
    "p": _ROWS | frozenset("""address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table td th ul""".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "td": _ROWS | {"td", "th"}, "th": _ROWS | {"td", "th"}, "tr": _ROWS,
    "thead": _ROWS - {"tr"}, "tbody": _ROWS - {"tr"}, "tfoot": _ROWS - {"tr"},
}
#: A class, id or role made up of these words only names a part of the page outside the article.
PARTS = frozenset("""
ad ads advert advertisement advertising banner sponsored sponsor promo promotion cookie cookies consent gdpr notice
sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead toolbar comment comments reply replies disqus
share sharing social related recommended newsletter subscribe signup login popup modal overlay contentinfo complementary
""".split())

_OTHER = r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
_QUOTED = r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|"""
_PLAIN = r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>"
#: A tag ends at the first ``>`` outside quotes, or at the first of all where its quotes don't match.
_TOKEN = re.compile(_OTHER + _QUOTED + _PLAIN, re.S | re.I)
#: The same without regard to quotes, for what follows on a page with very many unmatched ones.
_TOKEN_UNQUOTED = re.compile(_OTHER + "(?!)" + _QUOTED + _PLAIN, re.S | re.I)
MAX_UNMATCHED = 50
_ENDED = re.compile(r"<!--.*-->|<(script|style|textarea|title)\b.*</\1\s*>|<(?!!--|(?:script|style|textarea|title)\b).*", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[^\W\d_]+")


def names_other_part(attributes: str) -> bool:
    """Whether an element's class, id or role names a part outside the article."""
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            if PARTS.issuperset(re.split(r"[_-]+", name.strip("_-"))):
                return True
    return False


def tokens(page: str) -> Iterator[re.Match]:
    """The tags, comments and scripts of a page, in time that grows with its length."""
    at, end, unmatched = 0, page.rfind(">") + 1, 0
    while token := (_TOKEN if unmatched < MAX_UNMATCHED else _TOKEN_UNQUOTED).search(page, at, end):
        yield token
        at = token.end()
        unmatched += token[6] is not None


def still_open(opened: list[str], tag: str, closes: bool) -> bool:
    """Follow a tag inside the element ``opened[0]``; false if the tag stands after that element.

    ``opened`` holds the elements open inside it too. It is empty once the element has ended.
    """
    if closes:
        if tag in opened:
            del opened[len(opened) - 1 - opened[::-1].index(tag) :]
        elif opened[0] in ENDED_BY and tag not in INLINE and tag != "p":
            # The end of an element around it.
            opened.clear()
            return False
        return True
    while opened and tag in ENDED_BY.get(opened[-1], ()):
        opened.pop()
    if opened and tag not in EMPTY and (tag not in INLINE or tag == opened[0]):
        opened.append(tag)
    return bool(opened)


def blocks(page: str) -> list[tuple[str, int]]:
    """Each block's text, and how many of its characters are links."""
    found: list[tuple[str, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    left_out: list[str] = []
    in_link, at = False, 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, len(" ".join(html.unescape("".join(linked)).split()))))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text and not left_out:
            parts.append(text)
            if in_link:
                linked.append(text)

    m = None
    for m in tokens(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        closes, attributes = bool(m[2] or m[5]), m[4] or m[7] or ""
        if left_out and (attributes.endswith("/") or still_open(left_out, tag, closes)):
            continue
        if tag == "br":
            add(" ")
        elif tag == "a":
            in_link = not closes
        elif tag not in INLINE:
            end_block()
            in_link = False
        if not closes and tag not in EMPTY and tag not in ("html", "body", "main", "article") and (tag in LEFT_OUT or names_other_part(attributes)):
            left_out = [tag]
    # No tag ends in what follows the last ">"; a comment or script may go on in it, or start there.
    if m is None or at <= page.rfind(">") or _ENDED.fullmatch(m[0]):
        add(page[at:].split("<!--", 1)[0])
    end_block()
    return found


def classify(text: str, link_chars: int) -> bool | None:
    """First pass: article text, boilerplate, or None where the block doesn't tell."""
    if link_chars > LINK_SHARE * len(text):
        return False
    if len(text) < LONG_BLOCK:
        return None
    words = _WORD.findall(text.lower())
    return True if sum(w in STOP_WORDS for w in words) >= STOP_WORD_SHARE * max(1, len(words)) else None


def spread(labels: list[bool | None]) -> list[bool]:
    """Second pass: open blocks take the nearest decided label."""
    far = len(labels) + 1
    before, after, seen = [], [], (far, True)
    for i, label in enumerate(labels):
        seen = (0, label) if label is not None else (seen[0] + 1, seen[1])
        before.append(seen)
    seen = (far, True)
    for label in reversed(labels):
        seen = (0, label) if label is not None else (seen[0] + 1, seen[1])
        after.append(seen)
    return [(a[1] or b[1]) if a[0] == b[0] else min(a, b)[1] for a, b in zip(before, reversed(after))]


def main_text(page: str | None) -> str:
    """The article of a page, blocks joined by line breaks."""
    found = blocks(page or "")
    kept = spread([classify(*b) for b in found])
    return "\n".join(text for (text, _), keep in zip(found, kept) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row."""
    share_code(pages.sparkSession)
    extract = F.pandas_udf(_extracted, "string")
    texts = pages.select("page_id", "url", extract(F.col("html").cast("string")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def _extracted(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
