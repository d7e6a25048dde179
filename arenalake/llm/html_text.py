"""Extract the main text of web pages.

A page is cut into blocks at its block-level tags. The first pass decides the
clear blocks: poor are those in menus, page headers, footers and forms and those
made of links; good are longer ones with the share of function words that
running text has. In the second pass the other, mostly short, blocks take the
label of the nearest decided block around them.

A class or id can name an element. What is named as an advert, a notice, a list
of related pages or readers' comments is poor whatever its length. Names of other
surroundings, such as menus and sidebars, only raise the length from which a
text is good, as they also stand on wrappers of whole pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_CHARACTERS = 70
MIN_NAMED_CHARACTERS = 200
MIN_FUNCTION_WORDS = 0.2
MAX_LINK_SHARE = 0.5

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
FUNCTION_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their
    they this to was we were which who will with you
    aber als auch auf aus bei das dem den der des die ein eine einen er es für hat im ist mit nach nicht noch oder
    sich sie sind über um und von war werden wie wird zu zum zur
    au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour
    que qui sa se son sur un une vous
    al como con del el esta este ha las lo los más me muy no nos para pero por sin sobre su sus una y ya
    che di e gli nel nella non più si sono ao da do dos ele não o os uma het een van zijn
    """.split()
)

# Elements whose content is not markup: it runs to their end tag.
_RAW = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE)
    for tag in "script style title textarea iframe noembed noframes".split()
}
# Elements whose content is never text of the page. One that is never closed hides nothing.
_EMBEDDED = frozenset("noscript template svg math object select button audio video canvas".split())
_FOREIGN = frozenset(("svg", "math"))
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav footer aside form dialog menu".split())
_MAIN = frozenset(("article", "main"))
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog menu form".split())

# Names in a class or id that hint at what is not part of the main text, alone or joined with words for places and boxes.
_PLACE = (
    "site|page|main|top|bottom|left|right|primary|secondary|global|box|bar|lists?|links?|items?|container|wrapper|area|"
    "block|section|buttons?|icons?|form|posts?|articles?|text|message|unit|slot|header|thread"
)


def _names(words: str) -> re.Pattern[str]:
    return re.compile(rf"(?<!\S)(?:(?:{_PLACE})-)*(?:{words})(?:-(?:{words}|{_PLACE}))*(?!\S)")


_ASIDE_NAMES = _names(
    r"banner|nav|navbar|navigation|menus?|breadcrumbs?|sidebar|footer|masthead|siteheader|pageheader|(?:site|page)-header|"
    r"alert|popup|modal|overlay|subscri[a-z]+|signup|login|search|share|sharing|social|widget|pager|pagination|toolbar|"
    r"copyright|disclaimer"
)
_FOREIGN_NAMES = _names(
    r"ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|cookies?|consent|gdpr|notices?|newsletter|related|recommend(?:ed|ations?)|"
    r"comments?|commentlist|disqus|respond|replies"
)
# In an article these name a chapter.
_DISCUSSION_NAMES = _names("discussion")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")

_POOR, _OPEN, _GOOD = range(-1, 2)


class _Block:
    """Text between two block-level tags, with the section it stands in and whether that is set apart."""

    __slots__ = ("aside", "linked", "section", "text")

    def __init__(self, text: str, linked: int, section: int, aside: bool):
        self.text, self.linked, self.section, self.aside = text, linked, section, aside


class _Sections:
    """Parts of a page that are judged for themselves: which are articles, and which have a name that speaks against them."""

    def __init__(self):
        self.count = 0
        self.articles: set[int] = set()
        self.inside: set[int] = set()  # articles and all sections in them
        self.named: set[int] = set()
        self.foreign: set[int] = set()  # adverts, notices, comments and the like

    def open(self, around: int, *kinds: set[int]) -> int:
        self.count += 1
        for kind in (*kinds, *(k for k in (self.inside, self.named, self.foreign) if around in k)):
            kind.add(self.count)
        return self.count


def _attributes(rest: str) -> dict[str, str]:
    return {name.lower(): value.strip("\"'").lower() for name, value in _ATTRIBUTE.findall(rest)} if rest else {}


def _set_apart(tag: str, found: dict[str, str], in_main: bool) -> bool:
    """Whether an element is not main text by its kind, role or state."""
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
    return tag in _ASIDE or hidden or found.get("role") in _ASIDE_ROLES or (tag == "header" and not in_main)


def _section(tag: str, found: dict[str, str], around: int, sections: _Sections) -> int:
    """The section of an element's text: a new one for articles and for what its name speaks against."""
    if tag == "main" or (tag == "article" and around not in sections.foreign):
        return sections.open(0, sections.articles, sections.inside)
    names = f"{found.get('class', '')} {found.get('id', '')}".replace("_", "-")
    if tag in ("html", "body", *_MAIN) or names == " ":
        return around
    if _FOREIGN_NAMES.search(names) or (around not in sections.inside and _DISCUSSION_NAMES.search(names)):
        return sections.open(around, sections.foreign)
    return sections.open(around, sections.named) if _ASIDE_NAMES.search(names) else around


def page_blocks(page: str) -> tuple[list[_Block], _Sections]:
    """The blocks of a page in order, and its sections."""
    blocks: list[_Block] = []
    sections = _Sections()
    # Open elements as (tag, whether set apart, section).
    stack: list[tuple[str, bool, int]] = [("", False, 0)]
    # Open embedded elements as (place in the stack, blocks before, and the unfinished block they stand in).
    embedded: list[tuple[int, int, list[str], int, bool]] = []
    parts: list[str] = []
    linked = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(_Block(text, linked, stack[-1][2], stack[-1][1]))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw) if "&" in raw else raw
        parts.append(text)
        if in_link:
            linked += len(" ".join(text.split()))

    def leave(depth: int) -> None:
        """Close the elements from this place in the stack on; embedded ones among them had no end tag."""
        while embedded and embedded[-1][0] >= depth:
            place, before, held, held_linked, _ = embedded.pop()
            if text := " ".join("".join(held).split()):
                _, aside, section = stack[place]
                blocks.insert(before, _Block(text, held_linked, section, aside))
        del stack[depth:]

    at = 0
    while token := _TOKEN.search(page, at):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        closed = not token["close"] and token["rest"].endswith("/")
        if tag in _RAW:
            if not token["close"] and not (closed and any(stack[e[0]][0] in _FOREIGN for e in embedded)):
                end = _RAW[tag].search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in _EMBEDDED:
            if token["close"]:
                depth = next((e[0] for e in reversed(embedded) if stack[e[0]][0] == tag), 0)
                if depth:
                    leave(depth + 1)
                    _, before, parts, linked, in_link = embedded.pop()
                    del blocks[before:], stack[depth:]
            elif not closed:
                embedded.append((len(stack), len(blocks), parts, linked, in_link))
                stack.append((tag, *stack[-1][1:]))
                parts, linked = [], 0
            continue
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not token["close"]
            continue
        close_block()
        in_link = False
        if token["close"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    leave(i)
                    break
        elif tag not in _VOID and not closed:
            if tag in ("p", "li") and stack[-1][0] == tag:  # closed by the next one
                stack.pop()
            _, aside, around = stack[-1]
            found = _attributes(token["rest"])
            section = _section(tag, found, around, sections)
            if section in sections.articles and section != around:  # an article ends menus that were never closed
                aside = False
            stack.append((tag, aside or _set_apart(tag, found, around in sections.inside), section))
    if at < len(page):
        add(page[at:])
    close_block()
    leave(1)
    return blocks, sections


def _first_label(block: _Block, sections: _Sections) -> int:
    if block.aside or block.section in sections.foreign or block.linked > MAX_LINK_SHARE * len(block.text):
        return _POOR
    if len(block.text) < (MIN_NAMED_CHARACTERS if block.section in sections.named else MIN_CHARACTERS):
        return _OPEN
    words = _WORD.findall(block.text.lower())
    return _GOOD if sum(w in FUNCTION_WORDS for w in words) >= MIN_FUNCTION_WORDS * len(words) > 0 else _OPEN


def main_text(page: str | None) -> str:
    """The main text of a page, one block a line.

    An open block looks for decided ones in its own section only: an article is
    not judged by the menu before it. Where a section has none, its open blocks
    are kept if it is an article, or if it has no name that speaks against it
    and the page has no better text.
    """
    blocks, sections = page_blocks(page or "")
    first = [_first_label(b, sections) for b in blocks]
    labels = list(first)
    nearest: dict[int, tuple[int, int]] = {}
    before: list[tuple[int, int] | None] = []
    for i, block in enumerate(blocks):
        before.append(nearest.get(block.section))
        if first[i] != _OPEN and not block.aside:
            nearest[block.section] = (i, first[i])
    nearest.clear()
    for i in range(len(blocks) - 1, -1, -1):
        section = blocks[i].section
        if first[i] == _OPEN:
            sides = [(abs(i - at), -label) for at, label in filter(None, (before[i], nearest.get(section)))]
            alone = _GOOD if section in sections.articles else _POOR if section in sections.named else _OPEN
            labels[i] = -min(sides)[1] if sides else alone
        elif not blocks[i].aside:
            nearest[section] = (i, first[i])
    least = max([_OPEN, *labels])
    return "\n".join(b.text for b, label in zip(blocks, labels, strict=True) if label >= least)


def extract_text(pages: DataFrame, html_column: str = "html", text: str = "text") -> DataFrame:
    """The pages with their main text in ``text`` in place of the HTML; a null or empty page gives an empty text.

    A column that is already called ``text`` is replaced. Pages are taken one
    by one, so repeated rows give repeated texts.
    """
    kept = [c for c in pages.columns if c not in (html_column, text)]
    source = pages.select(*kept, F.col(html_column).alias(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch.column(len(kept)).to_pylist()], pa.string())
            yield pa.record_batch([*batch.columns[:-1], texts], names=batch.schema.names)

    return source.mapInArrow(run, source.schema)
