"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides what
it can: blocks inside navigation, page headers, footers, sidebars, adverts,
notices, forms and comments are boilerplate, as are blocks that are mostly
links; long enough blocks with few links and the share of function words that
running prose has are content. Function words say nothing about text in another
script than Latin, nor about a page where no block has enough of them because its
language is not listed; there length and links decide. Short or undecided blocks wait for the second
pass, where they take the label of the nearest decided neighbours: content if
both agree on it or the nearer one does. If no block is long enough to be decided as
content, all that are not boilerplate are kept. Where a page marks its article, blocks
inside it lean to content and blocks outside it are boilerplate, so neighbours
across that border do not count.

The text is returned whole: character references decoded, white space inside a
block one space, blocks joined in page order by one space. A null or empty page,
or one without content, gives an empty text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.rows import map_rows, read_table

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|</?[a-zA-Z][^>]*>|<[!?/][^>]*>""", re.DOTALL)
UNFINISHED = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")  # a tag that the page breaks off in
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
LABEL_PART = re.compile(r"[a-z]+")
QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
HIDDEN = re.compile(r"(?:^|[\s/])hidden(?:[\s=/]|$)", re.IGNORECASE)  # as a name, outside quotes
NOT_SHOWN = re.compile(r"""\bstyle\s*=\s*(?:"[^"]*|'[^']*|[^\s"']*)\bdisplay\s*:\s*none""", re.IGNORECASE)

#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math",
       "object", "canvas"}
#: Elements that hold page furniture.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
ARTICLE = {"article", "main"}
#: Elements inside a line of text; all others end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
#: Words in a class, id or role that mark page furniture.
FURNITURE_LABELS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies",
    "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "search", "share", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "widget", "widgets"}
#: Words that may stand before and after them in a name: ``site-footer``, ``related-posts``.
#: Any other word makes the name one of something else: ``has-sidebar``, ``comments-open``.
LABEL_BEFORE = {
    "article", "block", "blog", "bottom", "desktop", "entry", "fixed", "global", "js", "left",
    "main", "mobile", "page", "post", "primary", "right", "secondary", "section", "site", "sticky",
    "sub", "top", "user", "wp"}
LABEL_AFTER = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container",
    "content", "form", "group", "icons", "inner", "item", "items", "left", "links", "list", "main",
    "media", "posts", "primary", "right", "secondary", "section", "slot", "stories", "text",
    "thread", "title", "top", "unit", "wrap", "wrapper"}
FURNITURE_NAME = re.compile("(?:(?:{0}|[a-z])-)*(?:{1})(?:-(?:{1}|{2}|[a-z]))*".format(
    *("|".join(sorted(words)) for words in (LABEL_BEFORE, FURNITURE_LABELS, LABEL_AFTER))))
#: Elements that hold the whole page; names on them tell what else the page has.
UNLABELLED = {"html", "body", "main"}

#: Letters of other scripts than Latin, and those that stand for a syllable or a word.
OTHER_LETTER = re.compile(r"[^\W\d_\u0000-\u024f\u1e00-\u1eff]")
WIDE_LETTER = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")

#: Function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it not of on or that the this to was were with "
    "als auch auf aus bei das dem den der des die ein eine er es für ich im ist mit nicht sich "
    "sie und von war wie zu "
    "au aux avec ce ces dans de des du elle en est et il la le les mais ne ou par pas pour que "
    "qui sur un une "
    "al como con del el ella las lo los más no para pero por se su una y".split())

MIN_STOP_WORD_SHARE = 0.15
MAX_LINK_SHARE = 0.5
SHORT_CHARS = 70
#: Latin letters that say as much as one wide letter.
WIDE_LETTER_CHARS = 3


@lru_cache(maxsize=4096)
def names_furniture(label: str) -> bool:
    """Whether any name in a class, id or role is one of page furniture."""
    return any(FURNITURE_NAME.fullmatch("-".join(LABEL_PART.findall(name)))
               for name in label.lower().split())


def hidden(attributes: str) -> bool:
    return bool(HIDDEN.search(QUOTED.sub("''", attributes)) or NOT_SHOWN.search(attributes))


@dataclass
class Block:
    in_article: bool
    furniture: bool
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def page_blocks(html: str) -> list[tuple[Block, str]]:
    """Blocks with text, in page order."""
    blocks = [Block(False, False)]
    open_tags: list[tuple[str, str]] = []  # (tag, what it opens: article, furniture or link)
    at, size = 0, len(html)

    def add(raw: str) -> None:
        if raw:
            text = unescape(raw) if "&" in raw else raw
            blocks[-1].parts.append(text)
            if any(kind == "link" for _, kind in open_tags):
                blocks[-1].link_chars += len(text)

    while at < size:
        tag = TAG.search(html, at)
        if not tag:
            add(UNFINISHED.sub("", html[at:]))
            break
        add(html[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, closing, attributes = tag[2].lower(), bool(tag[1]), tag[3]
        if name in RAW and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else size
            continue
        if closing:
            opened = next((i for i in range(len(open_tags) - 1, -1, -1)
                           if open_tags[i][0] == name), None)
            if opened is not None:
                del open_tags[opened:]
        elif name not in VOID:
            labelled = name not in UNLABELLED and any(
                names_furniture(m[1] or m[2] or m[3] or "") for m in LABEL.finditer(attributes))
            inside = any(kind == "article" for _, kind in open_tags)
            if (name in FURNITURE or name == "header" and not inside or labelled
                    or attributes and hidden(attributes)):
                kind = "furniture"
            else:
                kind = "article" if name in ARTICLE else "link" if name == "a" else ""
            if kind or name not in INLINE and name not in {"p", "li", "td", "tr", "th", "dt", "dd"}:
                open_tags.append((name, kind))
        if name not in INLINE:
            kinds = {kind for _, kind in open_tags}
            blocks.append(Block("article" in kinds, "furniture" in kinds))
    return [(b, text) for b in blocks if (text := b.text())]


def long_enough(text: str) -> bool:
    wide = 0 if text.isascii() else len(WIDE_LETTER.findall(text))
    return len(text) + (WIDE_LETTER_CHARS - 1) * wide >= SHORT_CHARS


def reads_as_prose(text: str) -> bool:
    """By function words; text in another script than Latin always does."""
    if not text.isascii() and 2 * len(OTHER_LETTER.findall(text)) > sum(map(str.isalpha, text)):
        return True
    words = text.lower().split()
    share = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
    return share >= MIN_STOP_WORD_SHARE


def first_pass(blocks: list[tuple[Block, str]], has_article: bool) -> list[bool | None]:
    """For each block True for content, False for boilerplate, None if undecided."""
    labels: list[bool | None] = []
    unlisted = []  # long blocks without enough function words
    for i, (block, text) in enumerate(blocks):
        if (block.furniture or has_article and not block.in_article
                or block.link_chars > MAX_LINK_SHARE * len(text) and not block.in_article):
            labels.append(False)
        elif not long_enough(text):
            labels.append(None)
        elif reads_as_prose(text):
            labels.append(True)
        else:
            labels.append(None)
            unlisted.append(i)
    if True not in labels:
        for i in unlisted:
            labels[i] = True
    return labels


def main_text(html: str | None) -> str:
    blocks = page_blocks(html or "")
    has_article = any(b.in_article and not b.furniture for b, _ in blocks)
    labels = first_pass(blocks, has_article)
    if True not in labels:  # a page of short blocks only: what is not furniture is its text
        return " ".join(text for label, (_, text) in zip(labels, blocks) if label is None)
    decided = [i for i, label in enumerate(labels)
               if label or label is False and not has_article]
    kept, after = [], 0
    for i, (block, text) in enumerate(blocks):
        label = labels[i]
        if label is None:
            while after < len(decided) and decided[after] < i:
                after += 1
            near = decided[max(0, after - 1):after + 1]
            # No decided neighbour: only the page's own mark of an article speaks for it.
            label = (labels[min(near, key=lambda j: (abs(j - i), not labels[j]))] if near
                     else has_article)
        if label:
            kept.append(text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` with the main text and its code points."""

    def start():
        def extract(page_id, url, html):
            text = main_text(html)
            yield page_id, url, text, len(text)
        return extract

    return map_rows(pages.select("page_id", "url", "html"), start,
                    "page_id long, url string, text string, n_chars long")


def extract_main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_main_text(read_table(spark, data_dir, "pages"))
