"""Main text of web pages by tag-path ratios.

Every piece of text lies on a path of tags from the root. Menus and notices
have many short pieces on a path, an article has long ones with punctuation.
Text length and punctuation per piece are averaged by path, smoothed along the
page and multiplied; paths above the page's mean are content. The parts of the
page that hold content are then taken whole, without what their tags or class
names mark as something else.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from plinth.llm.text import Texts, map_texts, read

#: A comment, a tag or text. What is not closed reaches to the end of the page, so each character is read once.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
    |<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)|[^<]+|<""", re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose text is not shown, or is never an article.
SKIPPED = frozenset("head script style noscript template textarea select option button form nav aside footer menu dialog "
                    "iframe object svg canvas video audio".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var".split())
ARTICLE = frozenset(["article", "main"])
#: Words in class names, ids and roles that mark parts other than the article. All words of a name must be of these or
#: of SHAPES: "cookie-notice" and "sidebar-left" are marks, "has-cookie-notice", "ad-free" and "related-work" are not.
MARKS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice overlay popup "
                  "promo promoted recommended related replies share sharing sidebar social sponsor sponsored subscribe "
                  "toolbar widget".split())
SHAPES = frozenset("area bar block bottom box container content footer header inner item items left links list main outer panel "
                   "right section slot thread title top wrap wrapper".split())


@dataclass
class Element:
    """An open or closed element of a page."""

    tag: str
    parent: Element | None
    path: int
    skipped: bool
    article: Element | None
    form: Element | None = None


@dataclass
class Block:
    """Text between two block tags, and the element that holds it."""

    element: Element
    parts: list[str] = field(default_factory=list)
    text: str = ""


def is_marked(attributes: str) -> bool:
    """Whether a class name, id or role says that an element is not part of the article."""
    for found in NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            words = set(re.findall("[a-z]+", name))
            if words & MARKS and words <= MARKS | SHAPES:
                return True
    return False


def parse(html: str) -> list[Block]:
    """Text blocks of a page in order. Missing and stray end tags are put up with."""
    root = Element("", None, 0, False, None)
    here, block, blocks, at = root, Block(root), [], 0
    elements, paths = [], {}
    depth = {"": 1}

    def close(element: Element) -> None:
        nonlocal here
        while here is not element:
            depth[here.tag] -= 1
            here = here.parent
        depth[here.tag] -= 1
        here = here.parent

    def holder() -> Element:
        element = here
        while element.tag in INLINE:
            element = element.parent
        return element

    while token := TOKEN.match(html, at):
        at = token.end()
        tag = token[2].lower() if token[2] else None
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                block.parts.append(token[0])
            continue
        if tag == "br":
            block.parts.append(" ")
            continue
        if tag not in INLINE:
            blocks.append(block)
        if token[1]:
            if depth.get(tag):
                element = here
                while element.tag != tag:
                    element = element.parent
                close(element)
        elif tag not in VOID:
            if tag not in INLINE and depth.get("p") or tag in ("li", "tr", "td", "th", "dt", "dd") and depth.get(tag):
                element = here
                while element.tag in INLINE:
                    element = element.parent
                if element.tag == "p" or element.tag == tag:
                    close(element)
            skipped = tag in SKIPPED or tag not in ("html", "body", *ARTICLE) and is_marked(token[3])
            if tag == "header" and here.article is None:
                skipped = True
            path = here.path if tag in INLINE else paths.setdefault((here.path, tag), len(paths) + 1)
            here = Element(tag, here, path, skipped, here.article, here.form)
            elements.append(here)
            if tag in ARTICLE:
                here.article = here
            if tag in ARTICLE or tag == "h1":  # a form around the page is no part of it to leave out
                while here.form:
                    here.form.skipped = False
                    here.form = here.form.parent.form
            if tag == "form":
                here.form = here
            depth[tag] = depth.get(tag, 0) + 1
            if tag in RAW:
                end = re.compile(rf"</{tag}\b", re.I).search(html, at)
                at = end.start() if end else len(html)
        if tag not in INLINE:
            block = Block(holder())
    blocks.append(block)
    for element in elements:  # parents come first
        element.skipped |= element.parent.skipped
    for block in blocks:
        block.text = " ".join(unescape("".join(block.parts)).split())
    return [block for block in blocks if block.text]


def path_scores(blocks: list[Block]) -> np.ndarray:
    """Fused ratio of every block: mean text length and punctuation of its path, smoothed along the page."""
    paths, of = np.unique([block.element.path for block in blocks], return_inverse=True)
    count = np.bincount(of, minlength=len(paths))
    length = np.bincount(of, [len(b.text) for b in blocks]) / count
    marks = np.bincount(of, [sum(map(b.text.count, ".,;:!?")) for b in blocks]) / count
    fused = (np.log1p(length) * np.log1p(1 + marks))[of]
    padded = np.concatenate([fused[:1], fused, fused[-1:]])
    return 0.25 * padded[:-2] + 0.5 * padded[1:-1] + 0.25 * padded[2:]


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, two newlines between them."""
    blocks = [block for block in parse(html) if not block.element.skipped]
    if any(block.element.article for block in blocks):
        blocks = [block for block in blocks if block.element.article]
    if not blocks:
        return ""
    scores = path_scores(blocks)
    part = [id(block.element.article or block.element.parent or block.element) for block in blocks]
    content = {p for p, score in zip(part, scores) if score >= scores.mean() - 1e-9}
    return "\n\n".join(block.text for block, p in zip(blocks, part) if p in content)


def extract(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """One row per page: key, url, text, n_chars. A null page has an empty text."""
    kind = pages.schema[key].dataType.simpleString()

    def work(part: Texts) -> dict:
        texts = [main_text(part.text(i)) for i in range(len(part))]
        return {key: part.batch.column(key), "url": part.batch.column("url"), "text": texts,
                "n_chars": np.array([len(t) for t in texts], dtype=np.int64)}

    return map_texts(pages, [key, "url"], work, f"{key} {kind}, url string, text string, n_chars long", text="html")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(read(spark, data_dir, "pages"))
