"""Main text of web pages by composite text density.

A node's density is its characters per tag, lowered by the share of them that
are links. Summed over a node's children it peaks at the element that holds the
article. The lowest density on the way from there to the body is the threshold:
other parts of the page that reach it, such as a second section, count as
article too, and so does what shares a container with the peak, such as a
headline above the element that holds the paragraphs. Elements that declare
themselves to be something else (navigation, adverts, forms, reader comments ...)
are left out before densities are taken. A class or id alone does not settle
that: ``has-sidebar`` can stand on the element around the whole article.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.DOTALL)
ATTRIBUTE = re.compile(r"(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+))?", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript iframe xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# what an opening tag ends when it is still open
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
# elements that never hold article text
ASIDE_TAGS = frozenset(
    "head script style title noscript template nav footer aside button select textarea iframe svg canvas object dialog menu".split())
# words of class, id and role names that mark something beside the article
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login sidebar rail complementary menu "
    "nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar footer contentinfo masthead header share sharing social "
    "related recommended recommendations trending widget search comment comments disqus replies respond copyright disclaimer".split())
# those that say so whatever words stand beside them in a name
ALWAYS_ASIDE = frozenset("ad ads adv advert adverts advertisement advertising adsense gdpr disqus navbar breadcrumb breadcrumbs pagination".split())
# words of layout; any other one makes a name speak of something else, as in share-price or banner-history
LAYOUT_WORDS = frozenset(
    "area bar block bottom box button buttons container content footer form group head icon icons inner item items left link links "
    "list main message module outer page panel posts right row site slot small sticky text thread top unit wrap wrapper".split())
# those of them that readers' comments go by, which can be longer than the article
READER_WORDS = frozenset("comment comments disqus replies respond".split())
# those that parts of an article go by too, and words that say of what a header is
PART_WORDS = frozenset("header related search navigation".split())
WHOLE_WORDS = frozenset("article entry post story title section".split())
ARTICLE = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MENU_LINKS = 3  # so many links that hold most of an element's text make it a menu


def _beside(name: str, attributes: str, in_article: bool) -> bool | set[str]:
    """Whether an element stands beside the article, or the words that only hint at it."""
    if name in ASIDE_TAGS or name == "header" and not in_article:
        return True
    words = {name} if name == "form" else set()
    for key, value in ATTRIBUTE.findall(attributes) if attributes and name not in ARTICLE else ():
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return True
        if key == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
        if key in ("class", "id", "role"):
            for one in value.split():
                said = {*re.split(r"[^a-z]+", one)} - {""}
                plain = said <= ASIDE_WORDS | LAYOUT_WORDS | WHOLE_WORDS or not ALWAYS_ASIDE.isdisjoint(said)
                words |= said if plain else said - ASIDE_WORDS
    return set() if name != "form" and ASIDE_WORDS.isdisjoint(words) else words


class Page:
    """The element tree as parallel lists in document order, without what stands beside the article."""

    def __init__(self, html: str):
        self.names, self.parents = ["#page"], [0]
        self.texts: list[tuple[int, int, str]] = []  # node, block number, text
        self.block = 0
        self.hinted: dict[int, set[str]] = {}  # nodes that may stand beside the article, and their names
        self._read(html)
        if self.hinted:
            self._leave_out()

    def _read(self, html: str) -> None:
        stack, aside, opened = [0], 0, {}  # aside: depth at which left-out content began
        at, end = 0, html.rfind(">") + 1

        def close(depth: int) -> None:
            nonlocal aside
            for node in stack[depth:]:
                opened[self.names[node]] -= 1
                self.block += self.names[node] in BLOCKS
            del stack[depth:]
            aside = aside if aside < len(stack) else 0

        while tag := TAG.search(html, at, end):
            if tag.start() > at and not aside:
                self.texts.append((stack[-1], self.block, html[at:tag.start()]))
            at, name = tag.end(), (tag[2] or "").lower()
            if not name:
                continue
            if tag[1]:
                if opened.get(name):
                    close(next(d for d in range(len(stack) - 1, 0, -1) if self.names[stack[d]] == name))
                continue
            if name in RAW:
                stop = re.compile(rf"</{re.escape(name)}[\s/>]", re.IGNORECASE).search(html, at)
                at = stop.start() if stop else len(html)
                closing = html.find(">", at)
                at = closing + 1 if stop and closing >= 0 else len(html)
                continue
            ended = ENDS.get(name) or ({"p"} if name in BLOCKS else ())
            for depth in range(len(stack) - 1, 0, -1) if any(opened.get(x) for x in ended) else ():
                open_name = self.names[stack[depth]]
                if open_name in ended:
                    close(depth)
                    break
                if open_name in BLOCKS:
                    break
            self.block += name in BLOCKS
            if name == "br" and not aside:
                self.texts.append((stack[-1], self.block, " "))
            if name in VOID:
                continue
            self.names.append(name)
            self.parents.append(stack[-1])
            stack.append(len(self.names) - 1)
            opened[name] = opened.get(name, 0) + 1
            if not aside:
                beside = _beside(name, tag[3], bool(opened.get("article") or opened.get("main")))
                if beside is True or name in ("label", "legend") and opened.get("form"):
                    aside = len(stack) - 1
                elif beside:
                    self.hinted[stack[-1]] = beside
        if not aside and at < len(html):
            self.texts.append((stack[-1], self.block, html[at:]))

    def _leave_out(self) -> None:
        """Drop the text of hinted elements, but for those around the article and the parts of it."""
        n = len(self.names)
        chars, links, last = [0] * n, [0] * n, list(range(n))  # last: the last node below each
        linked, inside, hinted, readers = ([False] * n for _ in range(4))
        for node in range(1, n):
            up = self.parents[node]
            linked[node] = linked[up] or self.names[node] == "a"
            inside[node] = inside[up] or self.names[up] in ("article", "main")
            hinted[node] = hinted[up] or node in self.hinted
        for node, _, text in self.texts:
            chars[node] += len(text.strip())
        plain = sum(chars[i] for i in range(n) if not hinted[i])
        own = chars.copy()
        for node in range(n - 1, 0, -1):
            up = self.parents[node]
            links[node] = chars[node] if linked[node] else links[node]
            chars[up], links[up], last[up] = chars[up] + chars[node], links[up] + links[node], max(last[up], last[node])
        # an element with the page's title or all of its text is more than readers' comments
        title = self.names.index("h1") if "h1" in self.names else 0
        for node in range(1, n):
            readers[node] = readers[self.parents[node]] or not READER_WORDS.isdisjoint(self.hinted.get(node, ())) and not (
                node < title <= last[node] or not plain and 2 * chars[node] > chars[0])
        said = sum(own[i] for i in range(n) if not readers[i])
        declared = max((i for i in range(n) if self.names[i] in ("article", "main") and not readers[i] and 4 * chars[i] > said),
                       key=lambda i: (self.names[i] == "article", chars[i]), default=None)

        def stays(node: int, words: set[str]) -> bool:
            if readers[node]:
                return False
            if declared is not None and (node < declared <= last[node] or not inside[node]):
                return node < declared <= last[node]
            if self.names[node] in HEADINGS or 2 * chars[node] > said:
                return True
            named = ASIDE_WORDS & words
            return ("form" not in words and 2 * links[node] <= chars[node] and named <= PART_WORDS
                    and (inside[node] or named == {"header"} and not WHOLE_WORDS.isdisjoint(words)))

        gone = [False] * n
        for node in range(1, n):
            gone[node] = gone[self.parents[node]] or node in self.hinted and not stays(node, self.hinted[node])
        self.texts = [x for x in self.texts if not gone[x[0]]]

    def article(self) -> tuple[set[int], set[int]]:
        """Nodes whose subtree is article text, and nodes below them whose subtree is not."""
        n = len(self.names)
        chars, tags, link_chars, link_tags = [0] * n, [1] * n, [0] * n, [0] * n
        for node, _, text in self.texts:
            chars[node] += len(text.strip())
        inside = [False] * n
        for node in range(1, n):
            inside[node] = self.names[node] == "a" or inside[self.parents[node]]
        for node in range(n - 1, 0, -1):
            if inside[node]:
                link_chars[node], link_tags[node] = chars[node], tags[node]
            up = self.parents[node]
            for column in (chars, tags, link_chars, link_tags):
                column[up] += column[node]
        page_links = link_chars[0] / max(1, chars[0])
        density = [self._density(chars[i], tags[i], link_chars[i], link_tags[i], page_links) for i in range(n)]
        # bold or linked words are part of their paragraph, not elements of the page's layout
        laid_out, sums = [name in BLOCKS for name in self.names], [0.0] * n
        for node in range(n - 1, 0, -1):
            sums[self.parents[node]] += density[node] if laid_out[node] else sums[node]
            sums[node] *= laid_out[node]
        peak = max(range(n), key=lambda i: (sums[i], -i))
        threshold, node = density[peak], peak
        while node:
            node = self.parents[node]
            if self.names[node] != "html" and node:
                threshold = min(threshold, density[node])
        # the densest element below each node that reaches the threshold
        best = list(range(n))
        for node in range(n - 1, 0, -1):
            up = self.parents[node]
            if sums[best[node]] > sums[best[up]]:
                best[up] = best[node]
        chosen = {best[i] for i in range(n) if laid_out[i] and chars[i] and density[i] >= threshold} | {peak}
        links = [0] * n
        for node in range(n - 1, 0, -1):
            links[node] += self.names[node] == "a"
            links[self.parents[node]] += links[node]
        menus = {i for i in range(1, n) if laid_out[i] and links[i] >= MENU_LINKS and 2 * link_chars[i] > chars[i]}
        around, left_out = self._container(peak, menus)
        return chosen | around, left_out - chosen

    def _container(self, peak: int, menus: set[int]) -> tuple[set[int], set[int]]:
        """What belongs to the same article as ``peak``, and the menus in it.

        That is the whole ``article`` element around it. Without one it is all of
        ``main`` but its menus, or else the largest element around the peak that
        has no menu beside it, and the headings that stand before that.
        """
        path = [peak]
        while path[-1]:
            path.append(self.parents[path[-1]])
        for name in ("article", "main"):
            found = next((i for i in path if self.names[i] == name), None)
            if found is not None:
                on_path = set(path)
                beside = {i for i in menus if self.parents[i] in on_path and i not in on_path}
                return {found}, beside if name == "main" else set()
        children: dict[int, list[int]] = {}
        for node in range(1, len(self.names)):
            children.setdefault(self.parents[node], []).append(node)
        around, whole = {peak}, True
        for below, node in zip(path, path[1:]):
            whole = whole and self.names[node] not in ("#page", "html", "body") and menus.isdisjoint(
                i for i in children[node] if i != below)
            if whole:
                around.add(node)
            else:
                around.update(i for i in children[node] if i < below and self.names[i] in HEADINGS)
        return around, set()

    @staticmethod
    def _density(chars: int, tags: int, link_chars: int, link_tags: int, page_links: float) -> float:
        if not chars:
            return 0.0
        plain = max(1, chars - link_chars)
        base = math.log(chars / plain * link_chars + page_links * chars + math.e)
        return chars / tags * math.log(max(1.0, chars / max(1, link_chars) * tags / max(1, link_tags)) + 1e-9, max(base, 1 + 1e-9))

    def main_text(self) -> str:
        (chosen, left_out), kept = self.article(), [False] * len(self.names)
        for node in range(len(self.names)):
            kept[node] = node in chosen or kept[self.parents[node]] and node not in left_out
        blocks: dict[int, list[str]] = {}
        for node, block, text in self.texts:
            if kept[node]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
        return "\n\n".join(line for line in lines if line)


def main_text(html: str | None) -> str:
    """The article of one page; NULL and pages without text give the empty string."""
    return Page(html).main_text() if html else ""


def _main_texts(html: pa.Array) -> pa.Array:
    return pa.array([main_text(x.as_py()) for x in html], pa.string())


def extract(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: ``page_id, url, text, n_chars``.

    ``text`` holds the article's blocks in page order, two newlines between
    them, with character references decoded and white space in a block reduced
    to single spaces. It is never NULL. ``n_chars`` counts its code points.
    """
    text = F.arrow_udf(_main_texts, "string")
    rows = pages.select(pages["page_id"], pages["url"], text(pages["html"]).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))
