"""Main text of web pages, with site style trees to tell content from what a site repeats.

The pages of a host are merged by the path of their elements. For each path, the tree holds how much
its layout and its text vary over the pages, as entropies. Menus, notices and adverts vary little, so
branches of low importance are cut from every page of the host.
"""

from __future__ import annotations

import html as references
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.storage import broadcast_if_small, saved

MARKUP = re.compile(r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)", re.S)
ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*"|'[^']*')*+""")
# So many tags of a page may have a quote that is never closed; then quotes no longer hide a tag's end.
STRAY_QUOTES = 100
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead title tr ul""".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
# Elements that are not part of an article by their meaning in HTML.
ASIDE = frozenset("""head nav aside footer form menu dialog template noscript svg math object audio video canvas
    button select datalist search""".split()) | RAW
# Names of classes, ids and roles with the same meaning.
ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies
    consent gdpr notice notices alert newsletter subscribe signup login popup modal overlay sidebar menu nav navbar
    navigation breadcrumb breadcrumbs masthead footer copyright comment comments discussion disqus respond replies
    share sharing social related recommended pagination pager widget toolbar skip hidden""".split())
# With one of these words a name tells what an element has or is filed under, not what it is.
DESCRIBING = frozenset("has no not with without layout category tag format theme template".split())
# An element that starts while one of these is open ends it, up to the listed containers.
CLOSES = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)),
          "tr": ("tr td th", ("table",)), "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table"))}
VOID = frozenset(["hr"])


def named_aside(tag: str, names: list[str]) -> bool:
    """Whether a class, id or role says that an element isn't part of an article. An article's own name must say just that."""
    if tag in ("html", "body"):
        return False
    if tag in ("article", "main"):
        return not ASIDE_NAMES.isdisjoint(names)
    parts = [set(re.split("[^a-z]+", name)) for name in names]
    return any(part & ASIDE_NAMES and not part & DESCRIBING for part in parts)


@dataclass
class Element:
    tag: str
    path: str
    aside: bool
    main: bool


@dataclass
class Block:
    text: str
    paths: tuple[str, ...]
    main: bool


@dataclass
class PageReader:
    """Collects the blocks of one page that its own markup doesn't set aside."""
    blocks: list[Block] = field(default_factory=list)
    open: list[Element] = field(default_factory=list)
    words: list[str] = field(default_factory=list)

    def end_block(self) -> None:
        text = " ".join(references.unescape("".join(self.words)).split())
        self.words = []
        if text:
            self.blocks.append(Block(text, tuple(e.path for e in self.open), any(e.main for e in self.open)))

    def start(self, tag: str, attributes: str) -> None:
        self.end_block()
        if tag == "p" or tag in BLOCKS and tag not in CLOSES:
            if self.open and self.open[-1].tag == "p":
                self.open.pop()
        ended, limits = CLOSES.get(tag, ("", ()))
        for i in range(len(self.open) - 1, -1, -1) if ended else ():
            if self.open[i].tag in limits:
                break
            if self.open[i].tag in ended.split():
                del self.open[i:]
                break
        if tag in VOID:
            return
        given = [name for found in NAMES.findall(attributes) for name in "".join(found).lower().split()]
        names = {part for name in given for part in re.split("[^a-z]+", name)}
        above = self.open[-1] if self.open else Element("", "", False, False)
        article = tag in ("article", "main") or "main" in names and tag == "div"
        aside = (above.aside or tag in ASIDE or tag == "header" and not above.main
                 or named_aside(tag, given))
        self.open.append(Element(tag, f"{above.path}>{'.'.join([tag, *sorted(names - {''})])}", aside, above.main or article))

    def end(self, tag: str) -> None:
        self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def read(self, page: str) -> list[Block]:
        at, inline_aside, stray = 0, "", 0
        while found := MARKUP.search(page, at):
            start, end, tag = found.start(), found.end(), (found[2] or "").lower()
            if tag:
                end = ATTRIBUTES.match(page, end).end() if stray < STRAY_QUOTES else page.find(">", end)
                if page[end:end + 1] != ">":
                    stray, end = stray + 1, page.find(">", found.end())
                if end < 0:  # no tag ends in the rest of the page
                    break
                end += 1
            self.add(page[at:start], inline_aside)
            at, closing, attributes = end, found[1], page[found.end():end - 1]
            if not tag:
                continue
            if tag in RAW and not closing:
                end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif inline_aside:
                inline_aside = "" if closing and tag == inline_aside else inline_aside
            elif tag in BLOCKS:
                self.end(tag) if closing else self.start(tag, attributes)
            elif tag in ASIDE and not closing and not attributes.endswith("/"):
                inline_aside = tag
            elif tag == "br":
                self.add(" ", inline_aside)
        self.add(page[at:], inline_aside)
        self.end_block()
        return self.blocks

    def add(self, text: str, inline_aside: str) -> None:
        if text and not inline_aside and not (self.open and self.open[-1].aside):
            self.words.append(text)


def read_blocks(page: str | None) -> list[Block]:
    """Blocks of text of a page in order; inside its article or main element, if it has one."""
    blocks = PageReader().read(page or "")
    inside = [block for block in blocks if block.main]
    return inside or blocks


def host(url: Column) -> Column:
    """Host of a URL in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def style_tree(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """The merged trees of all hosts: (host, path, pages, layout, content).

    `pages` counts the different pages of the host that have the path. `layout` and `content` are the
    entropies of the elements and of the text below it, from 0 (the same on every page) to 1 (different
    on each). Pages of a host with the same text count once, whatever else differs in their markup, so
    versions of a page don't make its article look repeated.
    """
    @F.pandas_udf("array<struct<page bigint, path string, layout bigint, content bigint>>")
    def branches(texts: pd.Series) -> pd.Series:
        def of_page(page):
            below: dict[str, tuple[list, list]] = {}
            blocks = read_blocks(page)
            same = stable_hash("\n".join(block.text for block in blocks))
            for block in blocks:
                for i, path in enumerate(block.paths):
                    layout, content = below.setdefault(path, ([], []))
                    layout.append(block.paths[-1])
                    content.append(block.text)
            return [{"page": same, "path": path, "layout": stable_hash("\n".join(layout)),
                     "content": stable_hash("\n".join(content))}
                    for path, (layout, content) in below.items() if removable(path)]
        return texts.map(of_page)

    nodes = saved(pages.select(host(F.col(url_col)).alias("host"), F.inline(branches(html_col)))
                  .groupBy("host", "page", "path").agg(F.min(F.struct("layout", "content")).alias("below"))
                  .select("host", "page", "path", "below.*"))

    def entropy(column: str) -> DataFrame:
        return (nodes.groupBy("host", "path", column).agg(F.count("*").alias("n"))
                .groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeated"))
                .select("host", "path", "pages",
                        F.when(F.col("pages") > 1, 1 - F.col("repeated") / (F.col("pages") * F.log("pages")))
                        .otherwise(1.0).alias(column)))

    return entropy("layout").join(entropy("content").drop("pages"), ["host", "path"])


def stable_hash(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    import xxhash

    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def removable(path: str) -> bool:
    """Whether a branch may be cut: not the page itself, an article, or a single paragraph or heading."""
    return path.rsplit(">", 1)[1].split(".")[0] not in (
        "html", "body", "article", "main", "p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "tr", "td")


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", least_importance: float = 0.4,
              least_pages: int = 4) -> DataFrame:
    """`pages` with a column `main_text`: the article of each page as blocks joined by empty lines.

    Left out are elements that HTML or their class name marks as navigation, header, footer, sidebar,
    advert, notice, form or comments, and everything outside the page's article or main element if it
    has one. Of what remains, branches whose importance on their host is below `least_importance` are
    cut. The importance is the mean of the entropies of layout and text, or that of the text if it is
    larger; a path on fewer than `least_pages` different pages of a host is not judged.

    Character references are decoded, white space within a block becomes one space. Null and empty
    pages and those without an article text give an empty text. Pages without a host share one tree.
    """
    weak = saved(style_tree(pages, url_col, html_col)
                 .where((F.col("pages") >= least_pages)
                        & (F.greatest((F.col("layout") + F.col("content")) / 2, "content") < least_importance))
                 .groupBy(F.col("host").alias("_host")).agg(F.collect_set("path").alias("_weak")))

    @F.pandas_udf("string")
    def text(texts: pd.Series, weak: pd.Series) -> pd.Series:
        def of_page(page, cut):
            cut = set(cut) if cut is not None else set()
            return "\n\n".join(block.text for block in read_blocks(page) if cut.isdisjoint(block.paths))
        return pd.Series([of_page(*row) for row in zip(texts, weak)], dtype=object)

    return (pages.drop("main_text").withColumn("_at", host(F.col(url_col)))
            .join(broadcast_if_small(weak, 100_000), F.col("_at") == F.col("_host"), "left")
            .withColumn("main_text", text(html_col, "_weak")).drop("_at", "_host", "_weak"))
