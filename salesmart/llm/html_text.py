"""Extract the main text of web pages by what the pages of each host agree on.

Every page's containers are scored by the running text they hold, and the best
one votes for its path: the tags and classes that lead to it, without numbers.
Votes are counted per host.  Each page is then extracted at the path most pages
of its host voted for, so one odd page, such as a short article below a long
notice, cannot mislead its own extraction.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASS = re.compile(r"""(?:^|\s)class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)
_SPLIT = re.compile(r"[^a-z]+|(?<=[a-z])(?=[A-Z])")

#: Elements whose content is never text of the page.
_UNREAD = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "object", "select", "button"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Blocks of text.
_TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "figcaption", "td", "th", "tr", "caption", "hr"}
#: Elements that hold blocks.  All others, also unknown ones, are part of the running text.
_CONTAINERS = {
    "html", "head", "body", "main", "article", "section", "div", "center", "header", "footer", "hgroup", "nav", "aside", "search", "address", "details", "summary",
    "dialog", "form", "fieldset", "legend", "figure", "ul", "ol", "dl", "menu", "dir", "table", "thead", "tbody", "tfoot", "noframes",
}
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
_BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies",
    "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Those an article may well be about: beside other words, they need links to condemn a container.
_TOPICS = {"banner", "consent", "cookie", "cookies", "login", "menu", "navigation", "notice", "popup", "promo", "related", "search", "share", "sharing", "social"}
#: Words that only say what kind of part a name stands for.
_PART_NAMES = {"area", "bar", "block", "box", "button", "buttons", "container", "form", "inner", "links", "list", "posts", "section", "site", "wrapper"}
#: Elements that no name turns into boilerplate.
_TRUSTED_TAGS = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
_MAIN_NAMES = {"article", "main", "content", "post", "entry", "story", "body"}


class Blocks:
    """The text blocks of one page in order, each with the path of its container."""

    def __init__(self, page: str):
        #: (path, text, characters inside links, whether boilerplate surrounds it, paths of doubtful containers around it)
        self.blocks: list[tuple[str, str, int, bool, tuple[str, ...]]] = []
        self._open: list[tuple[str, str, bool, tuple[str, ...]]] = []
        self._text: list[str] = []
        self._linked = self._links = 0
        self._topical: set[str] = set()
        at = 0
        while found := _MARKUP.search(page, at):
            self._add(page[at : found.start()])
            at = found.end()
            closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
            if not tag:
                continue
            if tag in _UNREAD and not closing:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif tag == "br":
                self._text.append(" ")
            elif tag not in _TEXT_BLOCKS and tag not in _CONTAINERS:
                if tag == "a":
                    self._links = 0 if closing else 1
            else:
                self._flush()
                if closing:
                    self._close(tag)
                elif tag not in _EMPTY:
                    self._enter(tag, attributes)
        self._add(page[at:])
        self._flush()
        self._cleared = self._cleared_of_doubt()

    def _add(self, text: str) -> None:
        if text:
            self._text.append(text)
            self._linked += len(text) * self._links

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split()) if self._text else ""
        if text:
            path, aside = next(((p, a) for t, p, a, _ in reversed(self._open) if t not in _TEXT_BLOCKS), ("", False))
            doubtful = self._open[-1][3] if self._open else ()
            self.blocks.append((path, text, self._linked, aside or any(a for _, _, a, _ in self._open[-3:]), doubtful))
        self._text, self._linked = [], 0

    def _enter(self, tag: str, attributes: str) -> None:
        while tag in _TEXT_BLOCKS and self._open and self._open[-1][0] == "p":
            self._open.pop()
        path, aside, doubtful = self._open[-1][1:] if self._open else ("", False, ())
        within = any(t in ("article", "main") for t, *_ in self._open)
        aside |= tag in _BOILERPLATE_TAGS or (tag == "header" and not within) or bool(_HIDDEN.search(attributes))
        named = pure = False
        if attributes and tag not in _TRUSTED_TAGS:
            unwanted = _BOILERPLATE_NAMES if within else _BOILERPLATE_NAMES | {"header"}
            words: set[str] = set()
            for name in _NAMES.finditer(attributes):
                own = set(_SPLIT.split((name[1] or name[2] or name[3] or "").lower())) - {""}
                # A section's id is often its title, such as "search-methods".
                if tag != "section" or name[0].split("=")[0].strip().lower() != "id" or own <= unwanted | _PART_NAMES:
                    words |= own
            named = bool(words & unwanted)
            pure = named and words <= unwanted | _PART_NAMES
        aside |= pure
        if tag not in _TEXT_BLOCKS:
            given = _CLASS.search(attributes)
            classes = sorted(re.sub(r"\d+", "", next(filter(None, given.groups()), "")).lower().split()) if given else []
            path += "/" + ".".join([tag, *classes])
        if named and not pure and tag not in _TEXT_BLOCKS:
            doubtful = (*doubtful, path)
            if words & unwanted <= _TOPICS:
                self._topical.add(path)
        self._open.append((tag, path, aside, doubtful))

    def _close(self, tag: str) -> None:
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                return

    def _cleared_of_doubt(self) -> set[str]:
        """Doubtful containers that are no boilerplate after all.

        Some hold most of the running text, as "content no-comments" may.
        Others, such as "cookie-recipe", are only named after what they are
        about, and hold more text than links.
        """
        total, held, running = 0, defaultdict(int), defaultdict(int)
        for _, text, linked, aside, doubtful in self.blocks:
            if not aside:
                worth = max(0, len(text) - 2 * linked)
                total += worth
                for path in set(doubtful):
                    held[path] += worth
                    running[path] += len(text) - 2 * linked
        return {path for path, worth in held.items() if 2 * worth > total or (path in self._topical and running[path] > 0)}

    def _unwanted(self, aside: bool, doubtful: tuple[str, ...], chosen: str = "") -> bool:
        """Whether a block is boilerplate when ``chosen`` is extracted; doubts about ``chosen`` and what is around it are settled."""
        return aside or any(d not in self._cleared and not f"{chosen}/".startswith(d + "/") for d in doubtful)

    def best(self) -> str | None:
        """The path of the article around the container with the most running text, or None if the page has none."""
        scores: dict[str, float] = defaultdict(float)
        for path, text, linked, aside, doubtful in self.blocks:
            if self._unwanted(aside, doubtful):
                continue
            worth = max(0, len(text) - 2 * linked) + 1
            # A container is worth its own text, and those around it a share that falls with each step out.
            for _ in range(4):
                last = path.rpartition("/")[2]
                scores[path] += worth * (1.5 if set(re.split(r"[^a-z]+", last)) & _MAIN_NAMES and last != "body" else 1)
                worth *= 0.7
                if not path:
                    break
                path = path.rpartition("/")[0]
        return self._widened(max(scores, key=lambda p: (scores[p], p))) if scores else None

    def _widened(self, path: str) -> str:
        """The outermost container around ``path`` that adds text of the article, such as its heading, but no boilerplate.

        An article element is taken whole.  Other containers are taken while
        they add running text and have no boilerplate before the text of
        ``path``, as a page's own header and navigation are.
        """
        parts = path.split("/")
        whole = next((k for k, part in enumerate(parts) if part.split(".")[0] == "article"), None)
        if whole is not None:
            return "/".join(parts[: whole + 1])
        best = path
        for k in range(len(parts) - 1, 1, -1):
            if parts[k - 1].split(".")[0] in ("body", "html"):
                break
            outer, adds, started = "/".join(parts[:k]), False, False
            for p, text, linked, aside, doubtful in self.blocks:
                if f"{p}/".startswith(path + "/"):
                    started = True
                elif f"{p}/".startswith(outer + "/"):
                    if self._unwanted(aside, doubtful):
                        if not started:
                            return best
                    elif 2 * linked > len(text):
                        return best
                    else:
                        adds = True
            if adds:
                best = outer
        return best

    def agreed(self, paths: Iterable[str]) -> str:
        """The text at the first of ``paths`` that has any on this page."""
        here: set[str] = {""}
        for path, *_ in self.blocks:
            while path not in here:
                here.add(path)
                path = path.rpartition("/")[0]
        return next((text for p in paths if p in here and (text := self.within(p))), "")

    def within(self, path: str) -> str:
        """The text at and below ``path`` without boilerplate, a line for each block."""
        return "\n".join(text for p, text, _, aside, doubtful in self.blocks if not self._unwanted(aside, doubtful, path) and (p == path or p.startswith(path + "/") or not path))


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#:]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, paths): every path that several pages of the host voted for, most votes first."""

    @F.pandas_udf("string")
    def vote(htmls: pd.Series) -> pd.Series:
        return pd.Series([Blocks(h or "").best() for h in htmls], dtype=object)

    votes = pages.select(host(F.col("url")).alias("host"), vote("html").alias("path")).where("path is not null")
    shared = votes.groupBy("host", "path").agg(F.count("*").alias("votes")).where("votes > 1")
    best = shared.groupBy("host").agg(F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("rank"), "path"))).alias("paths"))
    return best.select("host", F.col("paths.path").alias("paths"))


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    ``pages`` has page_id, url and html.  A page without any of its host's
    paths is extracted at its own best one.  NULL or empty pages, and pages of
    nothing but boilerplate, have the empty text.  Pages without a host vote
    together; repeated rows are extracted each on its own.
    """

    @F.pandas_udf("binary")
    def zipped(htmls: pd.Series) -> pd.Series:
        return pd.Series([zlib.compress((h or "").encode("utf-8", "surrogatepass"), 1) for h in htmls], dtype=object)

    @F.pandas_udf("string")
    def main_text(pages: pd.Series, paths: pd.Series) -> pd.Series:
        out = []
        for page, agreed in zip(pages, paths, strict=True):
            blocks = Blocks(zlib.decompress(page).decode("utf-8", "surrogatepass"))
            out.append(blocks.agreed(agreed if agreed is not None else ()) or blocks.within(blocks.best() or ""))
        return pd.Series(out, dtype=object)

    def dealt(frame: DataFrame, salt: Column) -> DataFrame:
        return frame.withColumn("salt", salt)

    agreed = dealt(host_paths(pages), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    own = pages.select("page_id", "url", zipped("html").alias("page"), host(F.col("url")).alias("host"))
    both = dealt(own, F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int")).join(agreed, ["host", "salt"], "left")
    return both.select("page_id", "url", main_text("page", "paths").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
