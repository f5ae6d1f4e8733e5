"""The main text of web pages, found with a template inferred for each site.

A template is a regular expression without alternatives over the elements of a
page: under each element its kinds of child elements in order, each of them
optional, repeated or both, with slots where the text differs.  The pages of a
site are aligned one after another.  An element that one side lacks becomes
optional, several in a row become a repeated one, kinds that come in both orders
become a repeated group, and text that differs becomes a slot.  Every alignment
step adds up counts, orders and least and greatest digests, so pages can be
aligned in any order: tasks align their own, and Spark combines the results by
site.  No task holds the pages of a site, however many it has.

A page's text then comes from the slots of its site's template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.llm.batches import text_chunks
from citespark.llm.groups import attach
from citespark.session import materialized

#: Elements whose content is no markup.
RAW = set("script style textarea title noscript iframe template xmp noembed noframes".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that belong to the line of text around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var "
             "script style noscript template textarea select button iframe object canvas audio video svg".split())
#: An opening tag of these ends an open paragraph.
ENDS_PARAGRAPH = set("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: An opening tag closes an open element of the same set, up to the container named with it.
SIBLINGS = {name: (names, within) for names, within in [
    ({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"td", "th"}, {"tr", "table"}), ({"tr"}, {"table"}),
    ({"thead", "tbody", "tfoot"}, {"table"}), ({"option"}, {"select"})] for name in names}
#: Elements and roles that never hold the main text.
SIDE_ELEMENTS = set("nav footer aside form button select dialog menu object canvas audio video svg head".split()) | RAW
SIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar toolbar".split())
#: Words in the class or id of an element that say the same.
SIDE_WORDS = set(
    "nav navbar navigation menu menus sidebar sidebars aside footer masthead banner banners ad ads adv advert adverts advertisement advertising "
    "adsense promo promos promotion sponsor sponsored sponsors cookie cookies consent gdpr notice notices alert alerts popup modal overlay "
    "subscribe subscription newsletter signup login share sharing social related recommended comment comments commentlist reply replies disqus "
    "breadcrumb breadcrumbs pagination pager toolbar widget widgets form search skip".split())

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
#: The same without regard to quotes, for pages with an unclosed one.
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>")
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: ``no-sidebar`` and the like describe what surrounds an element.
LAYOUT = re.compile(r"\b(?:no|has|with|without)[-_]\w+", re.I)

#: Elements within that many others count as being beside each other.
DEEPEST = 60
#: Containers that can be the head of a page by their name.
HEADS = {"header", "div", "section", "table", "tr", "td"}

#: How surely text is the article: by its place in one, in the main part, or merely on the page.
ARTICLE, MAIN, PAGE, TEMPLATE = 2, 1, 0, -1
#: Text is part of the template if it is the same on all of at least so many pages.
LEAST_PAGES = 3
#: Elements on fewer than one in so many pages of a site stay out of its template.
RARE = 100
#: Templates of up to so many sites are sent to every task.
MOST_SENT = 10_000
FACTS = "host string, path string, next string, elements long, parents long, pages long, low long, high long, chars long, linked long, level int"


@lru_cache(100_000)
def kind_of(tag: str, attributes: str) -> tuple[str, bool, int]:
    """What elements of one kind share, whether they are beside the main text, and their level."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    words = {w.lower() for w in WORD.findall(LAYOUT.sub("", f"{found.get('class', '')} {found.get('id', '')}"))}
    role, shown = found.get("role", "").lower(), found.get("style", "").replace(" ", "").lower()
    side = tag in SIDE_ELEMENTS or role in SIDE_ROLES or "hidden" in found or "display:none" in shown
    side = side or tag not in ("html", "body", "main") and bool(words & SIDE_WORDS)
    level = ARTICLE if tag == "article" or "articlebody" in found.get("itemprop", "").lower() else MAIN if tag == "main" or role == "main" else PAGE
    return ".".join([tag, *sorted(words)]), side, level


class Page:
    """The elements of a page and its blocks of text, read once from start to end.

    ``elements`` holds the place of each element's parent and its path of kinds,
    ``blocks`` the element around each run of text, the text and how much of it
    is linked.  Text beside the main text is left out.  Unclosed elements end with
    their parent; a page cut off in the middle gives what can be read.
    """

    def __init__(self, html: str):
        self.elements: list[tuple[int, str]] = [(-1, "")]
        self.levels = [PAGE]
        self.blocks: list[tuple[int, str, int]] = []
        # Open elements: tag, place of the nearest block element, whether they are beside the main text.
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._names: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._read(html)

    def _flush(self) -> None:
        text = " ".join(unescape("".join(self._pieces)).split())
        if text:
            self.blocks.append((self._open[-1][1], text, self._linked))
        self._pieces.clear()
        self._linked = 0

    def _close(self, names: set[str], until: set[str]) -> None:
        """Close the innermost open element of ``names`` unless one of ``until`` lies within it."""
        if not any(self._names[name] for name in names):
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in names:
                if any(name not in INLINE for name, _, _ in self._open[i:]):
                    self._flush()
                self._names.subtract(name for name, _, _ in self._open[i:])
                del self._open[i:]
                return
            if self._open[i][0] in until:
                return

    def _start(self, name: str, attributes: str) -> None:
        if name in VOID and name != "hr":
            return
        if name not in INLINE:
            self._flush()
        if name in ENDS_PARAGRAPH:
            self._close({"p"}, ENDS_PARAGRAPH | {"td", "th", "li", "dd", "dt", "body"})
        if name in SIBLINGS:
            self._close(*SIBLINGS[name])
        if name == "hr":
            return
        self._names[name] += 1
        kind, side, level = kind_of(name, attributes)
        _, parent, beside = self._open[-1]
        if name in INLINE:
            self._open.append((name, parent, beside or side))
            return
        # The head of an article belongs to it, that of a page doesn't.
        side = side or self.levels[parent] == PAGE and name in HEADS and "header" in kind.split(".")
        above = self.elements[parent][1]
        if above.count("/") >= DEEPEST:
            above = above.rpartition("/")[0]
        self.elements.append((parent, f"{above}/{kind}"))
        self.levels.append(max(level, self.levels[parent]))
        self._open.append((name, len(self.elements) - 1, beside or side))

    def _read(self, html: str) -> None:
        place, size, tags, gone = 0, len(html), TAG, set()
        while place < size:
            start = html.find("<", place)
            start = size if start < 0 else start
            if start > place and not self._open[-1][2]:
                self._pieces.append(html[place:start])
                if any(name == "a" for name, _, _ in self._open[-3:]):
                    self._linked += start - place
            place = start
            if html.startswith("<!--", start):
                end = html.find("-->", start + 4)
                place = end + 3 if end >= 0 else size
            elif html.startswith(("<!", "<?"), start):
                end = html.find(">", start)
                place = end + 1 if end >= 0 else size
            elif html[start + 1:start + 2].isalpha() or html.startswith("</", start):
                tag = tags.match(html, start)
                if not tag and tags is TAG:
                    tags = PLAIN_TAG
                    tag = tags.match(html, start)
                if not tag:
                    # Either the page ends within a tag or this closes nothing, like "</>".
                    end = html.find(">", start)
                    place = end + 1 if end >= 0 else size
                    continue
                place, name = tag.end(), tag[2].lower()
                if tag[1]:
                    self._close({name}, set() if name not in INLINE else ENDS_PARAGRAPH - {"p"})
                    continue
                if name == "br":
                    self._pieces.append("\n")
                self._start(name, tag[3])
                if name in RAW and name not in gone:
                    end = re.compile(f"</{name}", re.I).search(html, place)
                    if end:
                        place = end.start()
                    else:
                        gone.add(name)
            elif start < size:
                if not self._open[-1][2]:
                    self._pieces.append("<")
                place = start + 1
        self._flush()


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _facts(page: Page) -> Iterator[tuple[str, str, list]]:
    """What one page says about each path, and about which of two siblings comes first.

    Further values: elements, parents with such a child, pages, least and greatest
    digest of the text, its length, how much of it is linked, and the level.
    """
    last: dict[int, str] = {}
    seen, paths = set(), set()
    for place, (parent, path) in enumerate(page.elements):
        yield path, "", [1, int((parent, path) not in seen), int(path not in paths), None, None, 0, 0, page.levels[place]]
        if last.get(parent, path) != path:
            yield last[parent], path, [1, 0, 0, None, None, 0, 0, PAGE]
        last[parent] = path
        seen.add((parent, path))
        paths.add(path)
    for place, text, linked in page.blocks:
        digest = _digest(text)
        yield page.elements[place][1], "", [0, 0, 0, digest, digest, len(text), linked, PAGE]
    digest = _digest("\n".join(text for _, text, _ in page.blocks))
    yield "", "", [0, 0, 0, digest, digest, 0, 0, PAGE]


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The facts of all pages of a batch, combined by site."""
    names = [c.split()[0] for c in FACTS.split(", ")]
    types = [pa.string()] * 3 + [pa.int64()] * 7 + [pa.int32()]
    for batch in text_chunks(batches, "html"):
        found: dict[tuple[str, str, str], list] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            for path, after, new in _facts(Page(html)):
                old = found.setdefault((host, path, after), new)
                if old is not new:
                    digests = [d for d in (old[3], old[4], new[3], new[4]) if d is not None]
                    found[host, path, after] = [
                        old[0] + new[0], old[1] + new[1], old[2] + new[2], min(digests, default=None), max(digests, default=None),
                        old[5] + new[5], old[6] + new[6], max(old[7], new[7])]
        columns = zip(*[(*key, *values) for key, values in found.items()])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def expression(items: list) -> str:
    """A template written as a regular expression over elements; ``#`` is a slot for text.

    ``items`` are rows of a site's ``template``.
    """
    elements = {i["path"]: i for i in items if not i["next"]}
    children: dict[str, list[str]] = {}
    for path in elements:
        if path:
            children.setdefault(path.rpartition("/")[0], []).append(path)
    later: dict[str, set[str]] = {path: set() for path in elements}
    for i in items:
        if i["next"] in elements and i["path"] in elements:
            later[i["path"]].add(i["next"])

    def reach(path: str) -> set[str]:
        found, todo = {path}, [path]
        while todo:
            new = later[todo.pop()] - found
            found |= new
            todo.extend(new)
        return found

    def written(path: str, grouped: bool = False) -> str:
        own = elements[path]
        parts = ["#" if own["slot"] else "text"] if own["chars"] else []
        after = {c: reach(c) for c in children.get(path, [])}
        # Fewer kinds can follow what comes later; kinds that follow each other form a group.
        for first in sorted(after, key=lambda c: (-len(after[c]), c)):
            group = sorted(c for c in after if c in after[first] and first in after[c])
            if len(group) == 1:
                parts.append(written(first))
            elif group[0] == first:
                parts.append(f"({' '.join(written(c, grouped=True) for c in group)})+")
        sign = "?" if grouped else ("*" if own["repeated"] else "?") if own["optional"] else "+" if own["repeated"] else ""
        inside = " ".join(parts)
        name = path.rpartition("/")[2]
        return (f"{name}({inside})" if inside else name) + sign if path else inside

    return written("")


def site_templates(pages: DataFrame) -> DataFrame:
    """The template of every site: ``host``, ``n_pages`` and its items as ``template``.

    ``pages`` has ``host`` and ``html``.  An item with an empty ``next`` is an element:
    its ``path``, whether it is ``optional`` or ``repeated`` under its parent, whether its
    text is a ``slot``, and the ``level`` of its text (``TEMPLATE`` if that is no content).
    Other items say that ``next`` can follow ``path``.  Elements on fewer than one in a
    hundred pages stay out, so a template's size doesn't grow with its site.
    """
    facts = pages.where("host is not null and html is not null").select("host", "html").mapInArrow(_aligned, FACTS)
    sums = [F.sum(c).alias(c) for c in ("elements", "parents", "pages", "chars", "linked")]
    facts = facts.groupBy("host", "path", "next").agg(*sums, F.min("low").alias("low"), F.max("high").alias("high"), F.max("level").alias("level"))
    facts = materialized(facts, "page-facts")
    items = F.collect_list(F.struct("path", "next", "elements", "parents", "pages", "low", "high", "chars", "linked", "level"))
    whole = facts.where("path = '' and next = ''").select("host", F.col("pages").alias("n_pages"), (F.col("low") != F.col("high")).alias("differ"))
    kept = facts.join(whole, "host").where(f"(next = '' and pages * {RARE} >= n_pages) or (next <> '' and elements * {RARE} >= n_pages)")
    sites = kept.groupBy("host", "n_pages", "differ").agg(items.alias("items"))
    # The number of elements at each path, to see where a child is missing.
    counts = F.map_from_entries(F.transform(F.filter("items", lambda i: i["next"] == ""), lambda i: F.struct(i["path"], i["elements"])))
    sites = sites.withColumn("counts", counts)

    def item(i: Column) -> Column:
        slot = ~((i["low"] == i["high"]) & (i["pages"] >= LEAST_PAGES) & F.col("differ"))
        parent = F.regexp_replace(i["path"], "/[^/]*$", "")
        content = (i["level"] == ARTICLE) | (slot & (i["linked"] * 2 <= i["chars"]))
        return F.struct(
            i["path"].alias("path"), i["next"].alias("next"), (i["parents"] < F.coalesce(F.col("counts")[parent], i["parents"])).alias("optional"),
            (i["elements"] > i["parents"]).alias("repeated"), F.coalesce(slot, F.lit(False)).alias("slot"), i["chars"].alias("chars"),
            F.when(content, i["level"]).otherwise(TEMPLATE).alias("level"))

    return sites.select("host", "n_pages", F.transform("items", item).alias("template"))


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``.

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and comments.  Character references are decoded, white space
    within a block becomes one space, and so do the borders of blocks.  Where a page
    has no article, the rest of its main part counts, or of the whole page, without
    text that its site repeats on every page and without lists of links.

    A null or empty page has an empty text.  Pages without a site in their ``url``
    are read without a template.  Rows may repeat, and each is read by itself.
    """
    host = F.lower(F.regexp_extract("url", r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", F.when(host != "", host).alias("host"), "html")
    slots = F.transform(F.filter("template", lambda i: (i["next"] == "") & (i["chars"] > 0)), lambda i: F.struct(i["path"], i["level"]))
    templates = materialized(site_templates(rows).select("host", "n_pages", slots.alias("slots")), "page-templates")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "html"):
            texts, known = [], {}
            for i, (site, html) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())):
                if site not in known:
                    known[site] = {s["path"]: s["level"] for s in batch.column("slots")[i].as_py() or []}
                page, slots = Page(html or ""), known[site]
                found = [(slots.get(page.elements[e][1], page.levels[e]), text) for e, text, _ in page.blocks]
                best = max((level for level, _ in found), default=TEMPLATE)
                texts.append(" ".join(text for level, text in found if level == best > TEMPLATE))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    # Whole pages are only moved where there are too many sites to send to every task.
    joined = rows.join(F.broadcast(templates), "host", "left") if templates.count() <= MOST_SENT else attach(rows, templates, "host", "n_pages")
    kind = rows.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(extracted, f"page_id {kind}, url string, text string")
