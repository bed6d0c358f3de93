"""The main text of web pages, found with the template that a host's pages share.

Pages are read as elements.  An element's place is its path of block elements with their names and classes.
Over all pages of a host, places that occur equally often on every page form a class.  A class belongs to the
template if at least half of the pages have it, its places always come in the same order, and places that repeat
lie in one part of the page.  The template's places, nested in each other, divide a page into slots.  A slot is
main text unless it is named as something else (menus, adverts, comments and the like), lies outside the page's
article, or, on hosts that mark no article, is mostly links or has the same text on every page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import free_name, map_texts, stored

_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?>(?:"[^"]*"|'[^']*'|[^'">])*)|[^>]*)(>|$)|[^<]+|<""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
# Elements that are part of a line of text.
_INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split())
# Elements whose content is no markup, up to their end tag.
_RAW = {"script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
# An element of these ends an open one of the same set, up to the container named after it.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
# Elements and words of class names, ids and roles that mark other things than the page's article.
_OTHER_TAGS = set("nav footer aside form head script style title noscript template iframe button select textarea dialog menu svg object".split())
_OTHER_WORDS = set("""ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies consent disclaimer discussion disqus footer login menu modal nav navbar navigation newsletter
    notice notices notification pager pagination popup promo promotion recommended related replies respond share sharing sidebar signup
    social sponsor sponsored subscribe teaser toolbar widget""".split())
_WHOLE = {"html", "body", "main", "article"}  # named for what they contain, such as "comments-open"
_ARTICLE = re.compile(r"/(?:article|main)(?=[./]|$)|/[^/]*\.(?:articlebody|main)(?=[./]|$)")
_HEADER = re.compile(r"/(?:header|hgroup)(?=[./]|$)|/[^/]*\.(?:header|masthead)(?=[./]|$)")
MAX_DEPTH = 60  # deeper elements count to the one at this depth


def _names_other(name: str) -> bool:
    """Whether a class name or id marks other things than the article; "has-sidebar" and "no-ads" don't."""
    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()))
    return not _OTHER_WORDS.isdisjoint(words) and words.isdisjoint(("has", "with", "no", "without"))


class _Places:
    """The places of elements, each computed once: the text of a tag below a place gives the same place every time."""

    def __init__(self):
        self.known = {}

    def below(self, place: str, tag: str, attributes: str) -> str:
        key = place, tag, attributes
        if key not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            names, other = [], tag in _OTHER_TAGS
            for name, value in _ATTRIBUTE.findall(attributes):
                name, value = name.lower(), value.strip("\"'")
                if name in ("class", "id", "role", "itemprop"):
                    names += re.sub(r"\d+", "0", re.sub(r"[/.]", "-", value.lower())).split()[:4]
                    other |= tag not in _WHOLE and any(map(_names_other, value.split()))
                elif name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value):
                    other = True
            self.known[key] = f"{place}/{'!' if other else ''}{'.'.join([tag, *names])}"
        return self.known[key]


def blocks(html: str, places: _Places) -> Iterator[tuple[str, str, int]]:
    """The page's elements and blocks of text in order: place, text (empty for an element's start), characters in links."""
    stack, place, text, linked, in_link, at = [("", "")], "", [], 0, False, 0

    def block() -> tuple[str, str, int]:
        nonlocal text, linked
        found, text = " ".join("".join(text).split()), []
        found, linked = (place, found, linked), 0
        return found

    end = len(html)
    while at < end:
        token = _TOKEN.match(html, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            if token[0][0] != "<" or len(token[0]) == 1:
                piece = unescape(token[0]) if "&" in token[0] else token[0]
                text.append(piece)
                linked += len(piece) if in_link else 0
            continue
        tag = tag.lower()
        if tag in _INLINE:
            in_link = not token[1] if tag == "a" else in_link
            continue
        if text:
            yield block()
        if token[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag in _RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            at = close.end() if close else end
        elif tag not in _EMPTY and token[4]:
            if stack[-1][0] in ("p", "head"):
                stack.pop()
            ended, within = _ENDS.get(tag, ((), ()))
            for i in range(len(stack) - 1, 0, -1) if ended else ():
                if stack[i][0] in within:
                    break
                if stack[i][0] in ended:
                    del stack[i:]
            below = stack[-1][1]
            stack.append((tag, places.below(below, tag, token[3]) if len(stack) <= MAX_DEPTH else below))
            yield stack[-1][1], "", 0
        place = stack[-1][1]
    if text:
        yield block()


def host(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


_SHAPES = ("host string, places array<string>, pages bigint, seen array<struct<one:bigint,two:bigint,times:bigint,chars:bigint,"
           "linked:bigint,least:bigint,most:bigint>>")


def shapes(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """What the pages of each host are made of, pages with the same places (in order of their first element) together.

    ``seen`` has for each place two sums over pages of a number made from the page and how often it has the
    place.  Places with equal sums occur equally often on every page.  Texts are summed up as their sizes and
    the least and greatest of their hashes, which agree if all pages have the same text there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Places()
        for batch in batches:
            sums = {}
            for name, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                html, found = html.as_py() or "", {}
                for place, text, linked in blocks(html, known):
                    entry = found.setdefault(place, [0, 0, 0, []])
                    if text:
                        entry[1] += len(text)
                        entry[2] += min(linked, len(text))
                        entry[3].append(text)
                    else:
                        entry[0] += 1
                page, rows = xxhash.xxh3_64_digest(html.encode("utf-8", "replace")), []
                for times, chars, linked, texts in found.values():
                    mark = xxhash.xxh3_64_intdigest(page, times)
                    own = xxhash.xxh3_64_intdigest("\n".join(texts).encode("utf-8", "replace")) >> 1
                    rows.append((mark >> 32, mark & 0xFFFFFFFF, times, chars, linked, own, own))
                rows = np.array(rows, np.int64).reshape(-1, 7)
                held = sums.setdefault((name, tuple(found)), [0, rows])
                if held[0]:
                    held[1][:, :5] += rows[:, :5]
                    held[1][:, 5] = np.minimum(held[1][:, 5], rows[:, 5])
                    held[1][:, 6] = np.maximum(held[1][:, 6], rows[:, 6])
                held[0] += 1
            names = ("one", "two", "times", "chars", "linked", "least", "most")
            seen = [[dict(zip(names, r)) for r in rows.tolist()] for _, rows in sums.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in sums], pa.string()), pa.array([list(p) for _, p in sums], pa.list_(pa.string())),
                 pa.array([n for n, _ in sums.values()], pa.int64()),
                 pa.array(seen, pa.list_(pa.struct([(n, pa.int64()) for n in names])))], names=["host", "places", "pages", "seen"])

    return pages.select(host(F.col(f"`{url_col}`")).alias("host"), F.col(f"`{html_col}`")).mapInArrow(count, _SHAPES)


def templates(shapes: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The template of each ``host``: a line for each of its places, ``+`` before those with main text, ``-`` before others.

    Only places on at least ``min_share`` of a host's pages can be in its template, so its size is bounded by
    that of its pages.
    """
    each = shapes.select("host", "pages", F.xxhash64("places").alias("shape"), F.posexplode(F.arrays_zip("places", "seen")).alias("at", "p"))
    each = each.select("host", "pages", "shape", "at", F.col("p.places").alias("place"), "p.seen.*")
    total = lambda name: F.sum(name).alias(name)
    places = each.groupBy("host", "place").agg(
        *map(total, ("pages", "one", "two", "times", "chars", "linked")), F.min("least").alias("least"), F.max("most").alias("most"))
    sizes = shapes.groupBy("host").agg(F.sum("pages").alias("all_pages"))
    places = places.join(sizes, "host").where(F.col("pages") >= min_share * F.col("all_pages"))
    places = stored(places.withColumn("class", F.struct("one", "two")).drop("one", "two"), "page_text", "places")
    # A class is in order if its places follow each other in the same way in all shapes that have them.
    order = each.select("host", "shape", "at", "place").distinct().join(places.select("host", "place", "class"), ["host", "place"])
    order = order.groupBy("host", "class", "shape").agg(F.hash(F.transform(F.sort_array(F.collect_list(F.struct("at", "place"))), lambda x: x["place"])).alias("order"))
    ordered = order.groupBy("host", "class").agg((F.min("order") == F.max("order")).alias("ordered")).where("ordered")
    return places.join(ordered, ["host", "class"], "left").select(
        "host", "place", "pages", "times", "chars", "linked", (F.col("least") == F.col("most")).alias("same"), F.hash("class").alias("class"),
        F.coalesce("ordered", F.lit(False)).alias("ordered")).groupBy("host").applyInPandas(_deduced, "host string, template string")


def _within(place: str, outer: str) -> bool:
    return place == outer or place.startswith(outer + "/")


def _deduced(places: pd.DataFrame) -> pd.DataFrame:
    """One host's template from its places."""
    kept = []
    for _, own in places[places.ordered].groupby("class"):
        tops = [p for p in own.place if not any(_within(p, q) for q in own.place if q != p)]
        if (own.times <= own.pages).all() or len({p.rpartition("/")[0] for p in tops}) == 1:  # nested in one slot
            kept.append(own)
    if not kept:
        return pd.DataFrame({"host": places.host[:1], "template": [""]})
    found = pd.concat(kept).sort_values("place")
    main = main_slots(found)
    lines = [("+" if is_main else "-") + place for place, is_main in zip(found.place, main)]
    return pd.DataFrame({"host": places.host[:1], "template": ["\n".join(lines)]})


def main_slots(slots: pd.DataFrame) -> list[bool]:
    """Which slots of a template have main text."""
    named = [is_article_text(p) for p in slots.place]
    if any(x for x, chars in zip(named, slots.chars) if chars):
        return [bool(x) for x in named]
    fits = np.array([x is None for x in named]) & (slots.linked * 2 <= slots.chars).to_numpy()
    varied = fits & ~(slots.same & (slots.pages > 2)).to_numpy()
    return (varied if slots.chars[varied].sum() else fits).tolist()


def is_article_text(place: str) -> bool | None:
    """Whether a place's names make it part of an article; None if they don't tell."""
    article = _ARTICLE.search(place)
    if "/!" in place or "/article" in place[article.end():] if article else "/!" in place or _HEADER.search(place):
        return False  # an article within another is a comment on it
    return True if article else None


def extract(pages: DataFrame, keep: list[str], into: str = "text", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The ``keep`` columns of every page and its main text.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by
    one space in the order of the page.  A null or empty page, or one without an article, has an empty text.
    Pages without a host are taken as one host.  Repeated rows are returned as often as they occur, and count as
    pages of their own.  An empty table gives no rows.
    """
    found = templates(stored(shapes(pages, url_col, html_col), "page_text", "shapes"))
    found = stored(found, "page_text", "templates")
    name, both = free_name(pages, "host"), free_name(pages, "page")
    joined = pages.withColumn(name, host(F.col(f"`{url_col}`"))).join(found.select(F.col("host").alias(name), "template"), name, "left")
    page = F.concat(F.coalesce("template", F.lit("")), F.lit("\0"), F.coalesce(F.col(f"`{html_col}`"), F.lit("")))
    return map_texts(joined.select(*[F.col(f"`{c}`") for c in keep], page.alias(both)), both, keep, f"`{into}` string", _extractor)


def _extractor():
    known, slots = _Places(), {}

    def is_main(template: str, place: str) -> bool:
        """The slot of a place is that of the nearest place in the template; names decide where they tell."""
        own = slots.get(template)
        if own is None:
            if len(slots) > 1000:
                slots.clear()
            # Without a template, all that isn't named otherwise is main text.
            own = slots[template] = {"": not template, **{line[1:]: line[0] == "+" for line in template.split("\n") if line}}
        if place not in own:
            named = is_article_text(place)
            own[place] = is_main(template, place.rpartition("/")[0]) if named is None else named
        return own[place]

    def texts(pages: list[bytes]) -> list[pa.Array]:
        found = []
        for page in pages:
            template, _, html = page.decode("utf-8", "replace").partition("\0")
            found.append(" ".join(text for place, text, _ in blocks(html, known) if text and is_main(template, place)))
        return [pa.array(found, pa.string())]

    return texts
