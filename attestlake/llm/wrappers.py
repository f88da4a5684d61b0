"""Main text of web pages, read through wrappers inferred for each host.

Pages of a host come from few templates. A page becomes a stream of slots, one
for each block of text, named by the elements around it. A wrapper is a regular
expression over slots without alternatives. It starts as one page's stream and
is aligned with the next, again and again: where they differ, slots become
optional, and slots that recur become a repeated group. In the end it accepts
all pages of the host.

The texts in a slot are compared between pages as well. A text that each page
repeats, such as a menu or a notice, belongs to the template; only what differs
can be the article. Which slots hold it is decided once on the wrapper, so pages
of a host are treated alike, and a page is read by picking these slots from its
stream, less the template's texts. What a page itself puts in an article or main
element is never taken for template.
"""

from __future__ import annotations

import html
import re
from hashlib import blake2b
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attestlake.llm.url_filter import host_of
from attestlake.sources.scratch import materialise

# Comments, elements whose content is no markup, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg|object|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ROLE = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that close themselves where the next block begins.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option h1 h2 h3 h4 h5 h6 html body head".split())
# Elements, and words in their class, id or role, that surround no main text.
ASIDE = frozenset("nav header footer aside form button menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads adbox advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice notification overlay pager "
    "pagination popup promo recommended related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that, joined with one of these, still name such a part: site-header, but not has-sidebar.
PLACE_WORDS = frozenset(
    "area bar block body bottom box button container content entry footer global group header icon inner item items left link links list "
    "main page post primary right secondary section site slot text top unit".split()
)
MAIN = frozenset(["article", "main"])
LONGEST_GROUP = 4


class Slot(NamedTuple):
    """A piece of a wrapper: one slot name, or several in a group."""

    names: tuple[str, ...]
    repeated: bool = False
    optional: bool = False


def _label(name: str, attributes: str) -> str:
    if name in MAIN:
        return "+" + name
    names = [set(_WORDS.findall(n)) for found in _ROLE.findall(attributes) for n in "".join(found).lower().split()]
    if name in ASIDE or any(words & ASIDE_WORDS and words <= ASIDE_WORDS | PLACE_WORDS for words in names):
        return "-" + name
    return name


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """(slot name, text) of each block of text, in page order.

    A slot's name lists the open elements; a leading ``-`` marks one that
    surrounds no main text, a ``+`` one that does. Missing end tags are
    tolerated. References are decoded and white space is made single spaces.
    """
    path: list[tuple[str, str]] = []
    text: list[str] = []
    at = 0

    def ended() -> Iterator[tuple[str, str]]:
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            yield "/".join(label for _, label in path), words

    for tag in _MARKUP.finditer(page):
        text.append(html.unescape(page[at : tag.start()]))
        at = tag.end()
        closing, name = tag[2], (tag[3] or "").lower()
        if tag[1] or not name:
            continue
        if name in INLINE:
            continue
        yield from ended()
        if closing:
            if any(name == open_name for open_name, _ in path):
                while path.pop()[0] != name:
                    pass
        elif name not in VOID and name not in LOOSE:
            path.append((name, _label(name, tag[4])))
    text.append(html.unescape(page[at:]))
    yield from ended()


def fold(names: list[str]) -> tuple[Slot, ...]:
    """A stream of slot names with recurring runs as repeated groups."""
    out: list[Slot] = []
    for name in names:
        if not (out and out[-1].names == (name,)):
            out.append(Slot((name,)))
        else:
            out[-1] = Slot((name,), True)
    for size in range(2, LONGEST_GROUP + 1):
        at = 0
        while at + 2 * size <= len(out):
            group, after = (tuple(n for s in out[i : i + size] for n in s.names) for i in (at, at + size))
            if group == after:
                end = at + 2 * size
                while tuple(n for s in out[end : end + size] for n in s.names) == group:
                    end += size
                out[at:end] = [Slot(group, True)]
            at += 1
    return tuple(out)


@lru_cache(maxsize=4096)
def align(one: tuple[Slot, ...], other: tuple[Slot, ...]) -> tuple[Slot, ...]:
    """The wrapper that accepts what either accepts.

    Slots of the longest common subsequence are merged; all others become
    optional.
    """
    lengths = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
    for i in reversed(range(len(one))):
        for j in reversed(range(len(other))):
            lengths[i][j] = 1 + lengths[i + 1][j + 1] if one[i].names == other[j].names else max(lengths[i + 1][j], lengths[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(one) or j < len(other):
        if i < len(one) and j < len(other) and one[i].names == other[j].names:
            out.append(Slot(one[i].names, one[i].repeated or other[j].repeated, one[i].optional or other[j].optional))
            i, j = i + 1, j + 1
        elif j == len(other) or i < len(one) and lengths[i + 1][j] >= lengths[i][j + 1]:
            out.append(one[i]._replace(optional=True))
            i += 1
        else:
            out.append(other[j]._replace(optional=True))
            j += 1
    return tuple(out)


class Texts(NamedTuple):
    """What the pages that have a slot hold in it."""

    pages: int
    # Least and greatest fingerprint of a page: equal if all are copies of one.
    low: int
    high: int
    # Fingerprints of the texts that each of the pages has there, and whether none has others.
    common: frozenset[int]
    alike: bool = True

    def merged(self, other: Texts) -> Texts:
        alike = self.alike and other.alike and self.common == other.common
        return Texts(self.pages + other.pages, min(self.low, other.low), max(self.high, other.high), self.common & other.common, alike)


def fingerprint(*texts: str) -> int:
    return int.from_bytes(blake2b("\0".join(texts).encode(errors="surrogatepass"), digest_size=8).digest(), signed=True)


@lru_cache(maxsize=4096)
def compared(name: str) -> bool:
    """Whether texts in this slot may be template: not those set aside anyway, nor those in article and main elements."""
    labels = name.split("/")
    return not any(label[:1] == "-" or label[:1] == "+" and label[1:] in MAIN for label in labels)


def texts_of(page: list[tuple[str, str]]) -> dict[str, Texts]:
    """The texts in each slot of one page; the slot "*" stands for the page."""
    if not page:
        return {}
    found: dict[str, set[int]] = {"*": set()}
    for name, text in page:
        if compared(name):
            found.setdefault(name, set()).add(fingerprint(name, text))
    whole = fingerprint(*[text for name, text in page if "-" not in {label[:1] for label in name.split("/")}]) if len(found) > 1 else 0
    return {name: Texts(1, whole, whole, frozenset(texts)) for name, texts in found.items()}


def merge_texts(one: dict[str, Texts], other: dict[str, Texts]) -> dict[str, Texts]:
    """In any order and grouping of the pages the result is the same."""
    return one | {name: one[name].merged(texts) if name in one else texts for name, texts in other.items()}


def template_of(texts: dict[str, Texts]) -> dict[str, Texts]:
    """The slots with texts of the template: on every page that has the slot, if that is half of the host's pages at least.

    Pages that are all copies of one don't show what is template.
    """
    return {name: t for name, t in texts.items() if t.common and t.low != t.high and 2 * t.pages >= texts["*"].pages}


def main_slots(names: frozenset[str]) -> frozenset[str]:
    """The slots that hold main text: those in marked elements, or else all that aren't set aside."""
    kept = {n for n in names if "-" not in {label[:1] for label in n.split("/")}}
    marked = {n for n in kept if any(label[:1] == "+" for label in n.split("/"))}
    return frozenset(marked or kept)


def written(wrapper: tuple[Slot, ...]) -> str:
    """The wrapper as a regular expression: slots end in a blank."""
    return "".join(f"(?:{''.join(n + ' ' for n in s.names)}){('?', '*')[s.repeated] if s.optional else '+' * s.repeated}" for s in wrapper)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, the main ``slots`` of its wrapper and the texts of its ``template``, from all its pages.

    Pages need ``host`` and ``html``. Each task aligns the pages it reads, one
    after the other, and then the partial wrappers of a host are aligned. A
    slot in which no page has a text of its own is no main slot.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[Slot, ...]] = {}
        texts: dict[str, dict[str, Texts]] = {}
        for batch in batches:
            for host, html_text in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                page = list(blocks(html_text))
                stream = fold([name for name, _ in page])
                found[host] = align(found[host], stream) if host in found else stream
                texts[host] = merge_texts(texts.get(host, {}), texts_of(page))
        yield packed(found, texts)

    def packed(found: dict[str, tuple[Slot, ...]], texts: dict[str, dict[str, Texts]]) -> pa.RecordBatch:
        rows = [[{"names": s.names, "repeated": s.repeated, "optional": s.optional} for s in w] for w in found.values()]
        kind = pa.list_(pa.struct([("names", pa.list_(pa.string())), ("repeated", pa.bool_()), ("optional", pa.bool_())]))
        held = [[{"slot": name, **t._asdict(), "common": sorted(t.common)} for name, t in texts[host].items()] for host in found]
        fields = [("slot", pa.string()), ("pages", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("common", pa.list_(pa.int64())), ("alike", pa.bool_())]
        columns = [pa.array(found.keys(), pa.string()), pa.array(rows, kind), pa.array(held, pa.list_(pa.struct(fields)))]
        return pa.RecordBatch.from_arrays(columns, ["host", "wrapper", "texts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, slots, templates, forms = [], [], [], []
            for host, wrappers, held in zip(batch["host"].to_pylist(), batch["wrappers"].to_pylist(), batch["texts"].to_pylist(), strict=True):
                parts = [tuple(Slot(tuple(s["names"]), s["repeated"], s["optional"]) for s in w) for w in wrappers]
                whole = reduce(align, parts)
                hosts.append(host)
                texts = [{t["slot"]: Texts(t["pages"], t["low"], t["high"], frozenset(t["common"]), t["alike"]) for t in part} for part in held]
                template = template_of(reduce(merge_texts, texts))
                slots.append(sorted(main_slots(frozenset(n for s in whole for n in s.names if n not in template or not template[n].alike))))
                templates.append(sorted(text for t in template.values() for text in t.common))
                forms.append(written(whole))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(slots, pa.list_(pa.string())), pa.array(templates, pa.list_(pa.int64())), pa.array(forms, pa.string())],
                ["host", "slots", "template", "wrapper"],
            )

    form = "array<struct<names:array<string>,repeated:boolean,optional:boolean>>"
    held = "array<struct<slot:string,pages:long,low:long,high:long,common:array<long>,alike:boolean>>"
    partial = pages.mapInArrow(read, f"host string, wrapper {form}, texts {held}")
    # A host has as many different partial wrappers as tasks at most.
    gathered = partial.groupBy("host").agg(F.array_sort(F.collect_set("wrapper")).alias("wrappers"), F.collect_list("texts").alias("texts"))
    return gathered.mapInArrow(merge, "host string, slots array<string>, template array<long>, wrapper string")


def main_texts(pages: DataFrame) -> DataFrame:
    """The article of each page, without menus, notices, adverts and the like.

    Returns one row per row of ``pages``: ``page_id``, ``url``, ``text`` (its
    blocks in page order, joined by a blank) and ``n_chars``. A null page is
    empty, and so is the text of a page without main text. Pages without a
    host share one wrapper. A page that has none of its host's main slots is
    read by its own, less the texts of the host's template.
    """
    read = pages.select("page_id", "url", host_of("url").alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    wrappers = materialise(infer_wrappers(read.select("host", "html")).select(F.col("host").alias("of"), "slots", "template"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, slots, template in zip(batch["html"].to_pylist(), batch["slots"].to_pylist(), batch["template"].to_pylist(), strict=True):
                found, main, known = list(blocks(page)), set(slots or ()), set(template or ())
                if known:
                    found = [(name, text) for name, text in found if not (compared(name) and fingerprint(name, text) in known)]
                if main.isdisjoint(name for name, _ in found):
                    main = main_slots(frozenset(name for name, _ in found))
                texts.append(" ".join(text for name, text in found if name in main))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    joined = read.join(wrappers, read["host"] == wrappers["of"], "left").select("page_id", "url", "html", "slots", "template")
    texts = joined.mapInArrow(extract, f"page_id {id_type}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
