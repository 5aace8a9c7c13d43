"""The main text of web pages, by rules on text blocks.

A page is cut into blocks at block-level tags. The first pass decides the clear cases: blocks inside menus,
adverts and the like are not content, nor are link lists; prose in the page's article is, as are long blocks
rich in stop words. The second pass gives each block still open the label of its nearest decided neighbour. On a page
without any clear content, such as one of short paragraphs or in a language without known stop words, open blocks stay.
If all text lies in containers that their names or a form mark as boilerplate, those marks are left out of account.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tags that end the block before them.
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav noscript ol option p pre section select
    summary table tbody td tfoot th thead title tr ul""".split())

#: Tags whose whole content is never main text.
DROPPED_TAGS = frozenset("""aside button canvas dialog footer form head iframe menu nav noscript object script select style svg
    template textarea title""".split())

#: Tags without content or end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Words that name menus, notices, adverts, side matter and reader comments in a class, id or role.
DROPPED_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    contentinfo consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices popup
    promo promos promotion related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets""".split())

#: Words that may stand beside those without changing what they name, as in site-header; has-sidebar names something else.
PLAIN_NAMES = frozenset("""area bar block bottom box container content global inner left links list main outer page panel posts primary right secondary
    section site slot sticky top unit wrap wrapper""".split())

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""a and are as at be by for from in is it of on or that the this to was were with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au aux avec ce dans de des du elle en est et la le les par pas pour que qui sur un une
    al como con del el es las lo los no para por se su una y""".split())

LONG, DENSE, LINKED = 80, 0.2, 0.5


def _is_dropped(names: str) -> bool:
    """Whether one of an element's names says that it is boilerplate."""
    return any(DROPPED_NAMES.intersection(words) and DROPPED_NAMES.union(PLAIN_NAMES).issuperset(words)
               for words in (re.findall(r"[a-z]+", name) for name in names.lower().split()))


class _Blocks(HTMLParser):
    """Collects [text parts, linked characters, in article, boilerplate by its container]."""

    def __init__(self, only_tags: bool = False) -> None:
        """With ``only_tags``, names don't make a container boilerplate, nor does a form."""
        super().__init__(convert_charrefs=True)
        self.only_tags = only_tags
        self.seen = False
        self.open: list[tuple[str, bool]] = []
        self.blocks: list[list] = []
        self.dropped = self.article = self.links = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self.fresh = True
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
            self.handle_endtag(tag)
        named = not self.only_tags and any(k in ("class", "id", "role") and v and _is_dropped(v) for k, v in attrs)
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        if tag in ("article", "main") and not named and not self.seen:
            # The page's first article is content whatever holds it: a form around the whole page, or a menu that never ends.
            self.open, self.dropped, self.seen = [(t, False) for t, _ in self.open], 0, True
        drop = tag not in ("html", "body") and (
            tag in DROPPED_TAGS and not (tag == "form" and self.only_tags) or hidden or tag == "header" and not self.article or named)
        self.open.append((tag, drop))
        self._count(tag, drop, 1)

    def _count(self, tag: str, drop: bool, by: int) -> None:
        self.dropped += by * drop
        self.article += by * (tag in ("article", "main"))
        self.links += by * (tag == "a")

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.fresh = True
        if any(t == tag for t, _ in self.open):
            while True:
                last, drop = self.open.pop()
                self._count(last, drop, -1)
                if last == tag:
                    return

    def handle_data(self, data: str) -> None:
        if self.fresh:
            self.blocks.append([[], 0, self.article > 0, self.dropped > 0])
            self.fresh = False
        self.blocks[-1][0].append(data)
        self.blocks[-1][1] += len(data) * (self.links > 0)


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty if it has none."""
    return _text_of(html or "", False) or _text_of(html or "", True)


def _text_of(html: str, only_tags: bool) -> str:
    parser = _Blocks(only_tags)
    parser.feed(html)
    parser.close()
    texts, labels, prose = [], [], []
    for parts, linked, article, dropped in parser.blocks:
        text = " ".join("".join(parts).split())
        if text:
            texts.append(text)
            labels.append(_decide(text, linked, article, dropped))
            prose.append(linked <= LINKED * len(text))
    if True not in labels:
        labels = [label is None and unlinked for label, unlinked in zip(labels, prose, strict=True)]
    return "\n".join(t for t, keep in zip(texts, _inherit(labels), strict=True) if keep)


def _decide(text: str, linked: int, article: bool, dropped: bool) -> bool | None:
    """First pass: True for content, False for boilerplate, None if open."""
    if dropped:
        return False
    if linked > LINKED * len(text):
        return None if article else False
    if article:
        return True
    if len(text) < LONG:
        return None
    words = text.lower().split()
    return True if sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= DENSE * len(words) else None


def _inherit(labels: list[bool | None]) -> list[bool]:
    """Second pass: open blocks take the nearest decided label; content wins a tie."""
    far = len(labels) + 1
    best = [(0, x) if x is not None else (far, False) for x in labels]
    for order in (range(len(labels)), reversed(range(len(labels)))):
        distance, label = far, False
        for i in order:
            distance += 1
            if labels[i] is not None:
                distance, label = 0, labels[i]
            elif distance < best[i][0] or distance == best[i][0] and label:
                best[i] = (distance, label)
    return [x for _, x in best]


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add each page's main text; a null or empty page has an empty one.

    Every row is kept, repeated ones too. Other columns stay; one already named like ``into`` is replaced.
    """
    kept = [c for c in pages.columns if c != into]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*kept, into])

    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField(into, T.StringType())])
    return pages.select(*kept, F.col(html).cast("string").alias("__html")).mapInArrow(extract, schema)
