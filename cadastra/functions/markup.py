"""Elements of fetched listing pages, found as they nest.

Regular expressions can't follow nesting, so one small parser reads each page inside
Spark's Arrow batches and returns the raw texts of the elements that hold listing data.
The rules that turn these texts into fields are Spark expressions (see operators/pages).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose start ends an open paragraph.
BLOCK_TAGS = {"div", "dl", "footer", "form", "h1", "h2", "h3", "h4", "header", "hr", "ol", "p", "section", "table", "ul"}

# The elements whose texts hold a listing's fields.
TEXT_ELEMENTS = {
    "long_description": "div.txt_annonceauto.txt_annoncetrunc",
    "prix": "div.prixactionalerte-box div",
    "prix_offer": "div.im12_hd_prix div",
    "nom_annonceur": "p.ba-nameannonceur",
    "lab_dpe": "div.DPE_greyPadd div.DPE_ng_flex span.NoteActive",
    "conso": "div.DPE_consEnerTxt.newDPE span",
    "lab_gpe": "div.DPE_effSerreGlob.newDPE_glob div",
    "emission": "div.DPE_effSerreTxt span",
    "date_dpe": "p.mentions_detailimmo",
}

PAGE_TYPE = pa.struct([
    *[(name, pa.string()) for name in ("title", "short_description", "lien_annonceur", *TEXT_ELEMENTS)],
    ("criteria", pa.list_(pa.struct([("cls", pa.string()), ("text", pa.string()), ("spans", pa.list_(pa.string()))]))),
])
PAGE_SCHEMA = T.StructType([
    *[T.StructField(name, T.StringType()) for name in ("title", "short_description", "lien_annonceur", *TEXT_ELEMENTS)],
    T.StructField("criteria", T.ArrayType(T.StructType([
        T.StructField("cls", T.StringType()), T.StructField("text", T.StringType()), T.StructField("spans", T.ArrayType(T.StringType()))]))),
])

# Stands for ';' while links are resolved.
SEMICOLON = "\ue000"


@dataclass(slots=True)
class Element:
    """An element, the number of the one after its last descendant, and its span of texts."""
    number: int
    tag: str
    attributes: dict[str, str | None]
    classes: frozenset[str]
    text_from: int
    end: int = 0
    text_to: int = 0


class Markup(HTMLParser):
    """A page's elements in document order.  Elements left open end with their parent, list
    items also at the next item, paragraphs at the next block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self._texts: list[str] = []
        self._open: list[Element] = []
        self.feed(re.sub(r"&(?:nbsp|#160|#[xX][aA]0);", " ", html))
        self.close()
        self._end(0)

    def _end(self, depth: int) -> None:
        for element in self._open[depth:]:
            element.end, element.text_to = len(self.elements), len(self._texts)
        del self._open[depth:]

    def _end_last(self, tag: str, *borders: str) -> None:
        """End the innermost open element of this tag, unless a border lies between."""
        for depth in reversed(range(len(self._open))):
            if self._open[depth].tag == tag:
                return self._end(depth)
            if self._open[depth].tag in borders:
                return None

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self._end_last("li", "ul", "ol")
        elif tag in BLOCK_TAGS:
            self._end_last("p", "div", "li", "td")
        attributes = dict(reversed(attrs))  # the first of equal names counts
        element = Element(len(self.elements), tag, attributes, frozenset((attributes.get("class") or "").split()), len(self._texts))
        self.elements.append(element)
        self._open.append(element)
        if tag in VOID_TAGS:
            self._end(len(self._open) - 1)

    def handle_endtag(self, tag):
        self._end_last(tag)

    def handle_data(self, data):
        if not self._open or self._open[-1].tag not in ("script", "style"):
            self._texts.append(data)

    def text(self, element: Element) -> str:
        return "".join(self._texts[element.text_from:element.text_to])

    def select(self, path: str, inside: Element | None = None) -> Iterator[Element]:
        """Elements that a path of 'tag.class.class' steps reaches, each inside the one before."""
        step, _, rest = path.partition(" ")
        tag, *classes = step.split(".")
        for element in self.elements[inside.number + 1:inside.end] if inside else self.elements:
            if element.tag == tag and element.classes.issuperset(classes):
                if rest:
                    yield from self.select(rest, element)
                else:
                    yield element


def page_fields(html: str | None) -> dict:
    """The raw texts of a listing page's elements; None where an element is absent."""
    page = Markup(html or "")
    metas = {}
    for meta in page.select("meta"):
        metas.setdefault(meta.attributes.get("property"), meta.attributes.get("content"))
    links = (a.attributes["href"] for a in page.select("div.blocannonceur_linklist a") if a.attributes.get("href") is not None)
    texts = {name: next(map(page.text, page.select(path)), None) for name, path in TEXT_ELEMENTS.items()}
    criteria = [{"cls": li.attributes.get("class") or "", "text": page.text(li), "spans": [page.text(s) for s in page.select("span", li)]}
                for li in page.select("ul.crit-alignbloc li")]
    return texts | {"title": metas.get("og:title"), "short_description": metas.get("og:description"),
                    "lien_annonceur": next(links, None), "criteria": criteria}


def resolve(base: str | None, href: str) -> str:
    """A link as seen from its page.  urljoin drops a ';' at the end, so another character stands for it."""
    href = href.strip()
    if re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*:", href):
        return href
    try:
        return urljoin((base or "").replace(";", SEMICOLON), href.replace(";", SEMICOLON)).replace(SEMICOLON, ";")
    except ValueError:  # not a valid address
        return href


@F.arrow_udf(PAGE_SCHEMA)
def read_page(html: pa.Array) -> pa.Array:
    return pa.array([page_fields(x.as_py()) for x in html], PAGE_TYPE)


@F.arrow_udf(T.ArrayType(T.StringType()))
def read_links(html: pa.Array, url: pa.Array) -> pa.Array:
    """The resolved target of every anchor outside scripts and comments."""
    return pa.array([[resolve(u.as_py(), a.attributes["href"]) for a in Markup(h.as_py() or "").select("a")
                      if a.attributes.get("href") is not None] for h, u in zip(html, url)], pa.list_(pa.string()))
