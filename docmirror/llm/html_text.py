"""The main text of web pages, found by scoring the element tree.

Paragraphs give points for their length and commas to the elements around them,
less the share of their text inside links.  The best container is kept with the
siblings that score well; page furniture is left out before scoring.  An
element that only its name, its role or being a form tells as furniture stays
when the article lies in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from docmirror.session import prepare_session

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
                      ruby s samp small span strike strong sub sup td th time tt u var wbr""".split())
#: Elements that never hold the text of an article.
FURNITURE = frozenset("""head title script style noscript template nav footer aside button select option textarea
                         iframe noembed noframes object embed svg canvas audio video map dialog menu""".split())
#: Furniture whose content is plain text up to its own end tag.
PLAIN = frozenset("title script style textarea iframe noembed noframes".split())
#: Furniture told by the element's role, class or id, unless the article lies in it.
ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog form menu menubar".split())
NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
                     cookie cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe
                     subscription signup login paywall sidebar menu menubar nav navbar navigation breadcrumb
                     breadcrumbs pagination pager toc footer masthead comment comments commentlist disqus reply
                     replies respond share sharing social related recommended recommendations widget toolbar""".split())
#: Names of what readers write, which can be longer than the article.
REPLIES = frozenset("comment comments commentlist disqus reply replies respond".split())
#: Elements that another one starting (or a parent ending) closes without an end tag.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table div article section main body html td th blockquote aside nav footer".split())
#: Elements that belong to the text around them, however short they are.
PARTS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl li dt dd tr pre blockquote table figure".split())
LEVELS = 5
#: Elements inside each other; browsers stop at this depth too.
DEPTH = 512

MARKUP = re.compile(r"<(?:[a-zA-Z!?/]|\Z)")
COMMENT_END = re.compile("--!?>")
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
#: One attribute; a value whose closing quote is missing runs to the end of the page.
ATTRIBUTE = re.compile(r"""[\s/]*+(?:([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?+)?+""")
#: A character reference that the end of the page cuts off.
CUT_REFERENCE = re.compile(r"&(?:#[xX]?[0-9a-fA-F]*|a|am|ap|apo|apos|l|g|q|qu|quo|n|nb|nbs)?\Z")


class _Element:
    __slots__ = ("tag", "parent", "first", "last", "dropped", "link", "score", "article", "suspect", "kind")

    def __init__(self, tag: str, parent: _Element | None, first: int, dropped: bool, link: bool, kind: str = ""):
        self.tag, self.parent, self.first, self.last = tag, parent, first, None
        self.dropped, self.link, self.score, self.kind = dropped, link, 0.0, kind
        #: The nearest <article> or <main>, and the nearest suspect, around the element or itself.
        self.article: _Element | None = self if tag in ("article", "main") else parent and parent.article
        self.suspect: _Suspect | None = parent and parent.suspect


class _Suspect:
    """An element that looks like furniture; whether it is, the text in it and around it tells."""

    __slots__ = ("around", "article", "whole", "replies", "dropped")

    def __init__(self, element: _Element, names: set[str], whole: bool):
        self.around, self.article = element.suspect, element.article
        self.whole, self.replies, self.dropped = whole, not REPLIES.isdisjoint(names), True


def _is_furniture(tag: str, attributes: dict[str, str], inside: set[str]) -> bool:
    if tag in FURNITURE or tag == "header" and not inside & {"article", "main"}:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    return ("hidden" in attributes or attributes.get("aria-hidden") == "true"
            or bool(re.search(r"display\s*:\s*none", attributes.get("style", ""), re.I)))


def _suspect(element: _Element, attributes: dict[str, str]) -> _Suspect | None:
    """The element as a suspect, if its tag, role, class or id makes it one."""
    if element.tag in ("html", "body", "article", "main"):
        return None
    classes, name = attributes.get("class", "").lower(), attributes.get("id", "").lower()
    words = NAMES.intersection(re.split(r"[^a-z]+", f"{classes} {name}")) if classes or name else set()
    told = element.tag == "form" or attributes.get("role", "") in ROLES
    if not told and not words:
        return None
    return _Suspect(element, words, told or not NAMES.isdisjoint(classes.split()))


class _Page:
    """Collects the text blocks of a page and the elements around them, in page order."""

    def __init__(self) -> None:
        self.root = self.at = _Element("", None, 0, False, False)
        self.elements, self.open, self.depth = [self.root], {}, 0
        self.blocks: list[tuple[_Element, str, int]] = []  # element, text, characters in links
        self.parts: list[str] = []
        self.linked = 0
        self.suspects: list[_Suspect] = []
        self.doubts: dict[int, _Element] = {}  # the parts that lie in suspects
        self.doubtful: dict[int, tuple[list[str], dict[int, _Element]]] = {}  # the blocks with such parts
        self.split_mains: set[_Element] = set()  # each <main> with an <article> in it

    def read(self, html: str) -> None:
        """Take in the page in one pass; a tag, comment or reference that its end cuts off counts as missing."""
        at, end = 0, len(html)
        while at < end:
            markup = MARKUP.search(html, at)
            start = markup.start() if markup else end
            if start > at:
                text = html[at:start]
                self.add_text(unescape(CUT_REFERENCE.sub("", text) if start == end else text))
            tag = TAG.match(html, start)
            if tag:
                at = self.read_tag(html, tag)
            elif html.startswith("<!--", start):
                close = COMMENT_END.search(html, start + 2)
                at = close.end() if close else end
            else:  # a declaration or an instruction
                at = html.find(">", start) + 1 or end
        while self.at.parent:
            self.close_element()
        self.end_block()
        self.root.last = len(self.blocks)
        self.clear_suspects()

    def read_tag(self, html: str, tag: re.Match) -> int:
        """Start or end an element; returns where the page goes on."""
        name, at, attributes = tag[2].lower(), tag.end(), {}
        while at < len(html) and html[at] != ">":
            found = ATTRIBUTE.match(html, at)
            if found[1]:
                attributes.setdefault(found[1].lower(), unescape(found[2] or found[3] or found[4] or ""))
            at = found.end()
        if at == len(html):
            return at
        if tag[1]:
            self.end_tag(name)
            return at + 1
        self.start_tag(name, attributes)
        if name in PLAIN and not (html[at - 1] == "/" and self.open.get("svg")):
            close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
            return close.start() if close else len(html)
        return at + 1

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                holder = self.at
                while holder.tag in INLINE and holder.parent:
                    holder = holder.parent
                if self.doubts:
                    self.doubtful[len(self.blocks)] = self.parts, self.doubts
                self.blocks.append((holder, text, min(self.linked, len(text))))
            self.parts, self.linked = [], 0
            if self.doubts:
                self.doubts = {}

    def close_element(self) -> None:
        if self.at.tag not in INLINE:
            self.end_block()
        elif self.at.tag in ("td", "th"):
            self.parts.append(" ")
        self.at.last = len(self.blocks)
        self.open[self.at.tag] -= 1
        self.depth -= 1
        self.at = self.at.parent

    def close_until(self, tags: set[str], scopes: frozenset[str]) -> None:
        """Close up to the nearest open element of ``tags``, if none of ``scopes`` lies between."""
        if not any(self.open.get(t) for t in tags):
            return
        found = self.at
        while found.tag not in tags:
            if found.tag in scopes or found.parent is None:
                return
            found = found.parent
        while self.at is not found.parent:
            self.close_element()

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.close_until({"p"}, SCOPES)
            if tag == "body":
                self.close_until({"head"}, frozenset())
        if tag in CLOSED_BY:
            self.close_until(CLOSED_BY[tag], SCOPES - CLOSED_BY[tag])
        if tag not in INLINE:
            self.end_block()
        inside = {t for t in ("article", "main") if self.open.get(t)}
        dropped = self.at.dropped or _is_furniture(tag, attributes, inside)
        if self.depth == DEPTH:
            self.close_element()
        around = self.at.article
        self.at = _Element(tag, self.at, len(self.blocks), dropped, self.at.link or tag == "a",
                           attributes.get("class", ""))
        if tag == "article" and around and around.tag == "main":
            self.split_mains.add(around)
        # Names in code tell its syntax.
        if not dropped and not self.open.get("pre") and not self.open.get("code"):
            suspect = _suspect(self.at, attributes)
            if suspect:
                self.at.suspect = suspect
                self.suspects.append(suspect)
        self.elements.append(self.at)
        self.open[tag] = self.open.get(tag, 0) + 1
        self.depth += 1

    def end_tag(self, tag: str) -> None:
        if tag not in VOID:
            self.close_until({tag}, frozenset() if tag not in INLINE else SCOPES - {tag})

    def add_text(self, data: str) -> None:
        if not self.at.dropped:
            if self.at.suspect:
                self.doubts[len(self.parts)] = self.at
            self.parts.append(data)
            if self.at.link:
                self.linked += len(data)

    def clear_suspects(self) -> None:
        """Take the text of suspects that are furniture out of the blocks."""
        if self.doubtful:
            self.judge_suspects()
            for i, (parts, doubts) in self.doubtful.items():
                gone = {j: e for j, e in doubts.items() if e.suspect.dropped}
                if gone:
                    holder, _, linked = self.blocks[i]
                    text = " ".join("".join([x for j, x in enumerate(parts) if j not in gone]).split())
                    linked -= sum(len(parts[j]) for j, e in gone.items() if e.link)
                    self.blocks[i] = holder, text, min(max(linked, 0), len(text))

    def judge_suspects(self) -> None:
        """Clear the suspects that hold the page's longest article or most of its text outside links."""
        total = paragraphs = 0
        articles: Counter[_Element] = Counter()
        inside: dict[_Suspect, set[_Element]] = {}
        held: Counter[_Suspect] = Counter()
        held_paragraphs: Counter[_Suspect] = Counter()
        for i, (holder, text, linked) in enumerate(self.blocks):
            n, paragraph = len(text) - linked, holder.tag in ("p", "pre", "blockquote")
            total += n
            paragraphs += n * paragraph
            if holder.article:
                articles[holder.article] += n
            parts, doubts = self.doubtful.get(i, ((), {}))
            for j, e in doubts.items():
                n = 0 if e.link else len(parts[j].strip())
                held[e.suspect] += n
                held_paragraphs[e.suspect] += n * paragraph
                if e.article is not e.suspect.article:
                    inside.setdefault(e.suspect, set()).add(e.article)
        longest = max(articles.values(), default=0)
        # The longest article in each suspect; inner suspects come last and add to those around them.
        longest_in = {s: max(articles[a] for a in found) for s, found in inside.items()}
        for s in reversed(self.suspects):
            if s.around and s in held:
                held[s.around] += held[s]
                held_paragraphs[s.around] += held_paragraphs[s]
                if s in longest_in or s.article is not s.around.article:
                    longest_in[s.around] = max(longest_in.get(s.around, 0), longest_in.get(s, 0),
                                               articles[s.article] if s.article is not s.around.article else 0)
        for s in self.suspects:  # outer ones come first
            if s.around and s.around.dropped:
                continue
            own = longest_in.get(s, 0)
            # Inside an article a word of a name may be its subject; only replies and teasers are articles again.
            by_subject = not s.whole and s.article and s.article not in self.split_mains and s not in longest_in
            if own < longest:  # the article may be short and its advertisement long, but not in paragraphs
                most = not s.replies and held_paragraphs[s] > 0.5 * paragraphs
            else:
                most = held[s] > total * (0.9 if s.replies else 0.5)
            s.dropped = not (by_subject or 0 < longest == own or most)


def _score(page: _Page) -> None:
    for element, text, linked in page.blocks:
        if not text:
            continue
        points = 1 + sum(map(text.count, ",،、，")) + min(len(text) / 100, 3)
        points *= 1 - linked / len(text)
        # A paragraph speaks for the element around it, loose text for its own.
        holder = element.parent if element.tag in ("p", "pre", "li", "h1", "h2", "h3", "h4", "h5", "h6", "tr") else element
        for level in range(LEVELS):
            if holder is None:
                break
            holder.score += points if level == 0 else points / (2 * level)
            holder = holder.parent


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one per line, each with single spaces."""
    page = _Page()
    page.read(html)
    if not any(text for _, text, _ in page.blocks):
        return ""
    _score(page)
    size, linked = [0], [0]
    for _, text, links in page.blocks:
        size.append(size[-1] + len(text))
        linked.append(linked[-1] + links)

    def link_density(e: _Element) -> float:
        return (linked[e.last] - linked[e.first]) / max(1, size[e.last] - size[e.first])

    best = max((e for e in page.elements if size[e.last] > size[e.first]), key=lambda e: e.score * (1 - link_density(e)))
    for e in _ancestors(best):
        if e.tag in ("article", "main"):
            best = e
            break
    if not best.article:
        return _joined(page, _sections(page, best, size, link_density))
    keep = [(best.first, best.last)]
    enough = max(10.0, 0.2 * best.score)
    for e in page.elements:
        if e.parent is best.parent and e is not best and size[e.last] > size[e.first]:
            plain = e.tag == "p" and link_density(e) < 0.25
            if plain or e.tag == "h1" or e.score * (1 - link_density(e)) >= enough:
                keep.append((e.first, e.last))
    return _joined(page, {i for first, last in keep for i in range(first, last)})


def _joined(page: _Page, keep: set[int]) -> str:
    return "\n".join(page.blocks[i][1] for i in sorted(keep) if page.blocks[i][1])


def _sections(page: _Page, best: _Element, size: list[int], link_density: Callable[[_Element], float]) -> set[int]:
    """The blocks of ``best`` and of the other sections of its text, which may lie beside any element around it.

    Beside ``best`` itself every element with a paragraph, or of the same kind, counts
    as a section; further out only those that score well, or have a paragraph and are
    of the same kind as the element they stand beside.  What lies between two sections is kept, unless it is mostly links.
    """
    enough = max(10.0, 0.2 * best.score)
    while best.parent and size[best.parent.last] - size[best.parent.first] == size[best.last] - size[best.first]:
        best = best.parent
    children: dict[_Element, list[_Element]] = {}
    around = set(_ancestors(best.parent))
    for e in page.elements:
        if e.parent in around and size[e.last] > size[e.first]:
            children.setdefault(e.parent, []).append(e)

    def is_section(e: _Element, beside: _Element) -> bool:
        if link_density(e) >= 0.25:
            return False
        if beside is best and e.tag in PARTS or e.score * (1 - link_density(e)) >= enough:
            return True
        alike = e.tag not in PARTS and (e.tag == "section" or (e.tag, e.kind) == (beside.tag, beside.kind))
        if alike and beside is best:
            return True
        return (alike or beside is best) and any(
            holder.tag in ("p", "pre", "blockquote") for holder, text, _ in page.blocks[e.first:e.last] if text)

    keep, at = set(range(best.first, best.last)), best
    while at.parent:
        beside = children[at.parent]
        sections = [e for e in beside if e is at or e.tag == "h1" or is_section(e, at)]
        first, last = sections[0], sections[-1]
        between = {*range(first.first, at.first), *range(at.last, last.last)}
        for e in beside:
            if e not in sections and e.tag not in PARTS and link_density(e) >= 0.5:
                between.difference_update(range(e.first, e.last))
        keep |= between
        at = at.parent
    return keep


def _ancestors(e: _Element | None) -> Iterator[_Element]:
    while e:
        yield e
        e = e.parent


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of ``html``, and ``n_chars``, its code points.

    A null, empty or textless page gives an empty text, and one that ends inside a
    tag, comment or character reference gives the text before it.  Pages of any length are
    read whole, in a time that grows with their length; each row is handled alone, so repeated rows give equal texts.
    Input columns named ``text`` or ``n_chars`` are replaced; ``html`` is dropped.
    """
    prepare_session(pages.sparkSession)
    others = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    rows = pages.select(*others, html)
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*others, "text", "n_chars"])

    return rows.mapInArrow(extract, schema + ", " * bool(schema) + "text string, n_chars long")
