"""Lenient HTML reading for stored pages, and the per-page extractors.

This is the per-row helper behind the page scans in `pages.py`: it turns one
page into a small element tree with the standard library's `html.parser`
(entities decoded; script and style contents kept as text, not markup) and
closes open tags the way browsers do when a parent or sibling starts or ends.
Truncated pages keep everything they hold. Each `extract_*` function returns
plain tuples for one page and never raises on malformed input.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin

# Elements that never have content.
VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
_TABLE_PARTS = {"tbody", "thead", "tfoot", "tr", "td", "th"}
_BLOCKS = {"div", "ul", "ol", "table", "p", "h1", "h2", "h3", "h4", "h5", "h6", "section",
           "nav", "footer", "header", "form", "pre", "blockquote", "dl"}
# For a start tag: the open elements it closes, and the elements that stop the search.
_IMPLIED_CLOSE = {
    "li": ({"li"}, {"ul", "ol", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": (_TABLE_PARTS, {"table"}),
    "thead": (_TABLE_PARTS, {"table"}),
    "tfoot": (_TABLE_PARTS, {"table"}),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, {"table", "td", "th"}),
}
_P_CLOSE = ({"p"}, {"td", "th", "li", "div", "table", "button"})


class Element:
    """One element of a parsed page."""

    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def iter(self, stop=()):
        """Descendant elements in document order; does not enter elements whose tag is in `stop`."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            if node.tag not in stop:
                stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def pieces(self) -> list[str]:
        """Text pieces of the element and its descendants, in document order."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return out

    def text(self) -> str:
        return "".join(self.pieces())

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_ancestor(self, pred) -> bool:
        node = self.parent
        while node is not None:
            if pred(node):
                return True
            node = node.parent
        return False


_UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?]")


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _close_implied(self, closes, stop):
        target = None
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in closes:
                target = i
            elif tag in stop:
                break
        if target is not None:
            del self.stack[target:]

    def handle_starttag(self, tag, attrs):
        rule = _IMPLIED_CLOSE.get(tag)
        if rule:
            self._close_implied(*rule)
        if tag in _BLOCKS:
            self._close_implied(*_P_CLOSE)
        node_attrs = {}
        for k, v in attrs:
            node_attrs.setdefault(k, v if v is not None else "")
        parent = self.stack[-1]
        node = Element(tag, node_attrs, parent)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        stop = {"table"} if tag in _TABLE_PARTS else {"table", "td", "th"}
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                del self.stack[i:]
                return
            if t in stop:
                return

    def parse_marked_section(self, i, report=1):
        # Browsers read an unknown marked section as a comment.
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        if data:
            self.stack[-1].children.append(data)


def parse(html: str | None) -> Element | None:
    """Parse a page leniently; None for a null or empty page.

    A tag that the page's end cuts off is left out, as browsers do.
    """
    if not html:
        return None
    builder = _TreeBuilder()
    builder.feed(html)
    if _UNFINISHED_TAG.match(builder.rawdata):
        builder.rawdata = ""
    builder.close()
    return builder.root


def resolve(base: str | None, href: str | None) -> str | None:
    """Resolve an href against the page URL, as a browser does."""
    if href is None:
        return None
    try:
        return urljoin(base or "", href.strip())
    except ValueError:
        return href


def strip(s: str | None) -> str | None:
    return None if s is None else s.strip()


def collapse(s: str) -> str:
    """Whitespace runs to one space, trimmed, as a browser renders text."""
    return " ".join(s.split())


def _cells(tr: Element, tag: str = "td") -> list[Element]:
    return [e for e in tr.iter(stop={"tr", "table"}) if e.tag == tag]


# ----------------------------------------------------------------- extractors
# Each takes the parsed root and the page URL and returns a list of tuples.

def extract_links_by_prefix(root, url, prefix):
    out = []
    for pos, a in enumerate(e for e in root.iter() if e.tag == "a"):
        href = a.attrs.get("href")
        if href is not None and href.startswith(prefix):
            out.append((pos, "".join(p.strip() for p in a.pieces()), href))
    return out


def extract_links_in_table(root, url):
    tbody = next((e for e in root.iter() if e.tag == "tbody"), None)
    if tbody is None:
        return []
    anchors = [e for e in tbody.iter() if e.tag == "a" and "href" in e.attrs]
    return [(pos, a.text().strip(), resolve(url, a.attrs["href"])) for pos, a in enumerate(anchors)]


def extract_links_in_marked_rows(root, url):
    out = []
    for idx, tr in enumerate(e for e in root.iter() if e.tag == "tr"):
        inner = list(tr.iter())
        if not any(e.tag == "span" for e in inner):
            continue
        a = next((e for e in inner if e.tag == "a"), None)
        if a is None:
            continue
        out.append((idx, resolve(url, a.attrs.get("href"))))
    return out


def extract_links_by_attribute(root, url, name, value):
    out = []
    for pos, a in enumerate(e for e in root.iter() if e.tag == "a"):
        if a.attrs.get(name) == value:
            out.append((pos, a.text().strip(), resolve(url, a.attrs.get("href"))))
    return out


def extract_links_by_class(root, url, cls):
    out = []
    for pos, e in enumerate(e for e in root.iter() if "class" in e.attrs):
        if cls in e.classes():
            out.append((pos, e.text().strip(), resolve(url, e.attrs.get("href"))))
    return out


def extract_board_rows(root, url, table_class):
    table = next((e for e in root.iter() if e.tag == "table" and e.attrs.get("class") == table_class), None)
    if table is None:
        return []
    out = []
    for idx, tr in enumerate(e for e in table.iter() if e.tag == "tr"):
        tds = _cells(tr)
        if tds:
            out.append((idx, [td.text().strip() for td in tds]))
    return out


def extract_fleet_rows(root, url):
    tbody = next((e for e in root.iter() if e.tag == "tbody"), None)
    if tbody is None:
        return []
    rows = [e for e in tbody.iter() if e.tag == "tr"]
    return [(idx, [collapse(td.text()) for td in _cells(tr)]) for idx, tr in enumerate(rows)]


def _is_slave_row(e: Element) -> bool:
    return e.tag == "tr" and "slave" in e.classes()


def extract_observation_lists(root, url):
    lists = [e for e in root.iter() if e.tag == "ul" and e.has_ancestor(_is_slave_row)]
    return [(idx, [li.text().strip() for li in ul.iter() if li.tag == "li"]) for idx, ul in enumerate(lists)]


def extract_page_date(root, url):
    tr = next((e for e in root.iter() if e.tag == "tr" and e.attrs.get("class") == "master expandable"), None)
    if tr is None:
        return []
    tds = _cells(tr)
    return [(tds[1].text().strip(),)] if len(tds) >= 2 else []


def extract_weather_page(root, url):
    """Observation lists of a weather page, each with the page's date (or None)."""
    date = extract_page_date(root, url)
    date = date[0][0] if date else None
    return [(idx, items, date) for idx, items in extract_observation_lists(root, url)]


def extract_review_rating(root, url):
    div = next((e for e in root.iter() if e.tag == "div" and "stars" in e.classes()), None)
    return [] if div is None else [(url, div.attrs.get("title"))]


def extract_airport_stats(root, url):
    stats = [e.text().strip() for e in root.iter() if "chart-center" in e.classes()]
    if not stats:
        return []
    utc_el = next((e for e in root.iter() if "items-baseline" in e.classes()), None)
    local_el = next((e for e in root.iter() if "clock-time" in e.classes()), None)
    utc = None if utc_el is None else utc_el.text().strip().replace("\r\n", " ").replace("\n", " ").replace("\r", " ")
    local = None if local_el is None else local_el.text().strip()
    airport = (url or "").rsplit("/", 1)[-1].strip()
    return [(stats, utc, local, airport)]


def extract_link_targets(root, url):
    """Distinct URLs linked from a page: hrefs resolved against the page URL, fragments removed.

    A link whose href is no URL leads nowhere and is left out.
    """
    seen = []
    found = set()
    for a in root.iter():
        if a.tag != "a" or "href" not in a.attrs:
            continue
        target = resolve(url, a.attrs["href"])
        if target is None:
            continue
        try:
            target = urldefrag(target)[0]
        except ValueError:
            continue
        if target not in found:
            found.add(target)
            seen.append((target,))
    return seen
