"""A small HTML tree walk on top of the standard library's ``html.parser``.

The per-row helpers here are pure Python and free of Spark, so that executors
can import them cheaply:

* :func:`extract_cards` turns one search-result page into job-card tuples.
* :func:`extract_salaries` gives the cards of a page that state a salary.
* :func:`posting_details` gives the heading, description and date note of a posting.
* :func:`normalize_html` rewrites a page one node per line, indented by depth.

The tree follows the lenient rules of a naive HTML tree builder: a start tag
opens a child of the current element, an end tag closes the most recent open
element of that name (and everything opened after it), an end tag with no open
element of that name is ignored, and void elements never hold children. Nothing
is closed implicitly, so an unclosed ``<li>`` or ``<p>`` swallows its following
siblings. Character references are decoded in text and attribute values.
"""

from __future__ import annotations

from html import escape
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr",
    "basefont", "bgsound", "command", "frame", "image", "isindex", "nextid", "spacer",
})

# Elements whose text is code or markup, not page text.
NON_TEXT_ELEMENTS = frozenset({"script", "style", "template"})

# Default selectors of a search-result page.
CARDS_CONTAINER_ID = "mosaic-provider-jobcards"
RESULTS_LIST_CLASS = "jobsearch-ResultsList"
CARD_TABLE_CLASS = "jobCard_mainContent big6_visualChanges"
RESULT_CONTENT_CLASS = "resultContent"
TITLE_CLASS = "jobTitle"
COMPANY_CLASS = "companyName"
LOCATION_CLASS = "companyLocation"
SALARY_CLASS = "salary-snippet-container"

# Selectors of a posting page.
DESCRIPTION_ID = "jobDescriptionText"
POSTED_CLASS = "date"


class Comment(str):
    """A comment, declaration or processing instruction: kept out of text."""


class Element:
    """An element with its attributes and children."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []

    def classes(self):
        return self.attrs.get("class", "").split()

    def iter_elements(self):
        """Descendant elements in document order (pre-order), without recursion."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def find(self, tag=None, class_=None, id_=None, attr=None):
        for node in self.iter_elements():
            if matches(node, tag, class_, id_, attr):
                return node
        return None

    def text(self):
        """All descendant text joined with no separator, untrimmed."""
        parts = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                if node.tag not in NON_TEXT_ELEMENTS:
                    stack.extend(reversed(node.children))
            elif not isinstance(node, Comment):
                parts.append(node)
        return "".join(parts)

    def text_lines(self):
        """Each descendant text node outside scripts and styles, trimmed, one per line."""
        lines = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                if node.tag not in ("script", "style"):
                    stack.extend(reversed(node.children))
            elif not isinstance(node, Comment) and node.strip():
                lines.append(node.strip())
        return "\n".join(lines)


def class_matches(node, wanted):
    """A class selector: one token of the attribute, or the whole attribute as written."""
    return wanted in node.classes() or node.attrs.get("class") == wanted


def matches(node, tag, class_, id_, attr):
    if tag is not None and node.tag != tag:
        return False
    if id_ is not None and node.attrs.get("id") != id_:
        return False
    if attr is not None and attr not in node.attrs:
        return False
    if class_ is not None and not class_matches(node, class_):
        return False
    return True


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element(None, {})
        self.stack = [self.root]
        self.open_count = {}

    def _new_element(self, tag, attrs):
        values = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        node = Element(tag, values)
        self.stack[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._new_element(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)
            self.open_count[tag] = self.open_count.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self._new_element(tag, attrs)

    def handle_endtag(self, tag):
        if not self.open_count.get(tag):
            return
        while len(self.stack) > 1:
            node = self.stack.pop()
            self.open_count[node.tag] -= 1
            if node.tag == tag:
                break

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and type(children[-1]) is str:
            children[-1] = children[-1] + data
        else:
            children.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(Comment(data))

    def handle_decl(self, decl):
        self.stack[-1].children.append(Comment(decl))

    def handle_pi(self, data):
        self.stack[-1].children.append(Comment(data))

    def unknown_decl(self, data):
        self.stack[-1].children.append(Comment(data))


def parse(html):
    """Parse a page into an :class:`Element` tree whose root has no tag."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def find_results_list(root, container_id=CARDS_CONTAINER_ID, list_class=RESULTS_LIST_CLASS):
    """The card list of a parsed page: the first matching ``ul`` under the container."""
    container = root.find(id_=container_id)
    return container.find("ul", class_=list_class) if container is not None else None


def _card_contents(results, card_class=CARD_TABLE_CLASS, content_class=RESULT_CONTENT_CLASS):
    """Position and content cell (``None`` if missing) of each item that holds a card table."""
    items = [c for c in results.children if isinstance(c, Element) and c.tag == "li"]
    for pos, item in enumerate(items):
        table = item.find("table", class_=card_class)
        if table is not None:
            yield pos, table.find("td", class_=content_class)


def read_cards(results, card_class=CARD_TABLE_CLASS, content_class=RESULT_CONTENT_CLASS,
               title_class=TITLE_CLASS, company_class=COMPANY_CLASS,
               location_class=LOCATION_CLASS):
    """The cards of a card list, as :func:`extract_cards` describes them."""
    cards = []
    for pos, content in _card_contents(results, card_class, content_class):
        heading = content.find("h2", class_=title_class) if content is not None else None
        link = heading.find("a") if heading is not None else None
        company = content.find("span", class_=company_class) if content is not None else None
        location = content.find("div", class_=location_class) if content is not None else None
        if (heading is None or link is None or "href" not in link.attrs
                or company is None or location is None):
            cards.append((pos, None, None, None, None, "incomplete_card"))
            continue
        cards.append((pos, heading.text(), company.text(), location.text(),
                      link.attrs["href"], None))
    return cards


def extract_cards(html, container_id=CARDS_CONTAINER_ID, list_class=RESULTS_LIST_CLASS,
                  card_class=CARD_TABLE_CLASS, content_class=RESULT_CONTENT_CLASS,
                  title_class=TITLE_CLASS, company_class=COMPANY_CLASS,
                  location_class=LOCATION_CLASS):
    """Job cards of one search-result page.

    Returns ``(error, cards)``. ``error`` is ``"no_container"`` when the page has
    no card list, and then ``cards`` is empty. Each card is
    ``(card_pos, raw_title, company, location, href, error)``, where ``card_pos``
    is the index of the ``li`` among the list's direct ``li`` children and
    ``error`` is ``"incomplete_card"`` (with the text fields ``None``) when the
    card lacks its title, link, company or location. Items without a card table
    give nothing.
    """
    results = find_results_list(parse(html), container_id, list_class)
    if results is None:
        return "no_container", []
    return None, read_cards(results, card_class, content_class, title_class, company_class,
                            location_class)


def extract_salaries(html, salary_class=SALARY_CLASS):
    """The complete cards of a search-result page that state a salary.

    Each is ``(card_pos, raw_title, company, location, href, salary_text)``.
    """
    results = find_results_list(parse(html))
    if results is None:
        return []
    stated = {}
    for pos, content in _card_contents(results):
        salary = content.find("div", class_=salary_class) if content is not None else None
        if salary is not None:
            stated[pos] = salary.text()
    return [card[:5] + (stated[card[0]],) for card in read_cards(results)
            if card[5] is None and card[0] in stated]


def posting_details(html):
    """``(heading, description, posted)`` of a posting; a part that it lacks is ``None``."""
    root = parse(html)
    parts = (root.find("h1"), root.find(id_=DESCRIPTION_ID), root.find("span", class_=POSTED_CLASS))
    return tuple(None if part is None else part.text_lines() for part in parts)


def _start_tag(node):
    attrs = "".join(f' {name}="{escape(value, quote=True)}"' for name, value in node.attrs.items())
    if node.tag in VOID_ELEMENTS:
        return f"<{node.tag}{attrs}/>"
    return f"<{node.tag}{attrs}>"


def normalize_html(html):
    """Rewrite a page one node per line, each line indented by its depth.

    Tags are lower case with their attributes in source order, text is stripped
    of surrounding white space (and dropped when nothing is left), ``&``, ``<``
    and ``>`` in text are escaped except inside script and style, and comments
    and declarations are left out. The result depends on the page alone.
    """
    root = parse(html)
    lines = []
    # (node, depth, raw_text, closing) items, processed without recursion.
    stack = [(child, 0, False, False) for child in reversed(root.children)]
    while stack:
        node, depth, raw, closing = stack.pop()
        indent = " " * depth
        if closing:
            lines.append(f"{indent}</{node.tag}>")
        elif isinstance(node, Element):
            lines.append(indent + _start_tag(node))
            if node.tag in VOID_ELEMENTS:
                continue
            stack.append((node, depth, raw, True))
            inner_raw = raw or node.tag in NON_TEXT_ELEMENTS
            for child in reversed(node.children):
                stack.append((child, depth + 1, inner_raw, False))
        elif not isinstance(node, Comment):
            text = node.strip()
            if text:
                lines.append(indent + (text if raw else escape(text, quote=False)))
    return "\n".join(lines)
