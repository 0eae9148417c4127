"""Tokenize a web page into a flat sequence of tags and text runs, each annotated with its context."""

import html
import re
from collections import Counter
from typing import NamedTuple

# HTML elements grouped by layout behaviour, and the names that sites commonly use for boilerplate.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_NON_LAYOUT_TAGS = ("aside", "dialog", "footer", "nav", "template")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored "
    "subscribe topbar".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
# In "content-with-sidebar" or "tag-cookies", the suffix describes an element's contents or topic, not its role.
_QUALIFIER = re.compile(
    r"(?:(?<![a-z])(?:has|no|with|without)[-_]|(?<!\S)(?:tag|category)-)\S*"
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])(?!Bar)")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Token(NamedTuple):
    """A tag, named like ``<p`` or ``</p``, or a run of ``n_words`` words, named after its enclosing block element.

    ``zone`` is ``furniture`` (boilerplate), ``link`` or ``plain``. ``marked`` is true if the token is
    inside an element marked up as main content. ``block`` is the index of the token's text block, and
    ``article`` identifies the enclosing article element, or is 0 if there is none.
    """

    name: str
    zone: str
    marked: bool
    n_words: int
    block: int
    article: int


class _Element(NamedTuple):
    name: str
    block_name: str
    zone: str
    marked: bool
    article: int


class Page:
    """Parses any input, including malformed HTML, in linear time. Scripts, styles and comments are skipped."""

    def __init__(self, source: str | None):
        self._read(source or "")
        if article := self._article_taken_for_furniture():
            self._read(source, main_article=article)
        self._prefer_headed_articles()

    def block_text(self, block: int) -> str:
        """Return a block's text with boilerplate excluded and whitespace collapsed."""
        return " ".join("".join(self._blocks[block]).split())

    def text_of(self, tokens: list[Token]) -> str:
        """Return the full text of each block containing words from ``tokens``, separated by blank lines."""
        blocks = dict.fromkeys(token.block for token in tokens if token.n_words)
        return "\n\n".join(filter(None, map(self.block_text, blocks)))

    def _read(self, source: str, main_article: int = 0) -> None:
        self.tokens: list[Token] = []
        self.has_marks = False
        self._main_article = main_article
        self._doubtful_articles: set[int] = set()
        self._blocks: list[list[str]] = [[]]
        self._open = [_Element("", "body", "plain", False, 0)]
        self._open_names: Counter[str] = Counter()

        offset = 0
        for markup in _MARKUP.finditer(source):
            if markup.start() > offset:
                self._add_text(source[offset : markup.start()])
            offset = markup.end()
            if markup["slash"]:
                self._end_tag(markup["name"].lower())
            elif markup["name"]:
                self._start_tag(markup["name"].lower(), markup["attributes"])
        self._add_text(source[offset:])

    def _article_taken_for_furniture(self) -> int:
        """Return the id of an article misclassified as boilerplate, or 0 if there is none.

        This happens inside a page-wide form or a wrapper like ``sidebar-left``. The article must be the only
        one with a headline, and its body must have more words than the page's ``plain`` zone.
        """
        if not self._doubtful_articles:
            return 0
        text_tokens = [token for token in self.tokens if token.n_words]
        h1_articles = {
            t.article
            for t in text_tokens
            if t.name == "h1" and (t.article or t.zone == "plain")
        }
        if len(h1_articles) != 1 or not h1_articles <= self._doubtful_articles:
            return 0
        n_body_words = sum(
            t.n_words
            for t in text_tokens
            if t.article in h1_articles and t.name != "h1"
        )
        return (
            h1_articles.pop()
            if n_body_words > sum(t.n_words for t in text_tokens if t.zone == "plain")
            else 0
        )

    def _prefer_headed_articles(self) -> None:
        """If any articles have both a headline and body text, unmark everything else as teasers, comments or layout."""
        plain_tokens = (
            token for token in self.tokens if token.n_words and token.zone == "plain"
        )
        h1_flags = {(token.article, token.name == "h1") for token in plain_tokens}
        if full_articles := {
            article
            for article, _ in h1_flags
            if article and {(article, True), (article, False)} <= h1_flags
        }:
            for index, token in enumerate(self.tokens):
                if token.marked and token.article not in full_articles:
                    self.tokens[index] = token._replace(marked=False)

    def _add_text(self, source: str) -> None:
        text = _decode_entities(source)
        parent = self._open[-1]
        if parent.zone != "furniture":
            self._blocks[-1].append(text)
        if n_words := len(text.split()):
            block = len(self._blocks) - 1
            self.tokens.append(
                Token(
                    parent.block_name,
                    parent.zone,
                    parent.marked,
                    n_words,
                    block,
                    parent.article,
                )
            )

    def _start_tag(self, name: str, attributes: str) -> None:
        is_block = name in _BLOCK_TAGS
        if is_block or name == "a":
            self._close("p" if is_block else "a")
        while self._open[-1].name in _IMPLIED_END_TAGS.get(name, ()):
            self._close(self._open[-1].name)

        # Inside a code block, classes such as "comment" are only used for syntax highlighting.
        in_code_block = self._open_names.get("pre") or self._open_names.get("code")
        parent = self._open[-1]
        element_id = len(self.tokens) + 1
        role = (
            "main"
            if element_id == self._main_article
            else _infer_role(name, "" if in_code_block else attributes)
        )
        zone = (
            "furniture"
            if "furniture" in (parent.zone, role)
            else "link" if name == "a" else parent.zone
        )
        # Reset the zone: ancestors of the main element are only layout, and an article's own heading is content.
        if role == "main" or (
            name == "h1" and parent.marked and self._open[-2].zone == "plain"
        ):
            zone = "plain"
        marked = parent.marked or (role in ("article", "main") and zone != "furniture")
        self.has_marks |= marked
        if (
            name == "article"
            and zone == "furniture"
            and not any(map(self._open_names.get, _NON_LAYOUT_TAGS))
        ):
            self._doubtful_articles.add(element_id)
        self._add_tag("<", name, zone, parent.marked)
        if name not in _VOID_TAGS and (is_block or not attributes.endswith("/")):
            article = element_id if name == "article" else parent.article
            self._open.append(
                _Element(
                    name, name if is_block else parent.block_name, zone, marked, article
                )
            )
            self._open_names[name] += 1

    def _end_tag(self, name: str) -> None:
        closed = self._close(name)
        self._add_tag("</", name, closed.zone, self._open[-1].marked)

    def _close(self, name: str) -> _Element:
        """Close the innermost open element with this name, along with its open descendants."""
        element = self._open[-1]
        remaining = self._open_names.get(name, 0) - 1
        while 0 <= remaining < self._open_names[name]:
            element = self._open.pop()
            self._open_names[element.name] -= 1
        return element

    def _add_tag(self, prefix: str, name: str, zone: str, marked: bool) -> None:
        if name == "br":
            self._blocks[-1].append(" ")
        elif name not in _BLOCK_TAGS:
            name = "inline"
        elif self._blocks[-1]:
            self._blocks.append([])
        self.tokens.append(
            Token(
                prefix + name,
                zone,
                marked,
                0,
                len(self._blocks) - 1,
                self._open[-1].article,
            )
        )


def _decode_entities(source: str) -> str:
    # Truncate decimal references: Python rejects integers with thousands of digits, and eight exceed the Unicode range.
    return html.unescape(
        _DECIMAL_REFERENCE.sub(r"&#\1", source) if "&#" in source else source
    )


def _infer_role(name: str, attributes: str) -> str | None:
    """Classify an element by its tag and attributes as ``furniture`` (boilerplate), ``article``, ``main`` or None."""
    if name in _BOILERPLATE_TAGS:
        return "furniture"
    if attributes and name not in ("html", "body", "main"):
        attrs = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes)
        }
        if (
            attrs.get("role", "").lower() == "main"
            or attrs.get("itemprop", "").lower() == "articlebody"
        ):
            return "main"
        if (
            "hidden" in attrs
            or _HIDDEN_STYLE.search(attrs.get("style", "").lower())
            or _has_boilerplate_name(name, attrs)
        ):
            return "furniture"
    return name if name in ("article", "main") else None


def _has_boilerplate_name(name: str, attrs: dict[str, str]) -> bool:
    """Check whether an element's class, id or role contains a boilerplate keyword.

    For headings, ignore the id, which just repeats the text, and "header", which does not imply boilerplate there.
    """
    keys, ignored = (
        (("class", "role"), {"header"})
        if name in _HEADING_TAGS
        else (("class", "id", "role"), set())
    )
    if not (labels := " ".join(attrs[key] for key in keys if key in attrs)):
        return False
    words = re.split(
        "[^a-z]+", _QUALIFIER.sub("", _CAMEL_CASE_BOUNDARY.sub("-", labels).lower())
    )
    return bool(_BOILERPLATE_NAMES.intersection(words) - ignored)
