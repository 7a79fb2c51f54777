"""Parse a web page into a tree of hashed elements and extract its main text."""

import re
from collections import Counter
from collections.abc import Container
from html import unescape
from itertools import accumulate

import xxhash

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p hgroup pre blockquote ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr th td".split()
)
CONTAINER_TAGS = frozenset(
    "article main section div center details summary address fieldset".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
WIDGET_TAGS = frozenset("button select svg canvas object video audio".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "html head body b i u s em strong small big font tt sub sup".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS

# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = (
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog foot footer gdpr header masthead menu modal nav "
    "navigation newsletter notice pagination popup promo related replies reply share sharing side sidebar social "
    "sponsor sponsored subscribe toolbar topbar widget"
).split()

# Common prefixes and suffixes of those keywords, as in "topnav" and "cookiebar".
BOILERPLATE_PREFIXES = "main page site sub top".split()
BOILERPLATE_SUFFIXES = "area bar box links list slot unit wrap wrapper".split()

# Visible captions that mark a container as boilerplate, and the maximum number of text fragments in a caption.
BOILERPLATE_CAPTIONS = re.compile(
    r"\W*(?:\d+ |reader )?(?:advertisement|comments|replies|sponsored)[\W\d]*",
    re.IGNORECASE,
)
MAX_CAPTION_FRAGMENTS = 4

# A container is a menu if links make up more than this fraction of its text.
MENU_LINK_DENSITY = 0.7

# Text longer than this many characters is treated as an article rather than a byline or notice.
SHORT_TEXT_LENGTH = 400

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s>])[^<>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects integers thousands of digits long.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LAYOUT_HINT = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BOILERPLATE_WORD = re.compile(
    f"(?:{'|'.join(BOILERPLATE_PREFIXES)})?({'|'.join(BOILERPLATE_WORDS)})(?:{'|'.join(BOILERPLATE_SUFFIXES)})?",
    re.IGNORECASE,
)
_GENERATED_NAME = re.compile(r"[A-Za-z]*[0-9]+[A-Za-z][A-Za-z0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def text_hash(text: str) -> int:
    """Return a non-negative hash that fits in a signed 64-bit integer."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


class Element:
    """An HTML element spanning the page's text fragments from ``start`` to ``end`` (exclusive)."""

    def __init__(
        self, tag: str, attributes: str, parent: "Element | None", start: int
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.start = start
        self.end = start
        self.block = self if tag in BLOCK_TAGS or parent is None else parent.block
        self.parts, self.digest = [tag], None
        self.kind = tag
        self.is_main = tag == "main"
        self.is_leaf = True
        self.is_chrome = tag in BOILERPLATE_TAGS or tag in WIDGET_TAGS
        self.is_header = tag == "header"
        if attributes:
            self._read(
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE.findall(attributes)
                }
            )

    def _read(self, attributes: dict[str, str]) -> None:
        # A heading's id usually repeats its text, and classes in code blocks are only for syntax highlighting.
        hint_attributes = (
            ("class", "role") if self.tag in HEADING_TAGS else ("class", "id", "role")
        )
        hints = " ".join(
            attributes[name] for name in hint_attributes if name in attributes
        )
        if hints and self.block.tag != "pre":
            words = _NAME_WORD.findall(
                _GENERATED_NAME.sub("", _LAYOUT_HINT.sub("", hints[:SHORT_TEXT_LENGTH]))
            )
            keywords = {
                match[1].lower()
                for match in map(_BOILERPLATE_WORD.fullmatch, words)
                if match
            }
            self.kind += " " + attributes.get("class", hints)
            self.is_main |= attributes.get("role") == "main"
            self.is_header |= keywords == {"header"}
            self.is_chrome |= bool(keywords)
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            self.is_chrome = True

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start and other.end <= self.end


class Page:
    """A parsed page. Malformed HTML is repaired roughly as in a browser, in linear time and without recursion.

    ``pieces`` lists the text fragments in document order, with None at each block boundary. ``elements`` lists the
    elements that contain text, parents first. An element's ``digest`` hashes its tag, text and children. Attributes
    are excluded because they often contain the page's own URL or state.
    """

    def __init__(self, html: str) -> None:
        self.root = self._open = Element("", "", None, 0)
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self._depths: Counter[str] = Counter()
        tokens = _TOKEN.split(html)
        for text, closing_slash, tag, attributes in zip(
            tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
        ):
            if text:
                self._text(text)
            if tag and (tag := tag.lower()) not in IGNORED_TAGS:
                if closing_slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
        self._text(tokens[-1])
        while self._open is not self.root:
            self._close()
        self.root.end = len(self.pieces)
        self.elements = [
            element for element in self.elements if element.digest is not None
        ]

    def _text(self, raw: str) -> None:
        self.pieces.append(
            text := unescape(
                _DECIMAL_REFERENCE.sub(r"&#\1", raw) if "&#" in raw else raw
            )
        )
        if stripped := text.strip():
            self._open.parts.append(stripped)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end("p")
            while self._open.block.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open.block.tag)
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._open.block.is_leaf = False
            self.pieces.append(None)
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._open = Element(tag, attributes, self._open, len(self.pieces))
            self._depths[tag] += 1
            self.elements.append(self._open)

    def _end(self, tag: str) -> None:
        if depth := self._depths[tag]:
            while self._depths[tag] == depth:
                self._close()

    def _close(self) -> None:
        element, self._open = self._open, self._open.parent
        self._depths[element.tag] -= 1
        element.end = len(self.pieces)
        if element.block is element:
            self.pieces.append(None)
        if len(element.parts) > 1:
            element.digest = text_hash("\0".join(element.parts))
            self._open.parts.append(str(element.digest))

    def subtrees(self) -> list[int]:
        """Return the sorted, distinct digests of the block elements."""
        return sorted(
            {element.digest for element in self.elements if element.block is element}
        )


class _RemainingText:
    """The text remaining after blanking out ``removed_elements``, which must be ordered parents first."""

    def __init__(
        self, fragments: list[str | None], removed_elements: list[Element]
    ) -> None:
        self.pieces, last_end = list(fragments), 0
        for element in removed_elements:
            if element.end > last_end:
                self.pieces[element.start : element.end] = [""] * (
                    element.end - element.start
                )
                last_end = element.end
        self._sums = list(
            accumulate(
                (len(fragment.strip()) if fragment else 0 for fragment in self.pieces),
                initial=0,
            )
        )

    def size(self, element: Element) -> int:
        return self._sums[element.end] - self._sums[element.start]

    def opens(self, inner: Element, outer: Element) -> bool:
        """Return True if ``outer`` has no text before ``inner``."""
        return self._sums[inner.start] == self._sums[outer.start]

    def text(self, element: Element) -> str:
        blocks: list[list[str]] = [[]]
        for fragment in self.pieces[element.start : element.end]:
            if fragment is None:
                blocks.append([])
            else:
                blocks[-1].append(fragment)
        return "\n".join(
            filter(
                None, (" ".join("".join(block).split()) for block in blocks if block)
            )
        )


def _with_ancestors(elements: list[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _find_captioned_boilerplate(page: Page, full_text: _RemainingText) -> set[Element]:
    """Find containers that start with a boilerplate caption. Long ones match only if the caption is a heading."""
    containers = {
        element for element in page.elements if element.tag in ("div", "section")
    }
    short_containers = {
        container
        for container in containers
        if full_text.size(container) <= SHORT_TEXT_LENGTH
    }
    return {
        container
        for container in short_containers
        if BOILERPLATE_CAPTIONS.fullmatch(page.pieces[container.start] or "")
    } | {
        caption.parent
        for caption in page.elements
        if caption.parent
        in (containers if caption.tag in HEADING_TAGS else short_containers)
        and full_text.opens(caption, caption.parent)
        and caption.end - caption.start <= MAX_CAPTION_FRAGMENTS
        and BOILERPLATE_CAPTIONS.fullmatch(full_text.text(caption))
    }


def _remove_boilerplate(page: Page) -> _RemainingText:
    """Remove menus and elements flagged as boilerplate, preserving whole-page wrappers and article headlines."""
    full_text = _RemainingText(page.pieces, [])
    non_link_text = _RemainingText(
        page.pieces, [element for element in page.elements if element.tag == "a"]
    )
    unflagged_text = _RemainingText(
        non_link_text.pieces,
        [element for element in page.elements if element.is_chrome],
    )
    content_ancestors = _with_ancestors(
        [element for element in page.elements if element.tag == "h1" or element.is_main]
    )
    paragraphs = [
        element
        for element in page.elements
        if element.tag == "p" and non_link_text.size(element)
    ]
    paragraph_ancestors = _with_ancestors(paragraphs)
    paragraph_parents = {paragraph.parent for paragraph in paragraphs} - {page.root}
    captioned_boilerplate = (
        _find_captioned_boilerplate(page, full_text) - content_ancestors
    )

    def is_boilerplate(element: Element) -> bool:
        if element in captioned_boilerplate:
            return True
        if not element.is_chrome:
            may_be_menu = element.tag in CONTAINER_TAGS or element.tag in (
                "ul",
                "ol",
                "td",
            )
            is_link_dense = non_link_text.size(element) < (
                1 - MENU_LINK_DENSITY
            ) * full_text.size(element)
            return (
                may_be_menu
                and is_link_dense
                and element not in content_ancestors
                and element not in paragraph_ancestors
            )
        if element.is_header:
            parent = element.parent
            return not (
                parent.tag == "article"
                or parent.is_main
                or (parent in paragraph_parents and element in content_ancestors)
            )
        may_wrap_page = (
            element in content_ancestors
            if content_ancestors
            else element.tag == "form"
            and non_link_text.size(element) > SHORT_TEXT_LENGTH
        )
        return not may_wrap_page or non_link_text.size(element) <= unflagged_text.size(
            page.root
        )

    return _RemainingText(page.pieces, list(filter(is_boilerplate, page.elements)))


def _map_blocks_to_containers(
    page: Page, blocks: list[Element]
) -> dict[Element, Element]:
    """Map each paragraph to its container and each container to itself. Leaf blocks always count as paragraphs."""
    container_by_block = {page.root: page.root}
    for block in blocks:
        is_paragraph = block.is_leaf or (
            block.tag in PARAGRAPH_TAGS and block.tag != "td"
        )
        container_by_block[block] = (
            container_by_block[block.parent.block] if is_paragraph else block
        )
    return container_by_block


def _find_article_element(page: Page, content: _RemainingText) -> Element:
    """Find the article container: an ``<article>`` element, falling back to the one with the most paragraph text."""
    blocks = [
        element
        for element in page.elements
        if element.block is element and content.size(element)
    ]
    headlines = [block for block in blocks if block.tag == "h1"]
    headline_ancestors = _with_ancestors(headlines)
    article_elements = [block for block in blocks if block.tag == "article"]
    best = max(
        article_elements,
        key=lambda block: (block in headline_ancestors, content.size(block)),
        default=None,
    )
    if best and (
        best in headline_ancestors or 4 * content.size(best) >= content.size(page.root)
    ):
        return best

    scope = next((block for block in blocks if block.is_main), page.root)
    container_by_block = _map_blocks_to_containers(page, blocks)
    text_lengths = Counter({scope: content.size(scope)})
    for block in blocks:
        if scope.holds(block.parent.block):
            text_lengths[container_by_block[block]] += content.size(block)
            text_lengths[container_by_block[block.parent.block]] -= content.size(block)
    best = max(text_lengths, key=text_lengths.get)
    candidate_headlines = (
        block
        for block in reversed(headlines)
        if scope.holds(block) and block.start < best.end
    )
    if headline := next(candidate_headlines, None):
        headline_container = container_by_block[headline]
        non_headline_length = content.size(headline_container) - content.size(headline)
        is_lead = (
            best is not headline_container
            and best.parent is headline_container.parent
            and sum(b.parent is headline_container for b in blocks) <= 2
        )
        if is_lead or non_headline_length < min(
            SHORT_TEXT_LENGTH, text_lengths[best] / 3
        ):
            while not best.holds(headline):
                best = best.parent
            return best
        best = headline_container
        if best.kind in ("div", "td"):
            return best
    has_matching_sibling = any(
        block.parent is best.parent and block.kind == best.kind and block is not best
        for block in text_lengths
    )
    return best.parent if has_matching_sibling else best


def main_text(
    page: Page, frequent: Container[int] = (), constant: Container[int] = ()
) -> str:
    """Extract the article text, one block per line.

    ``frequent`` and ``constant`` hold the digests found on many and on nearly all of the host's pages, respectively.
    Frequent subtrees are removed before locating the article. Paragraphs within the article are removed only if they
    are constant, because articles are often quoted, copied or syndicated. Even constant paragraphs are kept when
    they make up the bulk of the article.
    """
    cleaned_text = _remove_boilerplate(page)
    headline_ancestors = _with_ancestors(
        [
            element
            for element in page.elements
            if element.tag == "h1" and cleaned_text.size(element)
        ]
    )
    article_elements = [
        element for element in headline_ancestors if element.tag == "article"
    ]
    for template_digests in (
        (frequent, constant, ()) if article_elements else (frequent, constant)
    ):
        content = _RemainingText(
            cleaned_text.pieces,
            [
                element
                for element in page.elements
                if element.digest in template_digests
            ],
        )
        if any(map(content.size, article_elements or [page.root])):
            break
    article = _find_article_element(page, content)
    descendants = [
        element
        for element in page.elements
        if article.holds(element) and not element.holds(article)
    ]
    paragraph_kind = max(
        (element for element in descendants if element.is_leaf),
        key=content.size,
        default=article,
    ).kind

    def is_template(element: Element) -> bool:
        is_paragraph = element.tag in PARAGRAPH_TAGS or (
            element.is_leaf and element.kind == paragraph_kind
        )
        return element.digest in (constant if is_paragraph else frequent)

    deduplicated_text = _RemainingText(
        cleaned_text.pieces, list(filter(is_template, descendants))
    )
    is_mostly_duplicate = (
        not deduplicated_text.size(article)
        or cleaned_text.size(article)
        > 2 * deduplicated_text.size(article) + SHORT_TEXT_LENGTH
    )
    return (
        cleaned_text
        if is_mostly_duplicate and article is not page.root
        else deduplicated_text
    ).text(article)
