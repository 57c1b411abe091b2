"""Fault-tolerant HTML tokenizer that parses a page into nested elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape

import xxhash

# HTML tags grouped by behavior: containers, block-level elements, void elements (no end tag),
# raw text elements (no nested markup), and boilerplate (never part of an article).
_CONTAINER_TAGS = frozenset("article body center div html main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form".split(),
    "header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related
    replies share sidebar social sponsor sponsored subscribe widget""".split()
)
# Generic suffixes that are skipped when classifying a name, so "comment-list" matches "comment".
_GENERIC_NAMES = frozenset(
    """area articles bar block body bottom box buttons container content form icons inner item items left link links
    list panel posts right section slot text thread title top unit wrap wrapper x""".split()
)
# Classes with these prefixes describe the page, not the element.
_MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LETTERS = re.compile("[a-z]+")
_NUMBER = re.compile(r"\b\d+")


class BoilerplateSignal(IntEnum):
    """How strongly an element's own markup indicates that it is boilerplate.

    For example, ``social-policy`` only contains a boilerplate keyword and is ``MENTIONED``,
    ``social-links`` and forms are ``NAMED``, and ``<nav>`` is ``TAGGED``. ``<main>`` is ``EXEMPT``,
    even inside unclosed boilerplate elements.
    """

    EXEMPT = -1
    NONE = 0
    MENTIONED = 1
    NAMED = 2
    TAGGED = 3
    HIDDEN = 4


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``role`` is a hash of its path of tags and names from the root."""

    tag: str
    role: int
    parent: "Element | None" = field(repr=False)
    in_article: bool
    doubt: BoilerplateSignal

    @property
    def kind(self) -> str:
        """Return ``declared`` (explicit main content), ``container`` (may hold it), a heading's tag, or ``tag``."""
        if self.tag in HEADING_TAGS:
            return self.tag
        if self.in_article or self.tag not in _CONTAINER_TAGS:
            return "container" if self.doubt else "tag"
        return "declared" if self.tag in ("article", "main") else "container"


@dataclass(slots=True)
class Token:
    """A ``start`` tag, an ``end`` tag, or a ``text`` block with ``chars`` characters outside links.

    Tokens with the same ``code`` have the same content and element path. A ``stamp`` is a text block
    that contains numbers and is neither a heading nor a sentence, such as ``Served in 12 ms``. Its
    numbers are masked before hashing.
    """

    kind: str
    code: int
    element: Element
    text: str = ""
    chars: int = 0


@dataclass(slots=True)
class _OpenElement:
    """An entry on the open-element stack. ``muted`` suppresses text in inline boilerplate, such as a button."""

    tag: str
    element: Element
    muted: bool
    linked: bool


def tokenize(html: str) -> list[Token]:
    """Return a page's tokens in document order, with balanced tags and wrapped in a root element."""
    tokenizer, position = _PageTokenizer(), 0
    while match := _MARKUP.search(html, position):
        tokenizer.add_text(html[position : match.start()])
        position = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            tokenizer.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not _is_self_closing(match[3]):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        else:
            tokenizer.start(tag, match[3])
    tokenizer.add_text(html[position:])
    tokenizer.finish()
    return tokenizer.tokens


def ends_sentence(text: str) -> bool:
    return text.rstrip("\"')]»”’ ").endswith((".", "!", "?", "…", "。"))


class _PageTokenizer:
    def __init__(self):
        root = Element(
            "html", 0, None, in_article=False, doubt=BoilerplateSignal.EXEMPT
        )
        self.tokens = [Token("start", root.role, root)]
        self._stack = [_OpenElement("html", root, muted=False, linked=False)]
        self._open = Counter()
        self._texts: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if text and not current.muted:
            self._texts.append(text := unescape(text))
            self._link_chars += len(text) if current.linked else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._stack[-1].element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        if tag in _VOID_TAGS or (
            _is_self_closing(attributes) and tag not in _BLOCK_TAGS
        ):
            self.add_text(" " if tag == "br" else "")
            return
        parent, (names, signal) = self._stack[-1], _parse_attributes(tag, attributes)
        element = parent.element
        muted = parent.muted and tag != "main"
        in_article = element.in_article or element.tag == "article"
        if tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article):
            signal = max(
                signal,
                BoilerplateSignal.NAMED if tag == "form" else BoilerplateSignal.TAGGED,
            )
        if tag in _BLOCK_TAGS:
            names, signal = (
                ("", BoilerplateSignal.EXEMPT)
                if tag in ("html", "body", "main")
                else (names, signal)
            )
            element = Element(
                tag,
                _hash_token(f"<{tag} {names} {signal:d}>", element.role),
                element,
                in_article,
                signal,
            )
            self.tokens.append(Token("start", element.role, element))
        else:
            muted |= signal >= BoilerplateSignal.NAMED
        self._stack.append(
            _OpenElement(tag, element, muted, parent.linked or tag == "a")
        )
        self._open[self._scope(tag)] += 1

    def end(self, tag: str) -> None:
        """Close the element and its open descendants. An unmatched end tag closes nothing."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open[self._scope(tag)]:
            while self._close() != tag:
                pass

    def finish(self) -> None:
        self._end_block()
        while self._stack:
            self._close()

    def _scope(self, tag: str) -> tuple:
        """Return the key for counting open tags. Inline elements can only be closed within their own block."""
        return tag, None if tag in _BLOCK_TAGS else self._stack[-1].element

    def _close(self) -> str:
        self._open[self._scope(self._stack[-1].tag)] -= 1
        closed = self._stack.pop()
        if closed.tag in _BLOCK_TAGS:
            self.tokens.append(Token("end", ~closed.element.role, closed.element))
        return closed.tag

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            element = self._stack[-1].element
            content = text
            number_count = 0
            if element.tag not in HEADING_TAGS and not ends_sentence(text):
                content, number_count = _NUMBER.subn("0", text)
            kind = "stamp" if number_count else "text"
            non_link_chars = max(len(text) - self._link_chars, 0)
            self.tokens.append(
                Token(
                    kind,
                    _hash_token(content, element.role),
                    element,
                    text,
                    non_link_chars,
                )
            )
        self._texts, self._link_chars = [], 0


def _hash_token(content: str, path_hash: int) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(), path_hash) >> 1


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag ends in a slash, excluding one in an unquoted value such as ``href=/``."""
    return attributes.endswith("/") and attributes[-2:-1] in " \t\r\n\"'"


def _parse_attributes(tag: str, attributes: str) -> tuple[str, BoilerplateSignal]:
    """Return an element's class, id and role words, and the boilerplate signal from those words or its visibility."""
    if not attributes:
        return "", BoilerplateSignal.NONE
    values = {
        name: "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes.lower())
    }
    words, signal = [], BoilerplateSignal.NONE
    for attribute in ("class", "id", "role"):
        for name in values.get(attribute, "").split():
            # Skip heading ids, which are generated from the heading text.
            if name.startswith(_MODIFIER_CLASS_PREFIXES) or (
                attribute == "id" and tag in HEADING_TAGS
            ):
                continue
            words += (parts := _LETTERS.findall(name))
            if (
                next(
                    (word for word in reversed(parts) if word not in _GENERIC_NAMES),
                    None,
                )
                in _BOILERPLATE_NAMES
            ):
                signal = BoilerplateSignal.NAMED
            elif (
                attribute == "class"
                and tag != "p"
                and tag not in HEADING_TAGS
                and not _BOILERPLATE_NAMES.isdisjoint(parts)
            ):
                signal = max(signal, BoilerplateSignal.MENTIONED)
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return " ".join(words), BoilerplateSignal.HIDDEN if is_hidden else signal
