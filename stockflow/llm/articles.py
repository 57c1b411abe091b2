"""Extract the article text from a single page, using the template inferred for its host.

Removing the template's static text leaves the page's slots. The *main slot* holds most of the
variable text. The article runs from its headline, through the main slot, to the last of the other
slots that contains prose.

Markup that labels an element as a menu, advert or comment is only a boilerplate signal: some sites
wrap whole pages in a form, or name an article element after its topic. Such a flagged *region* is
retained if it contains the article.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from stockflow.llm.markup import (
    HEADING_TAGS,
    BoilerplateSignal,
    Element,
    Token,
    ends_sentence,
)

# Elements whose text introduces other text. It is part of the article even if all articles share it.
_LABEL_TAGS = HEADING_TAGS | {"caption", "dt", "summary", "th"}

SLOT_KINDS = ("container", "declared")


@dataclass(frozen=True)
class SlotThresholds:
    """Minimum share of a page's variable text that the main slot must hold.

    ``declared_share`` applies to elements explicitly marked up as content, ``main_share`` to other containers.
    """

    main_share: float = 0.7
    declared_share: float = 0.2

    def is_main(self, kind: str, chars: float, page_chars: float) -> bool:
        min_share = self.declared_share if kind == "declared" else self.main_share
        return kind in SLOT_KINDS and chars > 0 and chars >= min_share * page_chars


class TemplatePart(NamedTuple):
    """Aggregate of a page's tokens that share a code.

    ``chars`` is the length of the non-link text in those tokens, or directly inside them for elements.
    """

    code: int
    kind: str
    owner: int | None
    doubt: int
    times: int
    chars: int


def build_outline(tokens: Sequence[Token]) -> list[TemplatePart]:
    """Return the candidate template parts, ordered so that each follows its parent element."""
    counts = Counter(token.code for token in tokens)
    chars = Counter()
    metadata = {}
    for token in tokens:
        element = token.element
        if token.kind == "start":
            if token.code not in metadata:
                metadata[token.code] = (
                    element.kind,
                    element.parent and element.parent.role,
                    int(element.doubt),
                )
            continue
        # Text that shares its role with different text, as paragraphs do, cannot be template text.
        if counts[token.code] == counts[element.role]:
            metadata[token.code] = token.kind, element.role, 0
        if token.chars:
            chars[token.code] += token.chars
            chars[element.role] += token.chars
    return [
        TemplatePart(code, *fields, counts[code], chars.get(code, 0))
        for code, fields in metadata.items()
    ]


def measure_variable_text(
    parts: Sequence[TemplatePart],
    static_codes: Collection[int],
    slots: Collection[int] = (),
    voting: bool = False,
) -> dict[int, int]:
    """Return the length of the variable text under each non-boilerplate role.

    The template's ``slots`` are never treated as boilerplate. When ``voting`` on its host's slots, a
    page with no other text may nominate any visible region. The nomination takes effect only if the
    host's other pages agree.
    """
    elements = [part for part in parts if part.kind not in ("text", "stamp", "end")]
    chars = {part.code: part.chars for part in elements}
    for part in parts:
        if part.code in static_codes:
            chars[part.owner] -= part.chars
    parents = {part.code: part.owner for part in elements}
    exempt_roles = set()
    for role in [_find_article_region(elements, chars, voting), *slots]:
        while role in parents and role not in exempt_roles:
            exempt_roles.add(role)
            role = parents[role]
    content_chars = {}
    for code, _, parent, signal, *_ in elements:
        if (
            code in exempt_roles
            or signal == BoilerplateSignal.EXEMPT
            or (not signal and parent in content_chars)
        ):
            content_chars[code] = chars[code]
    for code in reversed(content_chars):
        if parents[code] in content_chars:
            content_chars[parents[code]] += content_chars[code]
    return content_chars


def _find_article_region(
    elements: Sequence[TemplatePart], chars: dict[int, int], voting: bool
) -> int | None:
    """Return the flagged element that contains the article, or None if the article is in unflagged content.

    A region must have more text than the unflagged content. One explicitly named as boilerplate must
    also contain the only headline, unless there is no unflagged text at all. If the page declares its
    article in markup, only the text inside that element is counted.
    """
    regions, signals, in_declared = {}, {}, {}
    for code, kind, parent, signal, *_ in elements:
        if signal == BoilerplateSignal.EXEMPT:
            regions[code], signals[code] = None, BoilerplateSignal.NONE
        else:
            regions[code], signals[code] = code if signal else regions[parent], max(
                signal, signals[parent]
            )
        in_declared[code] = in_declared.get(parent) or (
            kind == "declared" and signals[code] <= BoilerplateSignal.MENTIONED
        )
    any_declared = any(in_declared.values())
    body_chars = Counter()
    headline_regions = set()
    for code, kind, *_ in elements:
        if not chars[code] or signals[code] == BoilerplateSignal.HIDDEN:
            continue
        if kind == "h1" or (kind == "h2" and not body_chars[None]):
            headline_regions.add(regions[code])
        elif kind not in HEADING_TAGS and (in_declared[code] or not any_declared):
            body_chars[regions[code]] += chars[code]
    declared_codes = {part.code for part in elements if part.kind == "declared"}

    def is_eligible(region: int) -> bool:
        if signals[region] == BoilerplateSignal.MENTIONED or (
            voting and not body_chars[None]
        ):
            return True
        if signals[region] == BoilerplateSignal.NAMED and not body_chars[None]:
            return region in headline_regions or region in declared_codes
        return (
            signals[region] == BoilerplateSignal.NAMED
            and region in headline_regions
            and None not in headline_regions
        )

    candidates = [
        region
        for region, length in body_chars.items()
        if length > body_chars[None] and is_eligible(region)
    ]
    return max(
        candidates,
        key=lambda region: (
            region in headline_regions,
            -signals[region],
            body_chars[region],
        ),
        default=None,
    )


def extract_article_text(
    tokens: Sequence[Token],
    slots: Collection[int],
    outer_slots: Collection[int],
    static_codes: Collection[int],
    thresholds: SlotThresholds,
) -> tuple[str, bool]:
    """Return a page's article text, and whether its main slot is one of the template's ``slots``.

    ``outer_slots`` are the slots that contain a more deeply nested article slot on other pages.
    """
    parts = build_outline(tokens)
    content_chars = measure_variable_text(parts, static_codes, slots)
    elements = [token.element for token in tokens if token.kind == "start"]
    matched_slots = _innermost_slots(
        [element for element in elements if element.role in slots]
    )
    slot = max(
        matched_slots or elements[:1], key=lambda element: content_chars[element.role]
    )
    if not matched_slots or slot.role in outer_slots:
        page_chars = content_chars[parts[0].code]
        candidate_roles = {
            p.code
            for p in parts
            if p.times == 1
            and thresholds.is_main(p.kind, content_chars.get(p.code, 0), page_chars)
        }
        subtree = (
            token.element
            for token in tokens[slice(*_token_span(tokens, slot))]
            if token.kind == "start"
        )
        nested_slots = _innermost_slots(
            [element for element in subtree if element.role in candidate_roles]
        )
        slot = max(
            nested_slots or [slot], key=lambda element: content_chars[element.role]
        )
    return (
        "\n\n".join(
            _Article(
                tokens, slot, content_chars, static_codes, slot in matched_slots
            ).blocks()
        ),
        slot in matched_slots,
    )


class _Article:
    """Selects the text blocks in and around a page's main slot. ``content_roles`` are the non-boilerplate roles."""

    def __init__(
        self,
        tokens: Sequence[Token],
        slot: Element,
        content_roles: Collection[int],
        static_codes: Collection[int],
        by_template: bool,
    ):
        self._tokens = tokens
        self._slot = slot
        self._by_template = by_template
        self._start, self._end = _token_span(tokens, slot)
        self._around = set(_iter_ancestors(slot))
        self._shown = [
            i
            for i, token in enumerate(tokens)
            if token.text
            and token.element.role in content_roles
            and not _is_menu(token)
        ]
        # Inside the main slot, a line in which only numbers vary (a "stamp") is data, not template text.
        self._varying = {
            i
            for i in self._shown
            if tokens[i].code not in static_codes
            or (tokens[i].kind == "stamp" and self._start < i < self._end)
        }
        declared = [
            element
            for element in [slot, *_iter_ancestors(slot)]
            if element.kind == "declared"
        ]
        self._declared = range(*_token_span(tokens, declared[-1])) if declared else None

    def blocks(self) -> list[str]:
        """Return the article's variable text blocks, plus any template labels that introduce them."""
        positions = {
            *self._lead(),
            *range(self._start, self._end),
            *self._continuation(),
        }
        first_variable = min(positions & self._varying, default=len(self._tokens))
        texts = []
        next_tag = None
        for i in reversed([i for i in self._shown if i in positions]):
            token = self._tokens[i]
            is_label = (
                token.element.tag in _LABEL_TAGS
                and next_tag
                and (i > first_variable or next_tag not in HEADING_TAGS)
            )
            next_tag = token.element.tag if i in self._varying or is_label else None
            if next_tag:
                texts.append(token.text)
        return texts[::-1]

    def _lead(self) -> Iterator[int]:
        """Yield the token positions from the headline up to the main slot.

        Without a headline, fall back to the slot's preceding siblings that contain paragraphs.
        """
        headline = self._headline()
        if headline is None and self._slot.kind == "declared":
            return
        for section, span in self._columns(range(self._start)):
            if headline is None:
                if section.parent is self._slot.parent and any(
                    map(_is_paragraph, self._texts(span))
                ):
                    yield from span
            elif headline in span or (
                headline < span.start and self._belongs(section, span)
            ):
                yield from range(max(headline, span.start), span.stop)

    def _continuation(self) -> Iterator[int]:
        for section, span in self._columns(range(self._end + 1, len(self._tokens))):
            in_scope = (
                not self._declared
                or span.start in self._declared
                or section.kind == "declared"
            )
            if in_scope and self._holds_prose(span):
                yield from span

    def _headline(self) -> int | None:
        for tag, select in (("h1", max), ("h2", min)):
            candidates = [
                i
                for i in self._varying
                if i < self._end and self._tokens[i].element.tag == tag
            ]
            if candidates := [
                i for i in candidates if self._tokens[i].chars or i > self._start
            ]:
                return select(candidates)
        return None

    def _belongs(self, section: Element, span: range) -> bool:
        is_sidebar = section.kind in SLOT_KINDS and section not in self._around
        return (
            not is_sidebar
            or span.start in (self._declared or ())
            or self._holds_prose(span)
        )

    def _holds_prose(self, span: range) -> bool:
        """Check the span for prose. Without a template, site-wide text is still present, so the check is stricter."""
        combine = any if self._by_template else all
        return any(
            combine((_is_paragraph(block), ends_sentence(block.text)))
            for block in self._texts(span)
        )

    def _texts(self, span: range) -> list[Token]:
        return [
            self._tokens[i]
            for i in span
            if i in self._varying and self._tokens[i].chars
        ]

    def _columns(self, span: range) -> Iterator[tuple[Element, range]]:
        """Yield the outermost elements beside the main slot and its ancestors' direct text, with their token spans."""
        section = None
        for i in span:
            kind = self._tokens[i].kind
            element = self._tokens[i].element
            if element in self._around:
                if kind not in ("start", "end"):
                    yield element, range(i, i + 1)
            elif not section:
                section, start = element, i
            elif kind == "end" and element is section:
                yield section, range(start, i)
                section = None


def _iter_ancestors(element: Element) -> Iterator[Element]:
    while element := element.parent:
        yield element


def _innermost_slots(slots: Sequence[Element]) -> list[Element]:
    ancestors = set()
    for element in slots:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    return [slot for slot in slots if slot not in ancestors]


def _token_span(tokens: Sequence[Token], element: Element) -> list[int]:
    """Return the positions of an element's start and end tags."""
    return [
        i
        for i, token in enumerate(tokens)
        if token.element is element and not token.text
    ]


def _is_paragraph(block: Token) -> bool:
    return block.element.kind == "tag"


def _is_menu(block: Token) -> bool:
    """Return whether the block is a link-only div, list item or table cell outside an article."""
    return (
        not block.chars
        and not block.element.in_article
        and block.element.tag in ("div", "li", "td")
    )
