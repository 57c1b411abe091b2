"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

1. A page is a sequence of tokens: tags and text blocks, distinguished by their DOM path.
2. Tokens with the same occurrence count on each of a host's pages form an *equivalence class*. Large,
   frequent classes rarely arise by chance, so they are attributed to the template.
3. A class is *valid* if, on every page, its tokens appear in a consistent order and nest with the other
   classes. The nested valid classes form the template, and the gaps between their tokens are its slots.
4. The slot that holds most of a host's variable text anchors the article on each of its pages. The
   surrounding slots are then extracted without the template text (see :mod:`stockflow.llm.articles`).

Occurrence vectors are compared by an additive hash, so neither a host's pages nor its tokens are ever
collected into one row. Array sizes are bounded by a single page, however many layouts the host has.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode_outer,
    expr,
    inline,
    isnull,
    lead,
    lit,
    lower,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from stockflow.llm.articles import (
    SLOT_KINDS,
    SlotThresholds,
    TemplatePart,
    extract_article_text,
    build_outline,
    measure_variable_text,
)
from stockflow.llm.markup import HEADING_TAGS, BoilerplateSignal, tokenize
from stockflow.llm.tables import (
    broadcast_if_small,
    broadcast_or_salted_join,
    map_partition_rows,
)
from stockflow.storage import stored

_PART_SCHEMA = "struct<code: long, kind: string, owner: long, doubt: int, times: long, chars: long>"


def extract_main_text(
    pages: DataFrame, thresholds: SlotThresholds = SlotThresholds()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, and whether it was extracted ``by_template``.

    Blocks are separated by a blank line, with character references decoded and whitespace collapsed.
    For a page that matches no template, such as its host's only page, the same thresholds are applied
    to its own text. Null or empty HTML gives empty text, and very long or deeply nested pages are not
    truncated. If slots tie on text length, the first is the main slot. Pages without a parseable URL
    are grouped as one host. Null ids are passed through, and duplicate rows are preserved.
    """

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html, *template in rows:
            yield page_id, url, *extract_article_text(
                tokenize(html or ""), *map(set, template), thresholds
            )

    template_cols = ["slots", "frames", "fixed"]
    page_templates = infer_templates(pages, thresholds).withColumn(
        "template", xxhash64(to_json(struct(*template_cols)))
    )
    templates = stored(
        page_templates.groupBy("template", *template_cols).agg(
            count("*").alias("members")
        ),
        "templates",
    )
    keyed_pages = pages.select("page_id", "url", "html", _page_hash())
    keyed_pages = keyed_pages.join(
        broadcast_if_small(page_templates.select("page", "template")), "page", "left"
    )
    joined = broadcast_or_salted_join(
        keyed_pages, templates, ["template"], "page", cells=size(concat(*template_cols))
    )
    schema = "page_id long, url string, text string, by_template boolean"
    return map_partition_rows(
        joined.select("page_id", "url", "html", *template_cols),
        extract_partition,
        schema,
    )


def infer_templates(
    pages: DataFrame, thresholds: SlotThresholds = SlotThresholds()
) -> DataFrame:
    """Return, for each ``page`` (a row hash), the subset of its host's template that appears on it.

    The other columns are arrays of token codes: ``slots`` hold the article, ``frames`` are the slots
    that enclose another slot on some page, and ``fixed`` is the static template text.
    """
    outlines = stored(_build_outlines(pages), "outlines")
    classes = stored(_find_shared_tokens(outlines), "token-classes")
    invalid_classes = stored(
        _find_invalid_classes(outlines, classes), "invalid-classes"
    )
    valid_tokens = classes.join(
        broadcast_if_small(invalid_classes), ["host", "vector"], "left_anti"
    )
    parts = stored(_select_template_parts(valid_tokens), "template-parts")
    slot_stats = stored(
        _measure_candidate_slots(_with_token_metadata(outlines, parts)), "places"
    )
    slots = _collect_metadata_by_page(
        slot_stats, "places.code", _select_article_slots(slot_stats, thresholds)
    )
    templates = slot_stats.select("page", "fixed").distinct().join(slots, "page")
    outer_slots = F.filter("known", lambda slot: slot["frame"])["code"].alias("frames")
    return stored(
        templates.select(
            "page", col("known.code").alias("slots"), outer_slots, "fixed"
        ),
        "page-templates",
    )


def _host_hash() -> Column:
    hostname = regexp_extract("url", r"^[^/?#]*//(?:[^/?#]*@)?([^/?#:]{1,255})", 1)
    return xxhash64(lower(hostname)).alias("host")


def _page_hash() -> Column:
    return xxhash64("page_id", _host_hash(), "url", isnull("html"), "html").alias(
        "page"
    )


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Return each page's parts, their order, and two content hashes that identify its article.

    ``gist`` hashes the headings and the longest block, which stay the same when an article is recrawled
    even if other lines change. ``body`` hashes the non-heading text, which stays the same when an
    article is republished under different headings.
    """

    def outline_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, page, html in rows:
            tokens = tokenize(html or "")
            parts = build_outline(tokens)
            blocks = [token for token in tokens if token.chars]
            headings = tuple(
                token.code for token in blocks if token.element.tag in HEADING_TAGS
            )
            longest = max(
                (
                    (
                        token.element.doubt < BoilerplateSignal.NAMED,
                        token.chars,
                        token.code,
                    )
                    for token in blocks
                ),
                default=0,
            )
            body = tuple(
                token.code for token in blocks if token.element.tag not in HEADING_TAGS
            )
            codes = {part.code for part in parts}
            order = [token.code for token in tokens if token.code in codes]
            yield host, page, hash((headings, longest)), hash(body), list(
                map(tuple, parts)
            ), order

    schema = f"host long, page long, gist long, body long, tokens array<{_PART_SCHEMA}>, order array<long>"
    return map_partition_rows(
        pages.select(_host_hash(), _page_hash(), "html"), outline_partition, schema
    )


def _find_shared_tokens(outlines: DataFrame) -> DataFrame:
    """Return the tokens that occur on multiple pages, with the page count as ``members``.

    Tokens with the same ``vector`` belong to the same equivalence class.
    """
    occurrence_hash = xxhash64("page", "times").cast("decimal(28,0)")
    return (
        outlines.select("host", "page", "gist", "body", inline("tokens"))
        .groupBy("host", "code", "kind", "owner")
        .agg(
            xxhash64(F.sum(occurrence_hash)).alias("vector"),
            count("*").alias("members"),
            expr(
                "min(gist) != max(gist) AND min(body) != max(body) AS articles_differ"
            ),
            F.sum("times").alias("times"),
        )
        .filter("members > 1")
    )


def _collect_metadata_by_page(
    pages: DataFrame, codes_col: str, metadata: DataFrame
) -> DataFrame:
    """Return one row per ``page``, collecting the materialised ``metadata`` for its host and codes into ``known``."""
    page_codes = pages.select("host", "page", explode_outer(codes_col).alias("code"))
    # Use the page hash as the join key for pages without codes, so that null keys do not skew the join.
    page_codes = page_codes.withColumn("code", coalesce("code", "page"))
    page_codes = broadcast_or_salted_join(
        page_codes, metadata.withColumn("listed", lit(True)), ["host", "code"], "page"
    )
    entry = when(col("listed"), struct(*metadata.drop("host", "members").columns))
    return page_codes.groupBy("page").agg(sort_array(collect_set(entry)).alias("known"))


def _with_token_metadata(outlines: DataFrame, metadata: DataFrame) -> DataFrame:
    # Force a sort-merge join: outlines compress so well that their size on disk would trigger an oversized broadcast.
    return outlines.hint("merge").join(
        _collect_metadata_by_page(outlines, "tokens.code", metadata), "page"
    )


def _find_invalid_classes(outlines: DataFrame, classes: DataFrame) -> DataFrame:
    def validate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, order, codes, vectors in rows:
            yield from (
                (host, vector)
                for vector in find_misordered_classes(order, dict(zip(codes, vectors)))
            )

    joined = _with_token_metadata(
        outlines, classes.select("host", "code", "vector", "members")
    )
    joined = joined.select("host", "order", "known.code", "known.vector")
    return map_partition_rows(
        joined, validate_partition, "host long, vector long"
    ).distinct()


def find_misordered_classes(
    order: Iterable[int], class_by_code: Mapping[int, int]
) -> set[int]:
    """Return the classes whose tokens do not repeat in a consistent order on a page, or do not nest with another class."""
    order = [code for code in order if code in class_by_code]
    occurrences = defaultdict(list)
    for code in order:
        occurrences[class_by_code[code]].append(code)
    cycles = {
        class_id: list(dict.fromkeys(codes)) for class_id, codes in occurrences.items()
    }
    invalid = {
        class_id
        for class_id, codes in occurrences.items()
        if codes != cycles[class_id] * (len(codes) // len(cycles[class_id]))
    }

    open_classes = []
    for code in order:
        if (class_id := class_by_code[code]) in invalid:
            continue
        if code == cycles[class_id][0]:
            open_classes.append(class_id)
        while open_classes[-1] != class_id:
            invalid.add(open_classes.pop())
        if code == cycles[class_id][-1]:
            open_classes.pop()
    return invalid


def _select_template_parts(valid_tokens: DataFrame) -> DataFrame:
    """Select the candidate article slots, and the static texts that always occur with their parent element."""
    candidate_slots = valid_tokens.filter(col("kind").isin(*SLOT_KINDS)).filter(
        "times = members"
    )
    texts = valid_tokens.filter("kind = 'stamp' OR (kind = 'text' AND articles_differ)")
    static_texts = texts.join(
        valid_tokens.selectExpr("host", "code AS owner", "vector"),
        ["host", "owner", "vector"],
        "left_semi",
    )
    return candidate_slots.unionByName(static_texts).select("host", "code", "members")


def _measure_candidate_slots(outlines: DataFrame) -> DataFrame:
    """Return each page's static texts (``fixed``) and candidate slots (``places``) with their span and variable text length."""

    def measure_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, page, order, template_codes, *field_arrays in rows:
            parts, template_codes = list(map(TemplatePart, *field_arrays)), set(
                template_codes
            )
            static_codes = {
                part.code
                for part in parts
                if part.code in template_codes and part.kind not in SLOT_KINDS
            }
            content_chars, positions = measure_variable_text(
                parts, static_codes, voting=True
            ), {code: i for i, code in enumerate(order)}
            candidate_slots = [
                (
                    code,
                    kind,
                    positions[code],
                    positions[~code],
                    content_chars.get(code, 0),
                )
                for code, kind, *_ in parts
                if code in template_codes and kind in SLOT_KINDS
            ]
            yield host, page, content_chars[parts[0].code], sorted(
                static_codes
            ), candidate_slots

    part_cols = (f"tokens.{name}" for name in TemplatePart._fields)
    return map_partition_rows(
        outlines.select(
            "host", "page", "order", col("known.code").alias("known"), *part_cols
        ),
        measure_partition,
        "host long, page long, page_chars long, fixed array<long>,"
        " places array<struct<code: long, kind: string, start: long, end: long, chars: long>>",
    )


def _select_article_slots(
    slot_stats: DataFrame, thresholds: SlotThresholds
) -> DataFrame:
    """Select the candidate slots that meet the thresholds, aggregated over all pages that contain them.

    ``frame`` is true for a slot that encloses another slot on some page.
    """

    def filter_main_slots(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, code, kind, page_count, chars, page_chars in rows:
            if thresholds.is_main(kind, chars, page_chars):
                yield host, code, page_count, True

    candidates = slot_stats.select("host", "page", "page_chars", inline("places"))
    page_count = count("*").alias("members")
    totals = candidates.groupBy("host", "code", "kind").agg(
        page_count, F.sum("chars"), F.sum("page_chars")
    )
    slots = stored(
        map_partition_rows(
            totals,
            filter_main_slots,
            "host long, code long, members long, is_slot boolean",
        ),
        "slots",
    )
    page_slots = broadcast_or_salted_join(
        candidates, slots, ["host", "code"], "page"
    ).filter("is_slot")
    next_start = lead("start").over(Window.partitionBy("page").orderBy("start"))
    nesting = page_slots.withColumn(
        "encloses", (next_start > col("start")) & (next_start < col("end"))
    )
    return stored(
        nesting.groupBy("host", "code").agg(
            page_count, (count_if("encloses") > 0).alias("frame")
        ),
        "frames",
    )
