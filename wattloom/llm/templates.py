"""Main-text extraction by per-host template inference (based on Arasu and Garcia-Molina, 2003).

Tokens emitted by the same template fragment have equal counts on each page of a host, so they share
an occurrence vector and form an equivalence class. A class is valid if its tokens are consistently
ordered and its occurrences nest properly with other classes. The nested valid classes form the
template. Its gaps are slots, and the slot that contains the host's prose holds the article.

Occurrence vectors are never materialized. Each is reduced to sums of hashes, which Spark partially
aggregates, so all pages of a host are used without any task processing the whole host. Only tokens
are shuffled; the pages are not, provided the templates can be broadcast.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)

from wattloom.functions.measures import alias_columns
from wattloom.llm.batches import batched_udf
from wattloom.llm.expressions import null_to_empty
from wattloom.llm.page_layout import PageLayout, TokenStats
from wattloom.operators.distribution import Lookup
from wattloom.storage.workspace import materialize

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)"


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for template inference.

    A class must occur on at least two pages and at least ``min_share`` of its host's pages. The
    default is low because a host may use several layouts. It also caps the template size at the
    mean tokens per page divided by ``min_share``. A class is valid if it has the same token order
    and parent on at least ``min_agreement`` of its pages.
    """

    min_share: float = 0.1
    min_agreement: float = 0.8


def _with_host(pages: DataFrame) -> DataFrame:
    host = nullif(regexp_extract(lower("url"), _HOST, 1), lit(""))
    html = make_valid_utf8(null_to_empty("html"))
    return pages.select("page_id", "url", *alias_columns(host=host, html=html))


def _tokenize(pages: pa.Array) -> list[tuple]:
    rows = []
    for layout in map(PageLayout, pages.to_pylist()):
        sequence, prose = list(layout.tokens()), layout.prose_by_token()
        token_stats = [
            (token, count, prose.get(token))
            for token, count in Counter(sequence).items()
        ]
        rows.append((sequence, token_stats))
    return rows


def _frequent_classes(tokenized_df: DataFrame, config: TemplateConfig) -> DataFrame:
    """Group each host's tokens by occurrence vector, dropping infrequent and text-only classes."""
    page = col("page")
    count = col("count")
    page_count = F.count("*")
    vector_hash = xxhash64(
        page_count, F.sum(F.hash(page, count)), F.sum(F.hash(count, page))
    )
    recurring_df = materialize(
        tokenized_df.select("host", "page", inline("census"))
        .groupBy("host", "token")
        .agg(
            *alias_columns(
                pages=page_count, class_id=vector_hash, mean_prose=avg("prose")
            )
        )
        .filter("pages > 1")
    )
    hosts_df = recurring_df.groupBy("host").agg(
        *alias_columns(host_pages=F.max("pages"), tokens=F.count("*"))
    )
    members = collect_list(
        struct("token", coalesce("mean_prose", lit(0.0)).alias("prose"))
    )
    return (
        Lookup(materialize(hosts_df), ["host"], demand="tokens")
        .join(recurring_df, ["token"])
        .filter(col("pages") >= config.min_share * col("host_pages"))
        .groupBy("host", "host_pages", "class_id", "pages")
        .agg(*alias_columns(members=members, elements=F.count("mean_prose")))
        .filter("elements > 0")
        .withColumns(
            {"tokens": col("members.token"), "mean_prose": col("members.prose")}
        )
        .drop("members", "elements")
    )


def find_class_arrangements(
    sequence: Sequence[int], token_to_class: Mapping[int, int]
) -> Iterator[tuple]:
    """Yield (class ID, token order, parent ID) for each properly ordered and nested class on a page.

    A class must repeat its tokens in order of first appearance. If an occurrence is still open when
    the enclosing class continues, the two overlap instead of nesting and the inner class is invalid.
    """
    class_tokens = [token for token in sequence if token in token_to_class]
    orders, rank = defaultdict(list), {}
    for token in dict.fromkeys(class_tokens):
        rank[token] = len(orders[token_to_class[token]])
        orders[token_to_class[token]].append(token)

    open_classes = []
    expected_rank = Counter()
    parents = {}
    invalid = set()
    for token in class_tokens:
        current = token_to_class[token]
        if current in invalid or rank[token] != expected_rank[current]:
            invalid.add(current)
            continue
        if rank[token] == 0:
            while open_classes and open_classes[-1] in invalid:
                open_classes.pop()
            parents.setdefault(current, open_classes[-1] if open_classes else None)
            open_classes.append(current)
        while open_classes[-1] != current:
            invalid.add(open_classes.pop())
        expected_rank[current] = (rank[token] + 1) % len(orders[current])
        if expected_rank[current] == 0:
            open_classes.pop()
    return (
        (class_id, orders[class_id], parent)
        for class_id, parent in parents.items()
        if class_id not in invalid
    )


def _find_batch_arrangements(
    sequences: pa.Array, classes: pa.Array
) -> list[list[tuple]]:
    return [
        list(
            find_class_arrangements(
                tokens, {t: c["class_id"] for c in host_classes for t in c["tokens"]}
            )
        )
        for tokens, host_classes in zip(sequences.to_pylist(), classes.to_pylist())
    ]


def _build_host_lookup(classes: DataFrame, *fields: str) -> Lookup:
    grouped = classes.groupBy("host", "host_pages")
    host_classes_df = grouped.agg(collect_list(struct(*fields)).alias("classes"))
    return Lookup(materialize(host_classes_df), ["host"], demand="host_pages")


def infer_templates(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return one row per valid class of each ``host``, with its enclosing class as ``parent_id``.

    Each row has the class's ``tokens``, the number of ``pages`` it occurs on, and the ``mean_prose``
    inside the element for each token that opens one. A host with a single page has no template.
    """
    return_type = (
        "sequence array<long>, census array<struct<token long, count int, prose long>>"
    )
    tokenized_df = materialize(
        _with_host(pages)
        .filter("host IS NOT NULL")
        .withColumn("tokens", batched_udf(_tokenize, return_type)(col("html")))
        .select(
            "host",
            xxhash64("page_id", "url", "tokens.sequence").alias("page"),
            "tokens.*",
        )
    )
    classes = materialize(_frequent_classes(tokenized_df, config))

    return_type = "array<struct<class_id long, order array<long>, parent_id long>>"
    arrangements_udf = batched_udf(_find_batch_arrangements, return_type)
    arrangement_counts_df = (
        _build_host_lookup(classes, "class_id", "tokens")
        .join(tokenized_df, ["page"], "inner")
        .select(
            "host", arrangements_udf(col("sequence"), col("classes")).alias("arranged")
        )
        .select("host", inline_outer("arranged"))
        .groupBy("host", "class_id", xxhash64("order"), "parent_id")
        .count()
    )
    candidates_df = classes.join(arrangement_counts_df, ["host", "class_id"])
    is_valid = col("count") >= config.min_agreement * col("pages")
    return candidates_df.filter(is_valid).select(*classes.columns, "parent_id")


def _nested_token_stats(classes: Sequence[Mapping]) -> dict[int, TokenStats]:
    """Return token statistics for the classes reachable from a root through valid classes."""
    children_by_parent = defaultdict(list)
    for token_class in classes:
        children_by_parent[token_class["parent_id"]].append(token_class)
    template = {}
    stack = children_by_parent.pop(None, [])
    while stack:
        token_class = stack.pop()
        stack += children_by_parent.pop(token_class["class_id"], [])
        for token, prose in zip(token_class["tokens"], token_class["mean_prose"]):
            template[token] = TokenStats(token_class["pages"], prose)
    return template


def _extract_text_batch(pages: pa.Array, classes: pa.Array) -> list[str]:
    templates = (
        _nested_token_stats(host_classes or []) for host_classes in classes.to_pylist()
    )
    return [
        PageLayout(html).main_text(template)
        for html, template in zip(pages.to_pylist(), templates)
    ]


def _synthetic_host() -> Column:
    """Build a salted join key for pages without a host to avoid skew. It matches no real host."""
    return concat(lit("/"), xxhash64("page_id", "url").cast("string"))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each input row.

    ``templates`` is the output of ``infer_templates`` and is inferred from ``pages`` by default.
    Blocks are joined with newlines in page order, with HTML entities decoded and whitespace
    collapsed. Elements marked up as menus, ads, forms, comments or similar boilerplate are removed
    even inside the article. A name that only contains such a keyword, like "side-effects", is not
    enough to remove an element.

    Pages without a host or template fall back to their own text and markup. Ties between slots go
    to the first. Null or empty HTML produces empty text, and long pages are not truncated. Rows
    with null or duplicate IDs are processed normally. Other columns are ignored, and empty input
    produces an empty result.
    """
    classes = infer_templates(pages) if templates is None else templates
    host_lookup = _build_host_lookup(
        classes, "class_id", "parent_id", "pages", "tokens", "mean_prose"
    )
    keyed_df = _with_host(pages).withColumn("host", coalesce("host", _synthetic_host()))
    text = batched_udf(_extract_text_batch, "string")(col("html"), col("classes"))
    joined_df = host_lookup.join(keyed_df, spread_by=["page_id", "url"])
    extracted_df = joined_df.select("page_id", "url", text.alias("text"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
