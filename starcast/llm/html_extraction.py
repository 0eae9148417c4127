"""Main text extraction from web pages using maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

The probability ``p`` that a token is content, given its context, is estimated from labelled pages.
A word scores ``-ln(1 - p)``, which is positive, and a tag scores ``ln(p)``, which is negative. A single
linear scan finds the contiguous token span with the highest total score.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.frames import with_arrow_columns, deterministic_uniform
from starcast.llm.html_tokens import Page, Token

# (token name, zone, location). Location is "inside" or "outside" the marked content, or "anywhere" on an unmarked page.
Context = tuple[str, str, str]

_PRIOR_PSEUDOCOUNT = 5
_MIN_TAG_PROBABILITY = 0.05
_MAX_WORD_PROBABILITY = 0.99
_BOILERPLATE_PRIOR = 0.02
_PROSE_TAGS = frozenset("blockquote br h1 h2 h3 h4 h5 h6 inline p pre".split())


@dataclass(frozen=True)
class ContentModel:
    """Content probability for each context seen in training. Unseen contexts fall back to a prior."""

    learned: Mapping[Context, float] = field(default_factory=dict)

    def extract(self, source: str | None) -> str:
        page = Page(source)
        probabilities = [
            self._chance(_token_context(token, page.has_marks)) for token in page.tokens
        ]
        span = find_max_subarray(list(map(_score_token, page.tokens, probabilities)))
        # All words have positive scores, so a span is found even on a page with no content.
        return page.text_of(
            [
                page.tokens[index]
                for index in span
                if probabilities[index] > _BOILERPLATE_PRIOR
            ]
        )

    def _chance(self, context: Context) -> float:
        return self.learned.get(context) or _content_prior(context)


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add a ``text`` column with the blocks in the highest-scoring span of the full ``html``.

    Blocks are in document order, separated by blank lines. Character references are decoded and whitespace
    within a block is collapsed. Boilerplate such as menus and ads is removed even inside the span. Null HTML
    and pages without content produce an empty string, and ties go to the first span. Rows are processed
    independently, so duplicates are preserved and empty input produces empty output.
    """
    return with_arrow_columns(
        pages,
        lambda batch: (list(map(model.extract, batch.to_pylist())),),
        "text STRING",
        "html",
    )


def label_by_markup(pages: DataFrame, sample_pages: int = 10_000) -> DataFrame:
    """Weakly label a sample of about ``sample_pages`` pages, for use when hand-labelled data is unavailable.

    For pages that mark their content with ``article`` or ``main``, that content becomes ``main_text``.
    """

    def extract_marked_texts(batch: pa.Array) -> tuple[list[str]]:
        parsed_pages = map(Page, batch.to_pylist())
        return (
            [
                page.text_of([token for token in page.tokens if token.marked])
                for page in parsed_pages
            ],
        )

    sample = (
        pages.select("html")
        .filter(deterministic_uniform("html") < sample_pages / max(pages.count(), 1))
        .distinct()
    )
    return with_arrow_columns(
        sample, extract_marked_texts, "main_text STRING", "html"
    ).filter("main_text <> ''")


def fit_content_model(labelled: DataFrame) -> ContentModel:
    """Estimate each context's content probability from pages with ``html`` and a non-null ``main_text``.

    There are at most a few thousand contexts regardless of the input, so the counts are safe to collect.
    """
    schema = "context ARRAY<STRING>, n_content LONG, n LONG"
    counts = (
        labelled.filter("main_text IS NOT NULL")
        .select("html", "main_text")
        .mapInArrow(_count_contexts, schema)
    )
    totals = counts.groupBy("context").agg(F.sum("n_content"), F.sum("n")).collect()
    return ContentModel(
        {
            tuple(context): (n_content + _PRIOR_PSEUDOCOUNT * _content_prior(context))
            / (n + _PRIOR_PSEUDOCOUNT)
            for context, n_content, n in totals
        }
    )


def find_max_subarray(scores: Sequence[float]) -> range:
    """Return the index range of the first subarray with the maximum positive sum, using Kadane's algorithm."""
    best_span, best_total = range(0), 0.0
    start, total = 0, 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best_span = range(start, index + 1)
            best_total = total
    return best_span


def _score_token(token: Token, chance: float) -> float:
    if token.n_words:
        return -token.n_words * math.log1p(-min(chance, _MAX_WORD_PROBABILITY))
    return math.log(max(chance, _MIN_TAG_PROBABILITY))


def _token_context(token: Token, has_marks: bool) -> Context:
    return (
        token.name,
        token.zone,
        "anywhere" if not has_marks else "inside" if token.marked else "outside",
    )


def _content_prior(context: Context) -> float:
    name, zone, location = context
    is_tag = name.startswith("<")
    if location == "inside" and (is_tag or zone != "furniture"):
        return 0.95
    if location == "outside" or zone == "furniture":
        return 0.001
    if zone == "link":
        return 0.1
    return 0.2 if is_tag and name.lstrip("</") not in _PROSE_TAGS else 0.8


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: Counter[Context] = Counter()
    content_counts: Counter[Context] = Counter()
    for batch in batches:
        for source, main_text in zip(batch["html"], batch["main_text"]):
            page = Page(source.as_py())
            for token, is_content in zip(
                page.tokens, _label_content_tokens(page, main_text.as_py())
            ):
                # Also count each token as if its page were unmarked, so the model generalizes to unmarked pages.
                for context in {
                    _token_context(token, page.has_marks),
                    _token_context(token, False),
                }:
                    totals[context] += 1
                    content_counts[context] += is_content
    if totals:
        columns = {
            "context": list(totals),
            "n_content": [content_counts[key] for key in totals],
            "n": list(totals.values()),
        }
        yield pa.record_batch(columns)


def _label_content_tokens(page: Page, main_text: str) -> list[bool]:
    """Label as content the text tokens whose block matches a line of ``main_text``, and the tags between them."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    content_blocks = {
        block
        for block in {token.block for token in page.tokens}
        if page.block_text(block) in lines
    }
    labels = [
        token.n_words > 0
        and token.zone != "furniture"
        and token.block in content_blocks
        for token in page.tokens
    ]
    content_indices = [
        index for index, is_content in enumerate(labels) if is_content
    ] or [0]
    for index in range(content_indices[0], content_indices[-1]):
        labels[index] |= not page.tokens[index].n_words
    return labels
