"""Detect PII spans in each document. Texts are read once and never shuffled."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from playlake.llm.frames import bind, materialize_step, text_or_empty
from playlake.llm.pii.kinds import (
    CONTEXT_CHARS,
    ENTITY_TYPES,
    LABELERS,
    EntityType,
    traits,
)
from playlake.llm.pii.model import SpanClassifier, train_classifier

logger = logging.getLogger(__name__)


def find_personal_data(docs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return `doc_id` and PII `spans` (`kind`, `start`, `end`, `base`, `probability`) for each input row.

    Well-formed email addresses, IP addresses, card numbers and international phone numbers are `base` spans and
    are always kept. Other types are scored by a classifier trained on the whole input, and kept if they reach
    `threshold` and are not contained in an earlier span. Offsets are in code points, with an exclusive end. Spans
    are sorted by start, then by `ENTITY_TYPES` order.

    Null and empty texts have no spans. Null ids and duplicate rows are preserved. Long texts are scanned without
    truncation, in near-linear time. If there are no candidates, the classifier falls back to its prior.
    """
    candidates = materialize_step(find_candidate_spans(docs))
    classifier = train_classifier(candidates.select(inline("spans")))
    for entity, accuracy in zip(
        ENTITY_TYPES, classifier.reliabilities.round(2).tolist()
    ):
        logger.info(
            "reliability of the labelers for %s: %s",
            entity.name,
            dict(zip(LABELERS, accuracy)),
        )
    return accept_spans(candidates, classifier, threshold)


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and all `spans` matching an entity pattern, each with its `votes` and `traits`."""
    text = col("text")
    prefilters = {
        regex: f"may_{i}"
        for i, regex in enumerate(
            dict.fromkeys(entity.needs for entity in ENTITY_TYPES)
        )
    }
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumns(
        {name: text.rlike(regex) for regex, name in prefilters.items()}
    )
    matches = [
        when(col(prefilters[entity.needs]), _find_matches(text, i, entity))
        for i, entity in enumerate(ENTITY_TYPES)
    ]
    return texts.select(
        "doc_id", flatten(array_compact(array(*matches))).alias("spans")
    )


def accept_spans(
    candidates: DataFrame, classifier: SpanClassifier, threshold: float
) -> DataFrame:
    """Filter `find_candidate_spans` output to base spans and those accepted by a (possibly pretrained) classifier."""
    type_names = array(*(lit(entity.name) for entity in ENTITY_TYPES))
    non_base_type_ids = [i for i, entity in enumerate(ENTITY_TYPES) if not entity.base]

    def score_span(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "kind", "end", "base"))
        return struct(*fields, classifier.probability(span).alias("probability"))

    def is_accepted(span: Column) -> Column:
        return span.base | (
            span.kind.isin(non_base_type_ids) & (span.probability >= threshold)
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span.base
                | (i == 0)
                | (span.end > get(max_ends, i - 1)),
            )

        return bind(_prefix_scan(spans.end, greatest), filter_by_max_end)

    def resolve_type_name(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("start", "end", "base", "probability")
        )
        return struct(type_names[span.kind].alias("kind"), *fields)

    spans = sort_array(F.filter(transform("spans", score_span), is_accepted))
    return candidates.select(
        "doc_id",
        transform(bind(spans, drop_nested_spans), resolve_type_name).alias("spans"),
    )


def _find_matches(text: Column, type_id: int, entity: EntityType) -> Column:
    """Return the leftmost non-overlapping matches of an entity type, or null if there are none.

    Offsets are the cumulative lengths of the matches and the gaps between them.
    """

    def build_span(value: Column, end: Column, before: Column, after: Column) -> Column:
        return struct(
            lit(type_id).alias("kind"),
            (end - length(value)).alias("start"),
            end.alias("end"),
            (entity.well_formed(value) if entity.base else lit(False)).alias("base"),
            entity.votes(value, before, after).alias("votes"),
            traits(value, before).alias("traits"),
        )

    def locate_spans(matches: Column, gaps: Column) -> Column:
        def build_with_context(end: Column, i: Column) -> Column:
            before = right(gaps[i], lit(CONTEXT_CHARS))
            after = left(gaps[i + 1], lit(CONTEXT_CHARS))
            return bind(
                before, lambda context: build_span(matches[i], end, context, after)
            )

        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            _prefix_scan(segment_lengths, lambda a, b: a + b), build_with_context
        )

    def spans_or_null(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            bind(split(text, entity.pattern), lambda gaps: locate_spans(matches, gaps)),
        )

    return bind(regexp_extract_all(text, lit(entity.pattern), 0), spans_or_null)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of non-negative numbers.

    Uses a Hillis-Steele scan, because appending one element at a time would be quadratic.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return bind(numbers, scan)
