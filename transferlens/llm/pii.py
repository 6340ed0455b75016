"""Detect and redact personal data (PII) using only built-in Spark expressions, without a shuffle.

High-precision rules match email addresses, IPv4 addresses, card numbers and international phone numbers.
High-recall generators produce additional candidate spans, which boosted trees score by format and context.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    col,
    concat,
    create_map,
    decode,
    element_at,
    encode,
    exists,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    transform,
    upper,
    when,
    xxhash64,
)

from transferlens.llm.boosting import BoostedTrees
from transferlens.llm.expressions import let, record, prefix_scan
from transferlens.llm.pii_candidates import (
    GENERATORS,
    RULES,
    find_candidate_spans,
    find_rule_spans,
)
from transferlens.llm.pii_examples import generate_synthetic_examples

RULE_KINDS = tuple(rule.kind for rule in RULES)
MODEL_KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

# Prepended to every UTF-32 slice so that decoding does not strip a BOM that belongs to the text itself.
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")

SYNTHETIC_EXAMPLE_COUNT = 12_000
MAX_TRAINING_CANDIDATES = 20_000

# Cost of a false negative (leaked PII) relative to a false positive, used when selecting thresholds.
FALSE_NEGATIVE_COST = 2.0


@dataclass(frozen=True)
class SpanModel:
    """Span classifier. A candidate is redacted if its calibrated probability reaches the threshold for its kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace ``spans``: the ``kind``, ``start`` and exclusive ``end`` of the personal data in ``text``.

    Offsets are zero-based and count code points. Spans are sorted by start, then by kind in the order of
    ``RULE_KINDS`` and ``MODEL_KINDS``. All rule matches are reported, even if they overlap. An accepted
    candidate is added unless it is contained in a wider or higher-probability span. A null or empty text
    has no spans. Rows are processed independently, and other columns are preserved.
    """
    text = col("text")
    thresholds = create_map(
        *(lit(value) for pair in model.thresholds.items() for value in pair)
    )

    def with_probability(span: Column, probability: Column) -> Column:
        return record(
            kind=span.kind, start=span.start, end=span.end, chance=probability
        )

    rule_spans = transform(
        find_rule_spans(text), lambda span: with_probability(span, lit(1.0))
    )
    scored_spans = transform(
        find_candidate_spans(text),
        lambda span: with_probability(span, model.trees.probability(span.features)),
    )
    accepted_spans = F.filter(
        scored_spans, lambda span: span.chance >= thresholds[span.kind]
    )
    return documents.withColumn(
        "spans", _sort_spans(_drop_nested_spans(concat(rule_spans, accepted_spans)))
    )


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Run ``find_personal_data`` and replace each span in ``text`` with a placeholder for its kind, e.g. "[EMAIL]".

    Overlapping spans collapse into the placeholder of the first span. A null text stays null.
    """
    text, spans = col("text"), col("spans")
    redacted = when(size(spans) > 0, _replace_with_placeholders(text, spans)).otherwise(
        text
    )
    return find_personal_data(documents, model).withColumn("text", redacted)


def default_span_model(spark: SparkSession) -> SpanModel:
    """Train the default model on synthetic examples. The result is deterministic."""
    return fit_span_model(generate_synthetic_examples(spark, SYNTHETIC_EXAMPLE_COUNT))


def fit_span_model(
    examples: DataFrame,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> SpanModel:
    """Train on rows of ``text`` and ``private`` spans, each with a ``kind`` from ``MODEL_KINDS``, ``start`` and ``end``.

    Samples at most ``max_candidates`` candidates by hash. Two thirds are used to fit the trees. The rest are
    held out to calibrate probabilities and select the threshold with the lowest misclassification cost per kind.
    """
    sample = (
        label_candidates(examples)
        .orderBy("draw", "features")
        .limit(max_candidates)
        .collect()
    )
    features = np.array([row.features for row in sample])
    labels = np.array([row.label for row in sample])
    kinds = np.array([row.kind for row in sample])
    held_out = np.array([row.draw % 3 == 0 for row in sample], bool)
    if len(set(labels[held_out])) < 2 or len(set(labels[~held_out])) < 2:
        raise ValueError(
            "Training needs more examples, both of personal data and of harmless look-alikes"
        )
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probabilities = trees.probabilities(features)
    masks_by_kind = {kind: held_out & (kinds == kind) for kind in MODEL_KINDS}
    thresholds = {
        kind: _select_min_cost_threshold(
            probabilities[mask], labels[mask], false_negative_cost
        )
        for kind, mask in masks_by_kind.items()
    }
    return SpanModel(trees, thresholds)


def label_candidates(examples: DataFrame) -> DataFrame:
    """Return one row per candidate. ``label`` is true if over half of it lies in a ``private`` span of the same kind."""
    candidate = col("proposal")

    def covers_candidate(span: Column) -> Column:
        overlap = least(span.end, candidate.end) - greatest(span.start, candidate.start)
        return (span.kind == candidate.kind) & (
            2 * overlap > candidate.end - candidate.start
        )

    return examples.select(
        "text", "private", explode(find_candidate_spans(col("text"))).alias("proposal")
    ).select(
        xxhash64("text").alias("draw"),
        "proposal.kind",
        "proposal.features",
        exists("private", covers_candidate).eqNullSafe(True).alias("label"),
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop candidates that are contained in a wider span or duplicate a higher-probability one."""

    def keep_outermost(sorted_spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span.kind.isin(*RULE_KINDS) | (span.end > max_ends[i]),
            )

        return let(_running_max_end(sorted_spans), filter_by_max_end)

    keyed_spans = transform(
        spans,
        lambda span: record(
            start=span.start, short=-span.end, doubt=-span.chance, span=span
        ),
    )
    return let(sort_array(keyed_spans).span, keep_outermost)


def _sort_spans(spans: Column) -> Column:
    kinds = lit([*RULE_KINDS, *MODEL_KINDS])

    def with_sort_key(span: Column) -> Column:
        fields = record(kind=span.kind, start=span.start, end=span.end)
        return record(
            start=span.start, priority=array_position(kinds, span.kind), span=fields
        )

    return sort_array(transform(spans, with_sort_key)).span


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans.end, 0), greatest)


def _replace_with_placeholders(text: Column, spans: Column) -> Column:
    """Replace ``spans`` with placeholders, slicing the text as fixed-width UTF-32 to avoid scanning for each offset."""

    def build_redacted_text(bindings: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(BYTE_ORDER_MARK),
                    bindings.wide.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= bindings.reach[i],
                concat(slice_text(bindings.reach[i], span.start), placeholder),
            )

        suffix = slice_text(element_at(bindings.reach, -1), octet_length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return let(
        record(
            wide=encode(make_valid_utf8(text), "UTF-32"), reach=_running_max_end(spans)
        ),
        build_redacted_text,
    )


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum for a perfectly calibrated model."""

    def cost(threshold: float) -> tuple[float, float]:
        weighted_errors = false_negative_cost * np.sum(
            labels & (probabilities < threshold)
        ) + np.sum(~labels & (probabilities >= threshold))
        return weighted_errors, abs(threshold - 1 / (1 + false_negative_cost))

    return min((percent / 100 for percent in range(20, 85, 5)), key=cost)
