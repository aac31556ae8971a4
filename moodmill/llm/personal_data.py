"""Detect and redact personal data (PII) using bootstrapped contextual extraction.

Identifiers with a known format serve as seeds. Identifiers and their context patterns (the
surrounding words) form a bipartite graph. Patterns are scored by their precision for one kind of
identifier, and unknown identifiers by the trusted patterns they occur in. Accepted identifiers seed
the next iteration (Agichtein and Gravano, "Snowball", 2000). The text is scanned once; iterations
operate only on the graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log,
    make_valid_utf8,
    nullifzero,
    nvl2,
    octet_length,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from moodmill.cluster import Lookup, checkpointed
from moodmill.llm.frames import (
    Batches,
    broadcast_if_small,
    map_batches,
    map_column,
    named,
    split_batches,
    checkpoint_and_clean_shuffle,
)
from moodmill.llm.mentions import BASE_KINDS, find_mentions

_MENTIONS_SCHEMA = (
    "mentions array<struct<start: int, end: int, kind: string, value: string, "
    "patterns: array<string>>>"
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds and scoring parameters for accepting patterns and identifiers.

    A pattern's confidence for a kind is the summed confidence of its distinct identifiers of that
    kind, divided by ``doubt + n_known + unknown_weight * n_unknown``, where the counts refer to the
    pattern's identifiers. This rejects patterns that also occur often around unrelated numbers.
    """

    iterations: int = 4
    min_pattern_confidence: float = 0.7
    min_confidence: float = 0.7
    doubt: float = 2.0
    unknown_weight: float = 0.25


@dataclass(frozen=True)
class PersonalDataFindings:
    """Results of scanning a DataFrame for personal data.

    ``identifiers`` has the ``value``, ``kind`` and ``confidence`` of seed and learned identifiers.
    ``patterns`` has the ``pattern``, ``kind`` and ``confidence`` of the final trusted patterns.
    """

    identifiers: DataFrame
    patterns: DataFrame
    _by_row: DataFrame
    _id_column: str
    _text_column: str

    def spans(self) -> DataFrame:
        """Return each row's id and its ``spans``, sorted by start offset and then by kind.

        A span has ``start`` and an exclusive ``end`` in code points, ``kind`` and ``learned``.
        """
        return self._by_row.select(col("key.id").alias(self._id_column), "spans")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in the scanned DataFrame with its kind, such as ``[EMAIL]``.

        Overlapping spans are merged. All other texts and columns are unchanged.
        """
        doc_spans = checkpointed(
            self._by_row.filter(size("spans") > 0).dropDuplicates(["key"])
        )
        keyed_docs = docs.select(
            struct("*").alias("doc"), _row_key(self._id_column, self._text_column)
        )
        row_bytes = octet_length(to_json(struct("*")))
        joined = keyed_docs.join(
            broadcast_if_small(doc_spans, row_bytes), "key", "left"
        )
        text_index = docs.columns.index(self._text_column)
        columns = [col("doc")[name] for name in docs.columns]
        original_text = columns[text_index]
        columns[text_index] = nvl2(
            "spans", make_valid_utf8(original_text), original_text
        )
        annotated = joined.select(
            *[c.alias(f"c{i}") for i, c in enumerate(columns)], "spans"
        )

        def redact_batches(batches: Batches) -> Iterator[list]:
            for batch in split_batches(batches, text_index):
                *values, spans = batch.columns
                texts = values[text_index].cast("binary").to_pylist()
                values[text_index] = list(map(_redact_spans, texts, spans.to_pylist()))
                yield values

        as_bytes = annotated.drop("spans").withColumn(
            f"c{text_index}", col(f"c{text_index}").cast("binary")
        )
        redacted = map_batches(annotated, redact_batches, as_bytes.schema).toDF(
            *docs.columns
        )
        return redacted.withColumn(
            self._text_column, named(self._text_column).cast("string")
        )


def find_personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> PersonalDataFindings:
    """Find email and IP addresses, card and phone numbers, and identifiers in similar contexts.

    ``seeds`` can supply extra known identifiers as ``value`` and ``kind``, including new kinds.
    Every occurrence of an accepted identifier is tagged. Spans with a known format are always kept.

    Null or empty text has no spans. Every row gets a result, including duplicates and rows with a
    null id, but duplicates add no evidence. Other columns are ignored. Empty input returns no rows.
    """
    texts = docs.select(
        _row_key(id_column, text_column), named(text_column).alias("text")
    )
    doc_mentions = checkpointed(
        map_column(texts, "text", _extract_mentions, _MENTIONS_SCHEMA, keep=["key"])
    )
    mentions = doc_mentions.select("key", inline("mentions"))

    seed_candidates = mentions.select("value", "kind")
    if seeds is not None:
        seed_candidates = seed_candidates.unionByName(seeds.select("value", "kind"))
    seed_identifiers = (
        seed_candidates.dropna().groupBy("value").agg(F.min("kind").alias("kind"))
    )
    edges = mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    identifiers, patterns = _bootstrap(
        checkpoint_and_clean_shuffle(edges),
        _build_confidence_lookup(seed_identifiers.withColumn("confidence", lit(1.0))),
        settings,
    )

    candidates = mentions.filter("kind IS NULL").select("key", "start", "end", "value")
    learned_spans = (
        identifiers.join_spreading_hot_keys(candidates, ["value"], "key")
        .groupBy("key")
        .agg(
            collect_set(_to_sortable_span(struct("start", "end", "kind"), True)).alias(
                "learned"
            )
        )
    )
    base_spans = transform(
        F.filter("mentions", lambda mention: mention.kind.isNotNull()),
        lambda mention: _to_sortable_span(mention, False),
    )
    sorted_spans = sort_array(concat("base", coalesce("learned", array())))
    spans_by_row = (
        doc_mentions.select("key", base_spans.alias("base"))
        .join(learned_spans, "key", "left")
        .select(
            "key",
            transform(sorted_spans, lambda span: span.dropFields("order")).alias(
                "spans"
            ),
        )
    )
    return PersonalDataFindings(
        identifiers.table, patterns.table, spans_by_row, id_column, text_column
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the id and a text hash, since ids may be null or duplicated."""
    digest = xxhash64(named(text_column)).alias("digest")
    return struct(named(id_column).alias("id"), digest).alias("key")


def _extract_mentions(texts: pa.Array) -> list:
    return [[find_mentions(text or "") for text in texts.to_pylist()]]


def _to_sortable_span(span: Column, is_learned: bool) -> Column:
    kind_order = nullifzero(array_position(lit(list(BASE_KINDS)), span.kind))
    return struct(
        span.start.alias("start"),
        coalesce(kind_order, lit(len(BASE_KINDS) + 1)).alias("order"),
        span.end.alias("end"),
        span.kind.alias("kind"),
        lit(is_learned).alias("learned"),
    )


def _build_confidence_lookup(scores: DataFrame) -> Lookup:
    return Lookup.measure(
        checkpoint_and_clean_shuffle(scores),
        octet_length(concat(*scores.columns[:2])) + 8,
    )


def _bootstrap(
    edges: DataFrame, identifiers: Lookup, settings: BootstrapSettings
) -> tuple[Lookup, Lookup]:
    """Alternately score patterns and identifiers until convergence or the iteration limit."""
    patterns = _select_trusted_patterns(edges, identifiers, settings)
    for _ in range(settings.iterations):
        if not patterns.n_bytes:
            break
        new_identifiers = _accept_identifiers(edges, patterns, settings).join(
            identifiers.table, "value", "left_anti"
        )
        updated_identifiers = _build_confidence_lookup(
            identifiers.table.unionByName(new_identifiers)
        )
        if updated_identifiers.n_bytes == identifiers.n_bytes:
            break
        identifiers = updated_identifiers
        patterns = _select_trusted_patterns(edges, identifiers, settings)
    return identifiers, patterns


def _select_trusted_patterns(
    edges: DataFrame, identifiers: Lookup, settings: BootstrapSettings
) -> Lookup:
    """Return the patterns that meet the confidence threshold.

    Every edge starts at ``unknown_weight``; edges to known identifiers are raised to a weight of 1.
    """
    known_edges = identifiers.join_spreading_hot_keys(edges, ["value"], "pattern")
    pattern_stats = (
        known_edges.withColumn("weight", lit(1 - settings.unknown_weight))
        .unionByName(edges.withColumn("weight", lit(settings.unknown_weight)), True)
        .groupBy("pattern", "kind")
        .agg(
            _exact_sum("confidence").alias("support"),
            _exact_sum("weight").alias("weight"),
        )
    )
    total_weight = F.sum("weight").over(Window.partitionBy("pattern")) + settings.doubt
    scores = pattern_stats.select(
        "pattern", "kind", (col("support") / total_weight).alias("confidence")
    )
    return _build_confidence_lookup(
        scores.filter(col("confidence") >= settings.min_pattern_confidence)
    )


def _accept_identifiers(
    edges: DataFrame, patterns: Lookup, settings: BootstrapSettings
) -> DataFrame:
    """Return the identifiers that meet the confidence threshold, each with its top-scoring kind.

    Confidence is a noisy-OR: the probability that at least one matching pattern is correct.
    """
    prob_all_wrong = exp(_exact_sum(log(greatest(1 - col("confidence"), lit(1e-9)))))
    return (
        patterns.join_spreading_hot_keys(edges, ["pattern"], "value")
        .groupBy("value", "kind")
        .agg(F.round(1 - prob_all_wrong, 6).alias("confidence"))
        .filter(col("confidence") >= settings.min_confidence)
        .groupBy("value")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select("value", "best.kind", "best.confidence")
    )


def _exact_sum(column: Column | str) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(
        (col(column) if isinstance(column, str) else column).cast("decimal(18, 9)")
    )


def _redact_spans(encoded: bytes | None, spans: list[dict] | None) -> bytes | None:
    if not spans:
        return encoded
    text, parts, cursor = encoded.decode(), [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]]).encode()
