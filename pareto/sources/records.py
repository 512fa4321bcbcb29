"""Point records: raw topic messages turned into typed points.

A point topic carries text values such as ``"9 1"``.  ``parse_records`` adds
one ``BIGINT`` column per coordinate and a ``reason`` column that is null for
valid records and names the first problem otherwise.  Everything is native
Spark string and array functions, evaluated in generated code.

Replayed messages are exact copies sharing ``(topic, kafka_partition,
kafka_offset)``.  Skylines are set functions and ignore them, so those plans
never pay for a de-duplication shuffle; counts and record-level outputs call
``dedup_records`` first, which aggregates map-side before it shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import point_tokens, well_shaped
from .topics import SERVICE_TOPICS, TopicSpec, coordinate_names, max_dims

RECORD_KEY = ("topic", "kafka_partition", "kafka_offset")


def dims_of_topic(topics: Sequence[TopicSpec] = SERVICE_TOPICS) -> Column:
    expr = None
    for t in topics:
        expr = (F.when(F.col("topic") == t.name, F.lit(t.dims)) if expr is None
                else expr.when(F.col("topic") == t.name, F.lit(t.dims)))
    return expr


def max_value_of_topic(topics: Sequence[TopicSpec] = SERVICE_TOPICS) -> Column:
    expr = None
    for t in topics:
        expr = (F.when(F.col("topic") == t.name, F.lit(t.max_value)) if expr is None
                else expr.when(F.col("topic") == t.name, F.lit(t.max_value)))
    return expr


def only_topics(messages: DataFrame, topics: Sequence[TopicSpec]) -> DataFrame:
    """Keep the records of the given topics; the filter reaches the scan."""
    return messages.where(F.col("topic").isin([t.name for t in topics]))


def dedup_records(messages: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per record key.  Copies are identical, so any one is kept."""
    return messages.dropDuplicates(list(key))


def _shape_test(topics: Sequence[TopicSpec]) -> Column:
    """Whether a record has the shape of a valid point of its topic."""
    shaped = None
    for t in topics:
        test = well_shaped(F.col("value"), t.dims)
        shaped = (F.when(F.col("topic") == t.name, test) if shaped is None
                  else shaped.when(F.col("topic") == t.name, test))
    return F.coalesce(shaped, F.lit(False))


def parse_records(messages: DataFrame, topics: Sequence[TopicSpec] = SERVICE_TOPICS) -> DataFrame:
    """Add ``reason`` (null when valid) and coordinates ``x0 ..`` to records.

    Coordinates past a topic's dimension count, and all coordinates of an
    invalid record, are null.  Reasons are checked in order: a null value,
    the wrong number of tokens, a malformed token, a number outside signed
    32 bits.  The record is split once, into 32-bit integers, where a token
    that does not fit becomes null; with the right number of tokens, a token
    is malformed exactly when the record fails its topic's record pattern.
    No per-token lambda is needed, so the parse runs in generated code.
    """
    d = dims_of_topic(topics)
    names = coordinate_names(max_dims(topics))
    cols = list(messages.columns)
    ints = F.col("_ints")
    staged = messages.withColumn("_ints", point_tokens(F.col("value")).try_cast("array<int>"))
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(F.size(ints) != F.coalesce(d, F.lit(-1)), F.lit("arity"))
              .when(~_shape_test(topics), F.lit("token"))
              .when(F.size(F.array_compact(ints)) != d, F.lit("range")))
    staged = staged.withColumn("reason", reason)
    coords = {n: F.when(F.col("reason").isNull() & (F.lit(i) < d), F.get(ints, i).cast("bigint"))
              for i, n in enumerate(names)}
    return staged.withColumns(coords).select(*cols, "reason", *names)


def valid_points(messages: DataFrame, spec: TopicSpec, extra: Sequence[str] = ()) -> DataFrame:
    """Valid points of one topic with ``x0 .. x{d-1}`` and any ``extra``
    record columns.  Rows keep their multiplicity."""
    rows = messages.where(F.col("topic") == spec.name)
    rows = parse_records(rows.select("topic", "value", *extra), (spec,))
    return rows.where(F.col("reason").isNull()).select(*extra, *spec.columns)


def rejected_records(messages: DataFrame, topics: Sequence[TopicSpec] = SERVICE_TOPICS) -> DataFrame:
    """Records that are not valid points, with the reason."""
    rows = parse_records(only_topics(messages, topics), topics)
    return rows.where(F.col("reason").isNotNull())
