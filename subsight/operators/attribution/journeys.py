"""Build journeys from the raw web event log.

A checkout is a person's earliest event with a given order ID. Every other distinct event is a
touch and is assigned to the person's next checkout. Touches with no subsequent checkout form the
open journey.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions import paths
from subsight.functions.dates import trunc_to_month
from subsight.functions.logic import all_not_null, is_true
from subsight.operators.attribution.steps import aggregate_steps
from subsight.operators.core.scan import (
    CHUNK_COLUMN,
    RunningAggregate,
    ChunkedTimeline,
    running_max,
    running_min,
    running_sum,
)
from subsight.sources.scratch import materialize

# A touch has a null order ID, so it sorts before a checkout with the same timestamp.
_EVENT_SORT_KEYS = ("event_ts", "checkout_order_id", "source")

# In a path, a source ending in " >" forms a separator with the following space. The suffix of the
# real separator then carries over to the next source: "A >" and "B" are parsed as "A" and "> B".
_OPEN_SEPARATOR = paths.SEPARATOR.rstrip()
_SEPARATOR_SUFFIX = paths.SEPARATOR.lstrip()


def collect_paths(touches: DataFrame) -> DataFrame:
    """Return one path row per journey. Open journeys have a null order ID and conversion time.

    A path is a single value, so it must fit in one row. For skewed person keys, touches are sorted
    and concatenated per chunk, and only the partial paths are merged.
    ``build_monthly_journey_steps`` has no such size limit.
    """
    journey_keys = ("person_id", "order_id", "conversion_ts")
    touch = F.when(F.col("source").isNotNull(), F.struct("touch_ts", "source"))
    partial_paths = (
        _assign_journeys(_deduplicate_events(touches), _EVENT_SORT_KEYS, {}, touches)
        .groupBy(*journey_keys, CHUNK_COLUMN)
        .agg(
            _concat_ordered_path(touch, "source").alias("piece"),
            F.count("touch_ts").alias("touch_count"),
            F.min("touch_ts").alias("first_touch_ts"),
            F.max("touch_ts").alias("last_touch_ts"),
        )
    )
    return partial_paths.groupBy(*journey_keys).agg(
        _concat_ordered_path(F.struct(CHUNK_COLUMN, "piece"), "piece").alias(
            "key_path"
        ),
        F.sum("touch_count").alias("touch_count"),
        F.min("first_touch_ts").alias("first_touch_ts"),
        F.to_date(F.max("last_touch_ts")).alias("last_touch_date"),
    )


def collect_conversion_paths(touches: DataFrame) -> DataFrame:
    """Return the path leading to each checkout; the path is null if no touch preceded it."""
    return (
        collect_paths(touches)
        .filter(F.col("order_id").isNotNull())
        .drop("last_touch_date")
    )


def collect_open_paths(touches: DataFrame) -> DataFrame:
    """Return each person's trailing path that has not led to a checkout."""
    return (
        collect_paths(touches)
        .filter(F.col("order_id").isNull())
        .select("person_id", "key_path", "touch_count", "last_touch_date")
    )


def build_monthly_journey_steps(touches: DataFrame) -> DataFrame:
    """Build the step table for all journeys, grouped by ``month`` of conversion or last activity.

    Paths are never assembled, so journeys can have any length: each is classified from its
    transition counts, which have at most one row per channel pair.
    """
    channel = F.col("channel")
    transition_count = F.col("times")
    # This ordering ranks the transition row of the journey's entry channel first.
    entry_window = Window.partitionBy("person_id", "order_id").orderBy(
        _is_non_direct_channel().desc(), F.desc("later_events")
    )
    journey_window = entry_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    touch_count = F.sum(transition_count).over(journey_window)
    is_missing = (
        F.bool_or(channel.contains(paths.MISSING)).over(journey_window)
        | (touch_count == 0)
        | ((touch_count == 1) & (channel == paths.NONE_AS_TEXT))
    )
    path_length = F.sum(F.when(_is_non_direct_channel(), transition_count)).over(
        journey_window
    )
    classified_transitions = _count_channel_transitions(touches).withColumns(
        {
            "month": trunc_to_month(F.max("last_ts").over(journey_window)),
            "length": path_length,
            "bypass": F.when(is_missing, paths.MISSING).when(
                path_length.isNull(), paths.DIRECT
            ),
            "is_entry": F.row_number().over(entry_window) == 1,
        }
    )

    def build_step(from_channel: Column, to_channel: Column, count: Column) -> Column:
        is_converted = F.col("order_id").isNotNull()
        return F.struct(
            from_channel.alias("from_channel"),
            to_channel.alias("to_channel"),
            F.when(is_converted, count).otherwise(0).alias("converted"),
            F.when(is_converted, 0).otherwise(count).alias("non_converted"),
        )

    steps = F.array(
        F.when(
            F.col("is_entry"),
            build_step(F.lit(None), F.coalesce("bypass", channel), F.lit(1)),
        ),
        F.when(
            F.isnull("bypass") & _is_non_direct_channel(),
            build_step(channel, F.col("next_channel"), transition_count),
        ),
    )
    is_bypass = F.col("bypass").isNotNull().alias("is_bypass")
    exploded_steps = classified_transitions.select(
        "month", "length", is_bypass, F.inline(steps)
    )
    return aggregate_steps(exploded_steps.filter(all_not_null("converted")), ["month"])


def _count_channel_transitions(touches: DataFrame) -> DataFrame:
    """Count ``channel`` to ``next_channel`` transitions per journey as ``times``, skipping Direct."""
    sort_keys = (*_EVENT_SORT_KEYS, "part")
    # A source containing the separator is split into multiple touches, as it would be in a path.
    events = _events_with_path_text(touches).select(
        "*", F.posexplode(paths.split_path(F.col("text"))).alias("part", "channel")
    )
    is_transition_target = (
        _is_non_direct_channel() | F.col("checkout_order_id").isNotNull()
    )
    lookahead_aggs = {
        "next_stop": running_min(
            F.when(is_transition_target, F.struct(*sort_keys, "channel"))
        ),
        "later_events": running_sum(F.lit(1)),
    }
    return (
        _assign_journeys(events, sort_keys, lookahead_aggs, touches)
        .withColumn("next_channel", F.col("next_stop.channel"))
        .groupBy("person_id", "order_id", "channel", "next_channel")
        .agg(
            F.count("channel").alias("times"),
            F.max("later_events").alias("later_events"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def _events_with_path_text(touches: DataFrame) -> DataFrame:
    """Deduplicate events and add ``text``, the source as it would be parsed within a path."""
    affected_persons = touches.filter(
        F.col("attribution_source_sk").endswith(_OPEN_SEPARATOR)
    )
    if affected_persons.isEmpty():
        return _deduplicate_events(touches).withColumn("text", F.col("source"))
    affected_persons = materialize(
        affected_persons.select("person_id").distinct(), "persons"
    )
    unaffected_events, affected_events = (
        _deduplicate_events(touches.join(affected_persons, "person_id", how))
        for how in ("anti", "semi")
    )
    return unaffected_events.withColumn("text", F.col("source")).unionByName(
        _carry_separators(affected_events)
    )


def _carry_separators(events: DataFrame) -> DataFrame:
    """Add ``text``, carrying each leftover separator suffix over to the journey's next source.

    Some sources reset the carry state: whether they emit a suffix does not depend on receiving one.
    All others either propagate or toggle the incoming state. The state is therefore derived from
    the last reset and the parity of the toggles since then.
    """

    def add_running_aggregate(
        df: DataFrame, name: str, aggregate: RunningAggregate, backward: bool = False
    ) -> DataFrame:
        timeline = ChunkedTimeline.of(
            materialize(df, "events"), ["person_id"], _EVENT_SORT_KEYS
        )
        return timeline.scan({name: aggregate}, backward).drop(CHUNK_COLUMN)

    def has_open_separator(text: Column) -> Column:
        return is_true(
            F.element_at(paths.split_path(text), -1).endswith(_OPEN_SEPARATOR)
        )

    source, text = F.col("source"), F.col("text")
    prefixed_source = F.concat(F.lit(_SEPARATOR_SUFFIX), source)
    emits_carry = has_open_separator(source)
    emits_carry_if_prefixed = has_open_separator(prefixed_source)
    toggle_count = F.coalesce("reversals", F.lit(0))
    reset_state = F.struct(
        *_EVENT_SORT_KEYS, (toggle_count + emits_carry.cast("int")).alias("phase")
    )
    has_incoming_carry = (
        F.coalesce("last_settled.phase", F.lit(0)) + toggle_count
    ) % 2 == 1
    trimmed_text = F.left(text, F.length(text) - len(_OPEN_SEPARATOR))

    df = add_running_aggregate(
        events,
        "reversals",
        running_sum((emits_carry & ~emits_carry_if_prefixed).cast("int")),
    )
    df = add_running_aggregate(
        df,
        "last_settled",
        running_max(F.when(emits_carry == emits_carry_if_prefixed, reset_state)),
    )
    df = add_running_aggregate(
        df, "next_event", running_min(F.struct(*_EVENT_SORT_KEYS)), backward=True
    )
    has_next_touch = F.col("next_event.source").isNotNull()
    return (
        df.withColumn(
            "text", F.when(has_incoming_carry, prefixed_source).otherwise(source)
        )
        .withColumn(
            "text",
            F.when(has_open_separator(text) & has_next_touch, trimmed_text).otherwise(
                text
            ),
        )
        .select(*events.columns, "text")
    )


def _is_non_direct_channel() -> Column:
    return is_true(F.col("channel") != paths.DIRECT)


def _filter_valid_touches(touches: DataFrame) -> DataFrame:
    return touches.filter(all_not_null("person_id", "event_occurred_ts"))


def _deduplicate_events(touches: DataFrame) -> DataFrame:
    """Return distinct touches (with ``source`` and ``touch_ts``) and checkouts (with an order ID)."""
    is_touch = F.col("order_id").isNull()
    return (
        _filter_valid_touches(touches)
        .groupBy(
            "person_id",
            F.col("order_id").alias("checkout_order_id"),
            F.when(
                is_touch, paths.fill_blank_label(F.col("attribution_source_sk"))
            ).alias("source"),
            F.when(is_touch, F.col("event_occurred_ts")).alias("touch_ts"),
        )
        .agg(F.min("event_occurred_ts").alias("event_ts"))
    )


def _assign_journeys(
    events: DataFrame,
    sort_keys: Sequence[str],
    lookahead_aggs: Mapping[str, RunningAggregate],
    touches: DataFrame,
) -> DataFrame:
    """Assign events derived from ``touches`` to journeys and add aggregates over later events."""
    checkout = F.when(
        all_not_null("checkout_order_id"), F.struct("event_ts", "checkout_order_id")
    )
    timeline = ChunkedTimeline.of(
        events, ["person_id"], sort_keys, shaped_like=_filter_valid_touches(touches)
    )
    scanned_events = timeline.scan(
        {"next_checkout": running_min(checkout), **lookahead_aggs}, backward=True
    )
    journey_end = F.coalesce(checkout, "next_checkout")
    return scanned_events.withColumns(
        {
            "order_id": journey_end["checkout_order_id"],
            "conversion_ts": journey_end["event_ts"],
        }
    )


def _concat_ordered_path(item: Column, text_field: str) -> Column:
    """Sort structs and concatenate their ``text_field`` values into a path; null if empty."""
    items = F.collect_list(item)
    path = F.array_join(F.sort_array(items)[text_field], paths.SEPARATOR)
    return F.when(F.count(item[text_field]) > 0, path)
