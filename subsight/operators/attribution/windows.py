"""Match web touches to the attribution window between a customer's prior order and decision.

A decision's window is ``prior_order_created_ts < event_occurred_ts <= window_end``. Decisions are
keyed by customer and touches by person, with many-to-many identity links between them. Either side
can have hot keys: a house account has many decisions and a shared kiosk has many touches. This
module therefore never joins all of a key's decisions to all of its touches.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions.dates import trunc_to_week
from subsight.functions.logic import all_not_null
from subsight.operators.attribution.identity import get_identity_links
from subsight.operators.core.joins import null_safe_join, spread_join
from subsight.operators.core.scan import (
    WEIGHT_COLUMN,
    asof_join,
    running_max,
    salted_join,
)
from subsight.sources.scratch import materialize

ORDER_KEYS = ("customer_id", "order_id")
TOUCH_COLUMNS = (
    "person_id",
    "event_occurred_ts",
    "event_occurred_date",
    "attribution_source_sk",
)
# Join key for decisions and touches: the person ID or customer ID, chosen per identity link.
LINK_JOIN_KEYS = ("venue_id", "venue_is_customer")


@dataclass(frozen=True)
class AttributionJoinInputs:
    """Decisions and touches that match on ``LINK_JOIN_KEYS`` if and only if they are linked.

    ``sizes`` is an upper bound on both sides' rows per join key, derived without computing either.
    """

    windows: DataFrame
    touches: DataFrame
    sizes: DataFrame


@dataclass(frozen=True)
class DecisionWindows:
    """Attribution windows and identity links for a set of decisions, independent of touch data.

    ``rows`` holds the decisions with their ``window_end``. ``links`` holds their customers' identity
    links, with each customer's window count and time span. ``period`` filters touches to between
    the earliest start and the latest end; it uses literals so it is pushed down to the file scan.
    """

    rows: DataFrame
    links: DataFrame
    period: Column

    @classmethod
    def of(
        cls, decisions: DataFrame, decision_time_col: str, identity: DataFrame
    ) -> Self:
        """Build windows ending at ``decision_time_col``. ``decisions`` is read several times."""
        start = F.col("prior_order_created_ts")
        end = F.col("window_end")
        windows = decisions.withColumn("window_end", F.col(decision_time_col)).filter(
            F.col("customer_id").isNotNull() & (start < end)
        )
        span_aggs = F.min(start).alias("span_start"), F.max(end).alias("span_end")
        customer_stats = windows.groupBy("customer_id").agg(
            F.count("*").alias("windows"), *span_aggs
        )
        # Collect the timestamp_ntz bounds as strings so the local time zone cannot shift them.
        bounds = windows.agg(*[bound.cast("string") for bound in span_aggs]).first()
        return cls(
            windows,
            null_safe_join(
                get_identity_links(identity), customer_stats, ["customer_id"]
            ),
            F.col("event_occurred_ts").between(
                *[F.lit(b).cast("timestamp_ntz") for b in bounds]
            ),
        )

    def stored(self) -> Self:
        """Return a materialized copy for reuse across multiple batches of touches."""
        windows = materialize(self.rows, "windows")
        links = materialize(self.links, "window-links")
        return replace(self, rows=windows, links=links)

    def meet(self, touches: DataFrame) -> AttributionJoinInputs:
        """Assign shared join keys to windows and their linked touches. ``touches`` is read twice.

        For each link, the smaller side is replicated: a customer's decisions are copied to the
        person's key, or the person's touches to the customer's key. This avoids replicating the
        touches of a kiosk shared by many customers, or the decisions of a house account with many
        persons. Duplicate touches and touches outside the span of their windows are dropped.
        """
        touches = touches.filter(all_not_null("person_id") & self.period)
        keyed_links = materialize(_assign_link_join_keys(self.links, touches), "routes")

        customer_join_keys = keyed_links.select(
            "customer_id", *LINK_JOIN_KEYS
        ).distinct()
        person_join_keys = keyed_links.groupBy("person_id", *LINK_JOIN_KEYS).agg(
            F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end")
        )
        touch_counts = keyed_links.select(
            "person_id", F.col("touches").alias(WEIGHT_COLUMN)
        ).distinct()
        larger_count = F.greatest("windows", "touches")
        smaller_count = F.least("windows", "touches")
        return AttributionJoinInputs(
            windows=self.rows.join(customer_join_keys, "customer_id"),
            touches=salted_join(touches, person_join_keys, ["person_id"], touch_counts)
            .filter(
                F.col("event_occurred_ts").between(
                    F.col("span_start"), F.col("span_end")
                )
            )
            .select(*LINK_JOIN_KEYS, *touches.columns)
            .distinct(),
            sizes=keyed_links.groupBy(*LINK_JOIN_KEYS).agg(
                (F.max(larger_count) + F.sum(smaller_count)).alias(WEIGHT_COLUMN)
            ),
        )


def dedupe_daily_touches(
    transitions: DataFrame, identity: DataFrame, touches: DataFrame
) -> DataFrame:
    """Return the latest touch in each order's transition window, per source and event date.

    Touches are first aggregated into one time span per source and date, then joined to windows by
    week, with hot keys such as kiosks spread across tasks. If a span ends inside a window, its last
    touch is used directly. Only spans that straddle the window end need an as-of join against the
    individual touches.
    """
    decisions = transitions.select(
        *ORDER_KEYS, "prior_order_created_ts", "max_action_timestamp"
    )
    decision_windows = DecisionWindows.of(decisions, "max_action_timestamp", identity)
    join_inputs = decision_windows.meet(touches.select(*TOUCH_COLUMNS))
    windows = materialize(join_inputs.windows, "windows")
    keyed_touches = materialize(join_inputs.touches, "touches")
    source_date_keys = ("attribution_source_sk", "event_occurred_date")
    start = F.col("prior_order_created_ts")
    end = F.col("window_end")
    touch_ts = F.col("touch.event_occurred_ts")
    # Bitwise NOT reverses the ID order, so the smallest person_id wins timestamp ties.
    recency_key = F.struct(
        "event_occurred_ts", F.bitwise_not("person_id").alias("tie"), "person_id"
    )

    grouped_touches = keyed_touches.groupBy(
        *LINK_JOIN_KEYS,
        trunc_to_week("event_occurred_ts").alias("week"),
        *source_date_keys
    )
    span_aggs = F.min("event_occurred_ts").alias("first_ts"), F.max(recency_key).alias(
        "touch"
    )
    spans = materialize(grouped_touches.agg(*span_aggs), "spans")

    def join_spans_by_week(week: Column) -> DataFrame:
        return spread_join(
            windows.withColumn("week", week), spans, [*LINK_JOIN_KEYS, "week"]
        )

    window_weeks = F.explode(
        F.sequence(trunc_to_week(start), trunc_to_week(end), F.expr("interval 7 days"))
    )
    completed_spans = join_spans_by_week(window_weeks).filter(touch_ts <= end)
    straddling_spans = join_spans_by_week(trunc_to_week(end)).filter(
        (F.col("first_ts") <= end) & (end < touch_ts)
    )
    asof_matches = asof_join(
        materialize(straddling_spans.drop("touch"), "cut-spans"),
        keyed_touches,
        [*LINK_JOIN_KEYS, *source_date_keys],
        "window_end",
        "event_occurred_ts",
        {"touch": running_max(recency_key)},
    )
    return (
        completed_spans.unionByName(asof_matches)
        .filter(touch_ts > start)
        .groupBy(*ORDER_KEYS, *source_date_keys)
        .agg(F.max("touch").alias("touch"))
        .select(
            *ORDER_KEYS, *source_date_keys, "touch.event_occurred_ts", "touch.person_id"
        )
    )


def _assign_link_join_keys(links: DataFrame, touches: DataFrame) -> DataFrame:
    """Add a touch count and join key to each link, dropping links whose person has no touches."""
    touch_counts = touches.groupBy("person_id").agg(F.count("*").alias("touches"))
    use_customer_key = F.col("windows") > F.col("touches")
    join_id = F.when(use_customer_key, F.col("customer_id")).otherwise(
        F.col("person_id")
    )
    return null_safe_join(links, touch_counts, ["person_id"]).withColumns(
        {"venue_id": join_id, "venue_is_customer": use_customer_key}
    )
