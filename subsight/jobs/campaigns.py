"""Campaign-level multi-touch attribution. A single day can have thousands of campaigns."""

from pyspark.sql import DataFrame

from subsight.functions.dates import Days
from subsight.functions.paths import Labels
from subsight.operators.attribution.credit import attribute
from subsight.operators.attribution.extract import (
    DAILY_GROUP_KEYS,
    extract_campaign_journeys,
)
from subsight.operators.attribution.steps import CHANNEL_COLUMN, build_journey_steps
from subsight.operators.quality import require_non_empty
from subsight.sources.scratch import materialize, scratch_scope
from subsight.sources.shop import Shop
from subsight.sources.tables import rebuild_table


def rebuild_campaign_credit(
    shop: Shop, output: str, date_range: Days = Days(), labels: Labels = Labels()
) -> DataFrame:
    """Overwrite ``<output>/campaign_credit`` with the credit for ``date_range`` and read it back.

    Every campaign, however rare, is a state in that day's Markov chain. If the range has no
    journeys, the job fails and leaves the table unchanged.
    """
    journeys = extract_campaign_journeys(
        shop["campaign_paths"].filter(date_range.covers("order_date")), labels
    )
    with scratch_scope(shop.spark):
        steps = materialize(
            build_journey_steps(journeys, DAILY_GROUP_KEYS, labels=labels), "steps"
        )
        credit = attribute(
            require_non_empty(steps, "the campaign extract"), DAILY_GROUP_KEYS, labels
        )
        campaign_credit = credit.withColumnRenamed(CHANNEL_COLUMN, "campaign_key")
        return rebuild_table(campaign_credit, f"{output}/campaign_credit")
