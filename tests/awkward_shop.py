"""Generate a small synthetic shop dataset in which edge cases are frequent.

Low-cardinality values produce timestamp ties and duplicate rows. Any optional column can be null,
join keys can be unmatched, and one customer and one person account for about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

from tests.helpers import write_shop

KNOWN_SOURCES = {
    "Direct": "Direct",
    "Paid Direct": "Paid",
    "Search": "Paid",
    "Email": "Email",
    "Email ": "Email",
    "START": None,
    "NULL": "Other",
    'quote " comma , slash \\': "Other",
    "r\u00e9veil": "Email",
    "re\u0301veil": "Email",
    "\uff5e": "Other",
    "\U0001f33f": "Other",
}
COMMON_SOURCES = (*KNOWN_SOURCES, *["Direct"] * 5)
EDGE_CASE_SOURCES = ("", "direct", "MISSING", "None", "Search > Direct", "spend>50")
REGIONS = ("NA", "NA", "NA", "EU", "")
MONTHS = (
    date(2023, 12, 1),
    date(2024, 8, 1),
    *[date(2025, month, 1) for month in (3, 4, 6, 7)],
)
ORDER_IDS = range(1, 601)


def write_edge_case_shop(folder, seed):
    """Write all input tables to ``folder``."""
    write_shop(folder, _ShopDataGenerator(seed).tables())


class _ShopDataGenerator(random.Random):
    def tables(self):
        return {
            "shop_orders": [
                self.blank(self.order(n), keep="order_id") for n in ORDER_IDS[:-20]
            ],
            "order_lines": self.rows(1100, self.line, keep="order_id"),
            "subscription_actions": self.rows(1500, self.action),
            "identity_map": self.rows(70, self.link),
            "web_touches": self.rows(1500, self.touch, keep="received_ts"),
            "attribution_sources": [
                {"attribution_source_sk": source, "marketing_channel": channel}
                for source, channel in KNOWN_SOURCES.items()
            ],
            "order_paths": self.rows(600, self.order_path, keep="loaded_date"),
            "open_paths": self.rows(300, self.open_path, keep="loaded_date"),
            "status_history": self.rows(300, self.window, keep="loaded_date"),
            "credit_target": self.credit(),
            "campaign_paths": self.rows(700, self.campaign_path, keep="journey_id"),
        }

    def rows(self, count, row_factory, keep=None):
        records = [self.blank(row_factory(), keep) for _ in range(count)]
        return self.sample(records + records[: count // 10], count + count // 10)

    def blank(self, row, keep):
        return {
            k: v if k == keep or self.random() > 0.05 else None for k, v in row.items()
        }

    def skewed(self, max_id):
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id)

    def day(self):
        return self.choice(MONTHS) + timedelta(
            days=self.choice([-20, -6, -1, 0, 0, 1, 14])
        )

    def moment(self):
        return datetime.combine(self.day(), datetime.min.time()) + self.choice(
            [
                timedelta(0),
                timedelta(0),
                timedelta(microseconds=1),
                timedelta(hours=23.5),
            ]
        )

    def order(self, order_id):
        created_ts = self.moment()
        return {
            "order_id": order_id,
            "customer_id": self.skewed(60),
            "subscription_id": self.choice([None, 1, 2]),
            "order_created_ts": created_ts,
            "order_created_date": created_ts.date()
            - timedelta(days=self.choice([0, 0, 1])),
            "unified_region": self.choice(REGIONS),
            "sales_channel": self.choice(["DTC", "DTC", "DTC", "dtc"]),
            "is_winback_order": self.random() < 0.4,
            "is_first_b_order": self.random() < 0.3,
        }

    def line(self):
        variant = self.randrange(60)
        is_b = variant % 3 == 2
        is_a = not is_b or variant == 2
        return {
            "order_id": self.choice(ORDER_IDS),
            "product_variant_id": variant,
            "line_item_purchase_type": self.choices(
                ["Subscription", "OTP", "Free Gift", "otp"], [30, 20, 1, 1]
            )[0],
            "flavor": (
                ("Original", "Berry", "Vanilla")[variant % 3]
                if variant > 1
                else "berry"
            ),
            "is_qualified_product": self.random() < 0.95,
            "is_a": is_a,
            "is_b": is_b,
            "is_full_size_a": is_a,
            "is_full_size_b": is_b,
        }

    def action(self):
        return {
            "customer_id": self.skewed(65),
            "product_variant": self.choices(["{}", " {}", "{}.0"], [20, 1, 1])[
                0
            ].format(self.randrange(62)),
            "action": self.choice(["added", "added", "added", "removed", "Added"]),
            "order_type": self.choice(["Sub", "Sub", "OTP", "OTP", "Prepaid"]),
            "action_created_ts": self.moment(),
            "order_id_adjusted": self.skewed(len(ORDER_IDS)),
            "is_order_pending": self.random() < 0.5,
            "prior_order_id": self.choice(ORDER_IDS),
        }

    def link(self):
        return {"customer_id": self.skewed(65), "person_id": self.skewed(80)}

    def source(self):
        return self.choice(
            EDGE_CASE_SOURCES if self.random() < 0.15 else COMMON_SOURCES
        )

    def touch(self):
        event_ts = self.moment()
        return {
            "person_id": self.skewed(250),
            "event_occurred_ts": event_ts,
            "event_occurred_date": event_ts.date()
            - timedelta(days=self.choice([0, 0, 0, 1, 14])),
            "attribution_source_sk": self.source(),
            "order_id": self.choice(ORDER_IDS[::10]) if self.random() < 0.15 else None,
            "received_ts": self.moment(),
        }

    def paths(self):
        def generate_path():
            return " > ".join(
                self.source() for _ in range(self.choice([0, 1, 1, 2, 3, 6]))
            )

        return {
            "unified_attribution_key_touchpoints": generate_path(),
            "marketing_channel_touchpoints": generate_path(),
            "loaded_date": self.day(),
        }

    def order_path(self):
        order_type = self.choice(["winback", "winback", "first_b", "Winback"])
        return {
            "order_id": self.choice(ORDER_IDS),
            "mta_order_type": order_type,
            **self.paths(),
        }

    def open_path(self):
        return {
            "person_id": self.skewed(250),
            "last_touch_date": self.day(),
            **self.paths(),
        }

    def campaign_path(self):
        return {
            "journey_id": self.skewed(300),
            "order_date": self.choice(MONTHS),
            "region": self.choice(REGIONS),
            "mta_order_type": self.choice(["winback", "winback", "first_b", "Winback"]),
            "campaign_touchpoints": self.paths()["marketing_channel_touchpoints"],
            "is_converted": self.random() < 0.3,
        }

    def window(self):
        start = self.day()
        return {
            "subscription_id": self.randint(1, 120),
            "customer_id": self.skewed(60),
            "status": self.choice(["ACTIVE"] * 6 + ["PAUSED", "active"]),
            "start_date": start,
            "end_date": start
            + timedelta(days=self.choice([-3, 0, 1, 1, 6, 14, 30, 400])),
            "region": self.choice(REGIONS),
            "loaded_date": self.day(),
        }

    def credit(self):
        date_region_pairs = {
            (self.day(), self.choice([*REGIONS, None, "LATAM"])): None
            for _ in range(80)
        }
        return [
            {
                "order_date": day,
                "region": region,
                "mta_order_type": order_type,
                "unified_attribution_key": channel,
                "markov_conversions": self.random(),
                "first_touch_conversions": 1.0,
                "last_touch_conversions": 2.0,
                "linear_touch_conversions": 0.5,
                "last_updated": date(2025, 6, 9),
            }
            for day, region in date_region_pairs
            for order_type in ("winback", "first_b")
            for channel in ("Direct", "Search", "Retired")
        ]
