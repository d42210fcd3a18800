"""Transition rules that define upsells, downgrades and cross-sells.

Every rule has the same structure: within one purchase mode, a customer who had a *source* product
but no *target* product acquires a target. Operators differ only in which columns they check for
current and prior products. They specify these with a SQL condition template containing
``{product}`` and ``{mode}`` placeholders, such as ``prior_{product}_{mode}``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The action value of a subscription edit that adds a product to an order.
ADDED = "added"


@dataclass(frozen=True)
class PurchaseMode:
    """A purchase mode and the values that identify it in order lines and subscription edits."""

    name: str
    on_lines: str
    on_actions: str


PURCHASE_MODES = (
    PurchaseMode("otp", "OTP", "OTP"),
    PurchaseMode("sub", "Subscription", "Sub"),
)


@dataclass(frozen=True)
class TransitionRule:
    """A product transition in one purchase mode, such as a flavor upsell on subscription."""

    kind: str
    mode: PurchaseMode
    targets: tuple[str, ...]
    sources: tuple[str, ...]

    @property
    def name(self) -> str:
        """The transition's label in reports."""
        return f"{self.kind}_{self.mode.name}"

    @property
    def flag(self) -> str:
        """The name of the boolean column that flags orders with this transition."""
        return f"is_{self.name}"

    @property
    def time(self) -> str:
        """The name of the column that holds the customer's decision timestamp."""
        return f"{self.name}_ts"

    def made_by_order(self, has: str, had: str) -> Column:
        """Check whether an order ``has`` a target and the customer ``had`` a source but no target."""
        return self._made(self._any(self.targets, has), had)

    def made_by_edit(self, had: str) -> Column:
        """Check whether an edit adds a target and the customer ``had`` a source but no target."""
        return self._made(self._adds_target("IS TRUE"), had)

    def is_open(self, had: str) -> Column:
        """Check eligibility for the transition: the customer ``had`` a source but no target."""
        return self._made("TRUE", had)

    def added(self) -> Column:
        """Check whether a tagged edit adds a target in the rule's purchase mode."""
        return F.expr(self._adds_target("IS TRUE"))

    def maybe_added(self) -> Column:
        """Like ``added``, but also match a null mode or the null action of an unrelated edit."""
        return F.expr(self._adds_target("IS NOT FALSE"))

    def _made(self, target_condition: str, had: str) -> Column:
        had_source = self._any(self.sources, had)
        had_target = self._any(self.targets, had)
        return F.expr(
            f"({target_condition} AND {had_source} AND NOT {had_target}) IS TRUE"
        )

    def _adds_target(self, truth_test: str) -> str:
        action_is_added = self._any(self.targets, f"{{product}}_action = '{ADDED}'")
        return f"(order_type = '{self.mode.on_actions}' AND {action_is_added}) {truth_test}"

    def _any(self, products: Sequence[str], template: str) -> str:
        conditions = (
            template.format(product=name, mode=self.mode.name) for name in products
        )
        return f"({' OR '.join(conditions)})"


def build_rules_per_mode(
    kind: str, targets: Sequence[str], sources: Sequence[str]
) -> tuple[TransitionRule, ...]:
    """Build one transition rule per purchase mode."""
    return tuple(
        TransitionRule(kind, mode, tuple(targets), tuple(sources))
        for mode in PURCHASE_MODES
    )


# Transitions between product classes, evaluated against the previous order.
UPSELLS = build_rules_per_mode(
    "flavor_upsell", targets=["flavor"], sources=["original"]
)
DOWNGRADES = build_rules_per_mode(
    "flavor_downgrade", targets=["original"], sources=["flavor"]
)
CROSS_SELLS = (
    *build_rules_per_mode("a_crossell", targets=["original", "flavor"], sources=["b"]),
    *build_rules_per_mode("b_crossell", targets=["b"], sources=["original", "flavor"]),
)
BASKET_RULES = (*UPSELLS, *DOWNGRADES, *CROSS_SELLS)

# Transitions between product families, evaluated against the full purchase history.
PORTFOLIO_RULES = (
    *build_rules_per_mode("a_crossell", targets=["a"], sources=["b"]),
    *build_rules_per_mode("b_crossell", targets=["b"], sources=["a"]),
)
