"""Declarative cleaning rules for numeric columns, applied by the ``cleaning`` module."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum, auto

from scoremill.functions.numbers import clip_lower, clip_upper, null_if_out_of_range


class FallbackStrategy(Enum):
    """How to impute a null that is not filled from another row."""

    ZERO = auto()
    MEDIAN = auto()
    OCCUPATION_MEDIAN = auto()


class Values(Enum):
    """A column's cleaning stage: as parsed, after range rules, or after fallback imputation."""

    RAW = auto()
    IN_RANGE = auto()
    COMPLETED = auto()


@dataclass(frozen=True, kw_only=True)
class CleaningRule:
    """The cleaning steps for one column, applied in field order.

    Attributes:
        lowest, highest: Values outside these bounds are set to null.
        floor: Smaller values are clipped to this bound.
        erase_outliers: Whether to set values above the upper fence to null.
        fill: Whether to forward- and backward-fill nulls from neighbouring records.
        fallback: How to impute the remaining nulls.
        cap_outliers: Whether to cap values at the upper fence.
        final_floor, final_cap: Bounds that the result is clipped to.
        fence_from: The stage whose values are used to compute the upper outlier fence.
    """

    lowest: float | None = None
    highest: float | None = None
    floor: float | None = None
    erase_outliers: bool = False
    fill: bool = True
    fallback: FallbackStrategy | None = None
    cap_outliers: bool = False
    final_floor: float | None = None
    final_cap: float | None = None
    fence_from: Values | None = None

    def __post_init__(self):
        if self.fence_from is None and (self.erase_outliers or self.cap_outliers):
            raise ValueError("Erasing or capping outliers needs fence_from.")
        needs_early_fence = (
            self.erase_outliers or self.fallback is FallbackStrategy.MEDIAN
        )
        if self.fence_from is Values.COMPLETED and needs_early_fence:
            raise ValueError(
                "With erase_outliers or the median, the fence must come before them."
            )

    def in_range(self, expr: str) -> str:
        """Build SQL that sets out-of-range values to null, then clips to ``floor``."""
        return clip_lower(
            null_if_out_of_range(expr, self.lowest, self.highest), self.floor
        )

    def within_final_limits(self, expr: str) -> str:
        """Build SQL that clips values to ``final_floor`` and ``final_cap``."""
        return clip_upper(clip_lower(expr, self.final_floor), self.final_cap)


@dataclass(frozen=True)
class CleaningConfig:
    """Per-column cleaning rules and their shared settings.

    Attributes:
        repairs: The cleaning rule for each column. Other numeric columns are only parsed.
        customer_keys: The columns that partition records into customer histories.
        borrow_across_customers: If true, a null with no earlier value for its customer is
            backward-filled from the next value in the file, regardless of customer, and a record
            with no customer or occupation has its value set to null by the step that groups on
            that key. If false, nulls are filled only within a customer's history, and records
            with null keys keep their values.
        merge_placeholder: Whether the occupation placeholder and 'Unknown' share one median.
        learn_from: SQL predicate selecting the rows used to compute fences and medians.
    """

    repairs: Mapping[str, CleaningRule]
    customer_keys: tuple[str, ...] = ("customer_id",)
    borrow_across_customers: bool = True
    merge_placeholder: bool = False
    learn_from: str = "true"

    def columns_with(self, **criteria: object) -> list[str]:
        """Return the columns whose cleaning rule matches the given field values."""
        return [
            column
            for column, rule in self.repairs.items()
            if all(getattr(rule, field) == value for field, value in criteria.items())
        ]


_AMOUNT_RULE = CleaningRule(floor=0, fallback=FallbackStrategy.ZERO)
_DURATION_RULE = CleaningRule(floor=0, fallback=FallbackStrategy.MEDIAN)
_COUNT_RULE = replace(_AMOUNT_RULE, cap_outliers=True, fence_from=Values.COMPLETED)

# Rules used to prepare the model's training data.
STANDARD_CONFIG = CleaningConfig(
    {
        "age": CleaningRule(lowest=18, highest=100, fallback=FallbackStrategy.MEDIAN),
        "annual_income": CleaningRule(
            highest=300_000,
            erase_outliers=True,
            fill=False,
            fallback=FallbackStrategy.OCCUPATION_MEDIAN,
            fence_from=Values.IN_RANGE,
        ),
        "monthly_inhand_salary": CleaningRule(
            fallback=FallbackStrategy.OCCUPATION_MEDIAN,
            cap_outliers=True,
            fence_from=Values.COMPLETED,
        ),
        "num_credit_card": CleaningRule(
            highest=12,
            fallback=FallbackStrategy.MEDIAN,
            final_cap=11,
            fence_from=Values.RAW,
        ),
        "interest_rate": CleaningRule(
            erase_outliers=True, fallback=FallbackStrategy.MEDIAN, fence_from=Values.RAW
        ),
        "num_of_loan": _COUNT_RULE,
        "delay_from_due_date": _DURATION_RULE,
        "num_of_delayed_payment": _COUNT_RULE,
        "changed_credit_limit": CleaningRule(
            fallback=FallbackStrategy.MEDIAN, final_floor=0
        ),
        "num_credit_inquiries": _COUNT_RULE,
        "outstanding_debt": _AMOUNT_RULE,
        "amount_invested_monthly": _AMOUNT_RULE,
        "monthly_balance": _AMOUNT_RULE,
        "credit_history_age_months": _DURATION_RULE,
    }
)


def override_rules(
    config: CleaningConfig, **overrides: Mapping[str, object]
) -> CleaningConfig:
    """Return a copy of ``config`` with the given rule fields overridden per column."""
    updated_rules = {
        column: replace(config.repairs[column], **fields)
        for column, fields in overrides.items()
    }
    return replace(config, repairs={**config.repairs, **updated_rules})


# Rules used for exploratory analysis.
EXPLORATORY_CONFIG = override_rules(
    replace(STANDARD_CONFIG, merge_placeholder=True),
    age={"fallback": None},
    annual_income={"highest": None, "fence_from": Values.RAW},
    monthly_inhand_salary={"fence_from": Values.RAW},
    num_credit_card={"final_cap": None},
    interest_rate={"fallback": None},
    num_of_loan={"fill": False},
    num_of_delayed_payment={"fill": False},
    num_credit_inquiries={
        "erase_outliers": True,
        "fill": False,
        "cap_outliers": False,
        "fence_from": Values.RAW,
    },
    credit_history_age_months={"fallback": FallbackStrategy.ZERO},
)

# Standard rules for records that are already split, preventing leakage from test to train rows.
TRAIN_STATISTICS_CONFIG = replace(
    STANDARD_CONFIG,
    customer_keys=("split_name", "customer_id"),
    borrow_across_customers=False,
    learn_from="split_name = 'train'",
)
