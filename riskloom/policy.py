"""The bank's fraud policy: thresholds, scoring points and report labels.

Downstream consumers match on the labels, so they keep their established spelling
(``MEDUIM``, ``REVIWED``, ``RECOMMEDED``).
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Inclusive hour-of-day ranges and their labels.
OFF_HOURS = (1, 4)
BUSINESS_HOURS = (8, 18)
OFF_HOURS_LABEL = "Off_Hours [1AM-4AM]"
BUSINESS_HOURS_LABEL = "Business_Hours [8AM-6PM]"
OTHER_HOURS_LABEL = "Other Hours"

# Velocity: the maximum gap between rapid events, and the minimum number of rapid events to report.
RAPID_GAP_MINUTES = 60
RAPID_MINIMUM = 5

# Z-score above which an amount is an outlier.
OUTLIER_Z = 3

# First day of the late period in every before-and-after comparison.
CUTOFF = date(2024, 5, 1)

# Behaviour shift: (spend multiplier, off-hours shift in percentage points) thresholds and their flags.
TAKEOVER_LIMITS = (5, 20)
INVESTIGATE_LIMITS = (3, 15)
TAKEOVER_FLAG = "HIGH RISK - Likely Takeover"
INVESTIGATE_FLAG = "MEDUIM RISK - Investigate"
NORMAL_FLAG = "Normal Behavior"

# Account actions: thresholds for flagged rate (percent) and flagged amount (USD), and the action labels.
ACTION_MIN_FLAGGED = 10
FREEZE_RATE, FREEZE_AMOUNT = 70, 50_000
ESCALATE_RATE, ESCALATE_AMOUNT = 50, 25_000
MONITOR_RATE = 30
FREEZE = "FREEZE IMMEDIATELY"
ESCALATE = "ESCALATE TO COMPLIANCE"
MONITOR = "ENHANCED MONITORING"
REVIEW = "FLAG FOR REVIEW"

# Account statuses (lowercase) that should have no transactions, and the terminal transaction statuses.
RESTRICTED_STATUSES = ("closed", "frozen", "dormant")
COMPLETED = "Completed"
FAILED = "Failed"
REVERSED = "Reversed"

# Rows of the executive dashboard, in display order.
DASHBOARD_METRICS = {
    "transactions": "TOTAL TRANSACTIONS REVIWED",
    "exposure": "TOTAL FRAUD EXPOSURE (USD)",
    "rate": "FRAUD RATE (%)",
    "channel": "HIGHEST RISK CHANNEL",
    "fraud_type": "HIGHEST RISK FRAUD TYPE",
    "freezes": "ACCOUNTS RECOMMEDED FOR FREEZE",
}


@dataclass(frozen=True)
class Bands:
    """A step function: ``steps`` are (threshold, outcome) pairs in descending threshold order."""

    steps: tuple[tuple[int | Decimal, int | str], ...]
    otherwise: int | str

    def of(self, value: Column) -> Column:
        """Return the outcome of the first threshold ``value`` meets, or ``otherwise`` if it is null or meets none."""
        branches = [
            when(value >= threshold, outcome) for threshold, outcome in self.steps
        ]
        return coalesce(*branches, lit(self.otherwise))


# Spike detection: ratio of daily volume to its rolling average.
SPIKE_WINDOW_DAYS = 7
SPIKE_RATIO = Decimal("2.0")
ELEVATED_RATIO = Decimal("1.5")
SPIKE_FLAGS = Bands(
    ((SPIKE_RATIO, "Spike Detected"), (ELEVATED_RATIO, "Elevated")), "Normal"
)


@dataclass(frozen=True)
class Scorecard:
    """Points for the five customer risk signals (up to 100 in total) and the risk tier thresholds."""

    cutoff: date = CUTOFF
    min_period_rows: int = 4
    off_hours: Bands = Bands(((40, 25), (25, 18), (10, 10)), 3)
    spend_multiplier: Bands = Bands(((10, 25), (5, 18), (2, 10)), 2)
    shell_merchant: Bands = Bands(((50, 20), (25, 13), (10, 7)), 1)
    high_risk_country: Bands = Bands(((50, 20), (20, 13), (5, 6)), 0)
    kyc_status: tuple[tuple[str, int], ...] = (("Expired", 10), ("Pending", 5))
    tiers: Bands = Bands(((70, "CRITICAL"), (50, "HIGH"), (30, "MEDUIM")), "LOW")


SCORECARD = Scorecard()

# Tiers that trigger an account freeze, the tier summary's row order, and unverified KYC statuses.
FREEZE_TIERS = ("CRITICAL", "HIGH")
TIER_DISPLAY_ORDER = ("CRITICAL", "HIGH", "LOW", "MEDUIM")
UNVERIFIED_KYC = ("Expired", "Pending")


def meets_freeze_rule(flagged_rate: Column, flagged_amount: Column) -> Column:
    """Return whether the flagged rate (percent) and flagged amount both meet the freeze thresholds."""
    return (flagged_rate >= FREEZE_RATE) & (flagged_amount >= FREEZE_AMOUNT)


def recommended_action(flagged_rate: Column, flagged_amount: Column) -> Column:
    """Return the most severe action triggered by the flagged rate (percent) and flagged amount."""
    return (
        when(meets_freeze_rule(flagged_rate, flagged_amount), FREEZE)
        .when(
            (flagged_rate >= ESCALATE_RATE) | (flagged_amount >= ESCALATE_AMOUNT),
            ESCALATE,
        )
        .when(flagged_rate >= MONITOR_RATE, MONITOR)
        .otherwise(REVIEW)
    )
