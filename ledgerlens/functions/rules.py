"""Business rules shared by the analyses, each defined once as a Column.

All rules are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the income tiers, frequency, recency and risk segments.
LOW_INCOME = "Low Income"
MIDDLE_INCOME = "Middle Income"
UPPER_MIDDLE_INCOME = "Upper-Middle Income"
HIGH_INCOME = "High Income"

HIGH_FREQUENCY = "High Frequency"
MEDIUM_FREQUENCY = "Medium Frequency"
LOW_FREQUENCY = "Low Frequency"

ACTIVE = "Active"
COOLING_OFF = "Cooling Off"
DORMANT = "Dormant"

HIGH_RISK = "High Risk"
MEDIUM_RISK = "Medium Risk"
LOW_RISK = "Low Risk"

# Allowed values of the enum columns.
ACCOUNT_TYPES = ("savings", "checking", "credit")
TRANSACTION_TYPES = ("purchase", "transfer", "withdrawal", "payment", "deposit")
LOAN_STATUSES = ("current", "paid", "defaulted")

# The 13 merchant categories of the generated data.
MERCHANT_CATEGORIES = (
    "groceries", "dining", "utilities", "entertainment", "travel", "electronics",
    "healthcare", "rent", "fuel", "online_shopping", "insurance", "education",
    "subscriptions",
)



def _zero_money() -> Column:
    return F.lit(0).cast("decimal(12,2)")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spend(amount: str | Column = "amount") -> Column:
    """Money leaving an account: ``-amount`` for debits, else 0 (also for NULL)."""
    a = col_(amount)
    return F.when(a < 0, -a).otherwise(_zero_money())


def inflow(amount: str | Column = "amount") -> Column:
    """Money entering an account: ``amount`` when positive, else 0."""
    a = col_(amount)
    return F.when(a > 0, a).otherwise(_zero_money())


def month_label(ts: str | Column = "transaction_date") -> Column:
    """Calendar month of a wall-clock timestamp as ``yyyy-MM`` (NULL stays NULL).

    The value goes through its calendar date first, so the label never
    depends on the session time zone.
    """
    return F.date_format(F.to_date(col_(ts)), "yyyy-MM")


def norm_enum(c: str | Column) -> Column:
    """Enum values compare after trimming spaces and ignoring case."""
    return F.lower(F.trim(col_(c)))


def alike(c: str | Column = "region", collation: str = "UTF8_LCASE_RTRIM") -> Column:
    """A text column that groups, joins and sorts by ``collation``: as given, whatever the case and
    trailing spaces. Put in place of ``customers.region``, it makes one region of ``North`` and ``north ``
    in every report by region; each shows one of the spellings."""
    return F.collate(col_(c), collation)


def income_tier(income: str | Column = "income", contiguous: bool = False) -> Column:
    """Income tier with inclusive bounds.

    By default the standard rule is kept: incomes strictly between 80000 and
    80001, and NULL, fall through to High Income. ``contiguous=True`` closes
    that gap and leaves a NULL income without a tier.
    """
    i = col_(income)
    if contiguous:
        return (F.when(i < 40000, LOW_INCOME)
                .when(i <= 80000, MIDDLE_INCOME)
                .when(i <= 120000, UPPER_MIDDLE_INCOME)
                .when(i > 120000, HIGH_INCOME))
    return (F.when(i < 40000, LOW_INCOME)
            .when(i.between(40000, 80000), MIDDLE_INCOME)
            .when(i.between(80001, 120000), UPPER_MIDDLE_INCOME)
            .otherwise(HIGH_INCOME))


def frequency_segment(txn_count: str | Column = "txn_count") -> Column:
    n = col_(txn_count)
    return (F.when(n >= 40, HIGH_FREQUENCY)
            .when(n.between(15, 39), MEDIUM_FREQUENCY)
            .otherwise(LOW_FREQUENCY))


def recency_segment(days: str | Column = "days_since_last_txn") -> Column:
    d = col_(days)
    return (F.when(d <= 30, ACTIVE)
            .when(d.between(31, 90), COOLING_OFF)
            .otherwise(DORMANT))


def risk_tier(owed: str | Column, limit: str | Column) -> Column:
    """Risk from the unrounded ratio owed / limit.

    Above 0.7 is High Risk, 0.3 to 0.7 inclusive Medium Risk, anything else
    Low Risk, also when the ratio is undefined (NULL or zero limit). The
    comparison is done by cross-multiplying exact decimals, so no rounding
    of the quotient can move a row across a bound.
    """
    o, lim = col_(owed), col_(limit)
    positive = lim > 0
    return (F.when(positive & (o * 10 > lim * 7), HIGH_RISK)
            .when(positive & (o * 10 >= lim * 3) & (o * 10 <= lim * 7), MEDIUM_RISK)
            .otherwise(LOW_RISK))


def ratio_half_up(num: str, den: str, scale: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` name non-negative integral columns (counts, or money
    already scaled to cents). The quotient uses integer division, so it is
    exact at any size; a zero or NULL denominator gives NULL. The result is
    a decimal with ``scale`` places; callers cast it to their output type.
    """
    unit = 10 ** scale
    n = f"CAST(`{num}` AS DECIMAL(38,0))"
    d = f"CAST(`{den}` AS DECIMAL(38,0))"
    return F.expr(
        f"CASE WHEN `{den}` > 0 THEN "
        f"CAST(({n} * {2 * factor * unit} + {d}) div ({d} * 2) AS DECIMAL(38,0)) / {unit} END"
    )


def epoch_seconds(ts: str | Column = "transaction_date") -> Column:
    """Whole seconds of a wall-clock timestamp since 1970-01-01 00:00:00, zone-free."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, col_(ts))
