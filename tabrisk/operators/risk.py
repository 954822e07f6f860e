"""Rule-based risk features and threshold sensitivity analysis for the high-risk rule."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.numeric import bucketize
from tabrisk.schemas import LABEL, PURPOSE, RATE


@dataclass(frozen=True)
class RiskRules:
    """The lender's risk policy: watchlist loan purposes, interest rate bands and high-risk limits."""

    purposes: tuple[str, ...] = ("educational", "small_business")
    rate_edges: tuple[float, ...] = (0.1, 0.15)
    rate_labels: tuple[str, ...] = ("low", "medium", "high")
    unknown_rate_label: str | None = "high"
    dti_limit: float = 20
    fico_limit: float = 700
    util_limit: float = 80


def _high_risk_flag(
    dti_limit: Column | float, fico_limit: Column | float, util_limit: Column | float
) -> Column:
    """Return 1 if any metric breaches its limit, else 0. Null never breaches; NaN compares above every limit."""
    is_breached = (
        (F.col("dti") > dti_limit)
        | (F.col("fico") < fico_limit)
        | (F.col("revol_util") > util_limit)
    )
    return is_breached.eqNullSafe(True).cast("int")


def with_risk_features(loans: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """Add the income ratio (null for a zero installment), the rate band and the high-risk flag."""
    return loans.withColumns(
        {
            "income_to_installment_ratio": F.try_divide(
                "log_annual_inc", "installment"
            ),
            "int_rate_category": bucketize(
                F.col(RATE),
                rules.rate_edges,
                rules.rate_labels,
                rules.unknown_rate_label,
            ),
            "high_risk_borrower": _high_risk_flag(
                rules.dti_limit, rules.fico_limit, rules.util_limit
            ),
        }
    )


def watchlist_loan_features(
    loans: DataFrame, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Filter loans to the watchlist purposes and add risk features."""
    return with_risk_features(loans.filter(F.col(PURPOSE).isin(*rules.purposes)), rules)


def sweep_risk_limits(
    loans: DataFrame,
    dti_limits: Sequence[float],
    fico_limits: Sequence[float],
    util_limits: Sequence[float],
) -> DataFrame:
    """For every combination of limits, count the loans and the defaults that the rule would flag.

    Loans that breach the same set of limits get the same flag under every combination. They are
    pre-aggregated, so the combinations are evaluated on a few dozen groups instead of on every loan.
    """
    breach_conditions = [
        *[F.col("dti") > limit for limit in dti_limits],
        *[F.col("fico") < limit for limit in fico_limits],
        *[F.col("revol_util") > limit for limit in util_limits],
    ]
    groups = loans.groupBy(
        *[
            condition.alias(f"_side_{i}")
            for i, condition in enumerate(breach_conditions)
        ]
    ).agg(
        *[F.max(metric).alias(metric) for metric in ("dti", "fico", "revol_util")],
        F.count("*").alias("loans"),
        F.count_if(F.col(LABEL) == 1).alias("defaults"),
    )
    # A zero-count placeholder row keeps every combination in the result when the input is empty.
    placeholder = loans.sparkSession.sql("SELECT 0L AS loans, 0L AS defaults")
    scenarios = groups.unionByName(placeholder, allowMissingColumns=True)
    limits = {
        "dti_limit": dti_limits,
        "fico_limit": fico_limits,
        "util_limit": util_limits,
    }
    for name, values in limits.items():
        scenarios = scenarios.withColumn(name, F.explode(F.lit(sorted(set(values)))))
    flag = _high_risk_flag(*map(F.col, limits))
    return scenarios.groupBy(*limits).agg(
        F.sum("loans").alias("num_loans"),
        F.sum(flag * F.col("loans")).alias("flagged_loans"),
        F.sum(flag * F.col("defaults")).alias("flagged_defaults"),
    )
