"""The ad funnel: requests, bids, wins, spend, cost, impressions and clicks.

Two counting rule sets exist:

* ``independent`` (the SQL report): a record may count as both a bid and a win;
  any processnode >= 2 is a valid request.
* ``exclusive`` (the line-by-line reports): a record that bids and wins counts only
  as a bid, so its spend and cost are not counted; only processnode 1-3 are requests.

Every report is one aggregation keyed by the caller's dimensions, so Spark combines
partial sums map-side and shuffles one row per group and task: a hot province or app
costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = (
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "spend", "cost", "impressions", "clicks",
)
MONEY_MEASURES = ("spend", "cost")
RULES = ("independent", "exclusive")

# Columns a funnel reads; everything else is pruned at the scan.
FUNNEL_INPUTS = (
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
)


def _conditions(rules: str) -> dict[str, Column]:
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, got {rules!r}")
    c = F.col
    request = c("requestmode") == 1
    billable = (c("iseffective") == 1) & (c("isbilling") == 1)
    bid = billable & (c("isbid") == 1) & (c("adorderid") != 0)
    win = billable & (c("iswin") == 1)
    if rules == "independent":
        raw = request & (c("processnode") >= 1)
        valid = request & (c("processnode") >= 2)
    else:
        raw = request & c("processnode").isin(1, 2, 3)
        valid = request & c("processnode").isin(2, 3)
        win = win & ~bid
    return {
        "raw_requests": raw,
        "valid_requests": valid,
        "ad_requests": request & (c("processnode") == 3),
        "bids": bid,
        "wins": win,
        "impressions": (c("requestmode") == 2) & (c("iseffective") == 1),
        "clicks": (c("requestmode") == 3) & (c("iseffective") == 1),
    }


def _flag(cond: Column) -> Column:
    # A null input (a missing code) never satisfies a rule.
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _money(cond: Column, column: str) -> Column:
    return F.when(cond, F.coalesce(F.col(column), F.lit(0.0))).otherwise(F.lit(0.0))


def funnel_measure_columns(rules: str = "independent") -> dict[str, Column]:
    """Per-record funnel values: 0/1 counts, and spend/cost in currency units on wins."""
    cond = _conditions(rules)
    out: dict[str, Column] = {}
    for m in MEASURES:
        if m == "spend":
            out[m] = _money(cond["wins"], "winprice") / 1000.0
        elif m == "cost":
            out[m] = _money(cond["wins"], "adpayment") / 1000.0
        else:
            out[m] = _flag(cond[m])
    return out


def with_funnel_measures(df: DataFrame, rules: str = "independent", prefix: str = "") -> DataFrame:
    """Adds the nine funnel values of each record as columns named `prefix + measure`."""
    cols = funnel_measure_columns(rules)
    return df.withColumns({prefix + m: cols[m] for m in MEASURES})


def funnel_aggregations(rules: str = "independent") -> list[Column]:
    """The nine aggregate columns of a funnel report, in report order.

    Counts are bigint; money is summed in thousandths and divided once at the end."""
    cond = _conditions(rules)
    aggs = []
    for m in MEASURES:
        if m == "spend":
            aggs.append((F.sum(_money(cond["wins"], "winprice")) / 1000.0).alias(m))
        elif m == "cost":
            aggs.append((F.sum(_money(cond["wins"], "adpayment")) / 1000.0).alias(m))
        else:
            aggs.append(F.sum(_flag(cond[m])).cast("bigint").alias(m))
    return aggs


def funnel_report(
    log: DataFrame, dims: Sequence[str | Column], rules: str = "independent"
) -> DataFrame:
    """Funnel per distinct combination of `dims` (exact values; null and '' are groups).

    Every record counts, repeats included; groups whose measures are all zero are kept;
    no ratios are computed."""
    dims = list(dims)
    if not dims:
        return log.agg(*funnel_aggregations(rules))
    return log.groupBy(*dims).agg(*funnel_aggregations(rules))


def area_funnel(log: DataFrame, rules: str = "independent") -> DataFrame:
    """Funnel per province and city."""
    return funnel_report(log, ["provincename", "cityname"], rules)


def area_counts(log: DataFrame) -> DataFrame:
    """Number of records per province and city."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct"))
