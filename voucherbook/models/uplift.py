"""Estimate the uplift in each shop's redeemed GMV from a full subsidy.

Comparing subsidised with unsubsidised orders would mostly measure selection bias in which deals get
subsidies. The sale calendar provides a natural experiment: on sale days, promoted deals are subsidised
up to their cap while non-promoted deals are not. The estimator is a multiplicative difference in differences:

1. The counterfactual assumes that, without the subsidy, promoted deals would have grown on sale days in line
   with the shop's exposure, times the residual platform-wide sale-day effect on non-promoted deals.
2. Sales above the counterfactual are regressed on subsidy *headroom*: the cap minus the regular subsidy, as
   a share of the price. The slope is the response, or lift per unit of headroom. Shops with little data are
   shrunk towards their cuisine's response, and small cuisines towards the platform's.
3. The response is applied to each deal's headroom and regular-day sales, and the shop's incremental
   GMV is compared with the additional subsidy cost.

The model assumes that lift is proportional to the subsidy, and that promoted deals neither cannibalise
non-promoted ones nor merely pull demand forward. Validate large budgets with a randomised trial.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded, is_flag_set, total
from voucherbook.functions.dates import DEFAULT_SALE_CALENDAR, SaleCalendar
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.lookup import lookup
from voucherbook.operators.periods import filter_by_pay_date, pay_date
from voucherbook.sources.scratch import materialize

# The lift in redeemed GMV determines the gain; the lift in orders determines the cost.
_OUTCOMES = ("redeemed", "orders")
# Headroom under the standard cap. The prior is weighted as pseudo-orders of a deal with this headroom.
_TYPICAL_SUBSIDY_HEADROOM = 0.1


def _aggregate_deal_outcomes(
    orders: DataFrame, sku: DataFrame, through: date, sale_calendar: SaleCalendar
) -> DataFrame:
    """Aggregate sale-day and regular-day outcomes per shop and deal, and add the subsidy headroom (``room``)."""
    on_sale = sale_calendar.is_sale_day(pay_date(orders))
    redeemed_gmv = F.col("writeoff_gmv").cast("double")
    deal_totals = (
        filter_by_pay_date(orders, None, through)
        .groupBy("shop_id", "sku_id")
        .agg(
            *[
                F.greatest(F.sum(F.when(in_period, amount)), F.lit(0)).alias(
                    f"{outcome}_{period}"
                )
                for outcome, amount in zip(_OUTCOMES, (redeemed_gmv, F.lit(1)))
                for period, in_period in (("sale", on_sale), ("usual", ~on_sale))
            ],
            total(F.when(~on_sale, F.col("platform_subsidy").cast("double"))).alias(
                "usual_subsidy"
            ),
            F.greatest(F.sum(F.when(~on_sale, F.col("quantity"))), F.lit(0)).alias(
                "usual_units"
            ),
            F.min(pay_date(orders)).alias("first_sale"),
        )
    )
    price = F.col("deal_price").cast("double")
    # The subsidy cannot exceed the price, and a null cap means no subsidy.
    cap = F.greatest(
        F.least(
            F.coalesce(F.col("platform_subsidy_cap").cast("double"), F.lit(0.0)), price
        ),
        F.lit(0.0),
    )
    sku_pricing = sku.select(
        "sku_id", "is_activity_sku", price.alias("price"), cap.alias("cap")
    )
    added_subsidy = F.greatest(
        F.col("full_subsidy") - F.greatest("usual_subsidy", F.lit(0.0)), F.lit(0.0)
    )
    return (
        lookup(
            deal_totals, sku_pricing, ["sku_id"], spread_by=["shop_id"], source=orders
        )
        .withColumn("full_subsidy", F.col("usual_units") * F.col("cap"))
        .withColumn("added_subsidy", F.round(added_subsidy, 2))
        .withColumn(
            "room",
            F.coalesce(
                float_ratio("added_subsidy", F.col("usual_units") * F.col("price")),
                F.lit(0.0),
            ),
        )
    )


def _aggregate_shop_stats(
    orders: DataFrame,
    sku: DataFrame,
    traffic: DataFrame,
    through: date,
    sale_calendar: SaleCalendar,
) -> DataFrame:
    """Aggregate each shop's sale-day outcomes, the part explained by exposure alone, and its regular-day baseline.

    The ``dosed`` sums weight promoted deals by headroom and the ``squared`` sums by squared headroom, as
    required for the least-squares estimate.
    """
    promoted = is_flag_set("is_activity_sku").cast("int")
    headroom = F.col("room")
    weights = {
        "ordinary": 1 - promoted,
        "promoted": promoted,
        "dosed": promoted * headroom,
        "squared": promoted * headroom**2,
    }
    deal_outcomes = _aggregate_deal_outcomes(orders, sku, through, sale_calendar)
    shop_totals = deal_outcomes.groupBy("shop_id").agg(
        *[
            F.sum(weight * F.col(f"{outcome}_{period}")).alias(
                f"{prefix}_{outcome}_{period}"
            )
            for prefix, weight in weights.items()
            for outcome in _OUTCOMES
            for period in ("sale", "usual")
        ],
        F.sum("added_subsidy").alias("added_subsidy"),
        F.sum(headroom * F.col("redeemed_usual")).alias("redeemed_by_room"),
        total(headroom * F.col("full_subsidy")).alias("subsidy_by_room"),
        F.sequence(F.min("first_sale"), F.lit(through)).alias("days"),
    )
    exposure = F.greatest("exposure", F.lit(0))
    on_sale = sale_calendar.is_sale_day("stat_date")
    exposure_ratios = (
        traffic.filter(F.col("stat_date") <= F.lit(through))
        .groupBy("shop_id")
        .agg(
            float_ratio(
                F.sum(F.when(on_sale, exposure)), F.sum(F.when(~on_sale, exposure))
            ).alias("exposure_ratio")
        )
    )
    # Assume constant daily exposure for shops without traffic data.
    exposure_factor = F.coalesce(
        "exposure_ratio",
        float_ratio(F.array_size("days") - F.col("usual_days"), "usual_days"),
    )
    return (
        shop_totals.join(exposure_ratios, "shop_id", "left")
        .withColumn(
            "usual_days",
            F.array_size(F.filter("days", lambda day: ~sale_calendar.is_sale_day(day))),
        )
        .filter(F.col("usual_days") > 0)
        .withColumns(
            {
                f"{prefix}_{name}_explained": F.col(f"{prefix}_{name}_usual")
                * exposure_factor
                for prefix in weights
                for name in _OUTCOMES
            }
        )
        .drop("days")
    )


def _with_subsidy_responses(shop_stats: DataFrame, prior_orders: int) -> DataFrame:
    """Add ``redeemed_response`` and ``orders_response`` with hierarchical shrinkage (shop, cuisine, platform, 0)."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in shop_stats.columns
        if name.endswith(("_sale", "_usual", "_explained"))
    ]
    platform_totals = shop_stats.agg(*sum_exprs).first()

    def estimate_response(
        outcome: str, prior_response: Column, get_stat: Callable[[str], Column] = F.col
    ) -> Column:
        def promoted_total(name: str) -> Column:
            return get_stat(f"promoted_{name}_sale") + get_stat(
                f"promoted_{name}_usual"
            )

        observed = platform_totals[f"ordinary_{outcome}_sale"]
        explained = platform_totals[f"ordinary_{outcome}_explained"]
        control_lift = observed / explained if observed and explained else 1.0
        excess = get_stat(f"dosed_{outcome}_sale") / control_lift - get_stat(
            f"dosed_{outcome}_explained"
        )
        information = get_stat(f"squared_{outcome}_explained")
        prior_weight = (
            prior_orders
            * _TYPICAL_SUBSIDY_HEADROOM**2
            * float_ratio(promoted_total(outcome), promoted_total("orders"))
        )
        shrunk_response = (excess + prior_weight * prior_response) / (
            information + prior_weight
        )
        return F.when(information > 0, shrunk_response).otherwise(prior_response)

    platform_responses = {
        name: estimate_response(
            name, F.lit(0.0), lambda column: F.lit(platform_totals[column] or 0)
        )
        for name in _OUTCOMES
    }
    cuisine_responses = materialize(
        shop_stats.groupBy("biz_type")
        .agg(*sum_exprs)
        .select(
            "biz_type",
            *[
                estimate_response(name, platform_responses[name]).alias(
                    f"{name}_response"
                )
                for name in _OUTCOMES
            ],
        )
    )
    return lookup(
        shop_stats, cuisine_responses, ["biz_type"], spread_by=["shop_id"]
    ).withColumns(
        {
            f"{name}_response": estimate_response(name, F.col(f"{name}_response"))
            for name in _OUTCOMES
        }
    )


def subsidy_uplift(
    orders: DataFrame,
    shop: DataFrame,
    sku: DataFrame,
    traffic: DataFrame,
    through: date,
    prior_orders: int = 100,
    required_return: float = 1.0,
    sale_calendar: SaleCalendar = DEFAULT_SALE_CALENDAR,
) -> DataFrame:
    """Estimate, per shop, the effect of subsidising all its deals up to their caps for 30 regular days.

    Only orders paid on or before ``through`` are used; choose a date that leaves them time to be redeemed.
    A shop's own response gets half the weight at ``prior_orders`` expected sale-day orders with typical headroom.

    Returns:
        ``promoted_orders``: the shop's sample size; when small, its lift comes mostly from its cuisine.
        ``baseline_redeemed_30d``, ``redeemed_lift``: baseline redeemed GMV and the multiplier on it.
        ``extra_redeemed_30d``, ``extra_subsidy_30d``: incremental GMV and cost; 0 if there is no headroom.
        ``return_on_subsidy``, ``recommended``: incremental GMV over cost, and whether it meets ``required_return``.
    """
    shop_stats = materialize(
        shop.select("shop_id", folded("biz_type"))
        .join(
            _aggregate_shop_stats(orders, sku, traffic, through, sale_calendar),
            "shop_id",
            "left",
        )
        .fillna(0)
    )

    def scale_to_30_days(amount: Column) -> Column:
        return F.coalesce(30 * float_ratio(amount, "usual_days"), F.lit(0.0))

    baseline = scale_to_30_days(
        F.col("promoted_redeemed_usual") + F.col("ordinary_redeemed_usual")
    )
    incremental_gmv = F.greatest(
        F.col("redeemed_response") * scale_to_30_days(F.col("redeemed_by_room")),
        -baseline,
    )
    # Baseline orders cost only the added subsidy, while incremental orders cost the full subsidy.
    incremental_order_cost = F.greatest("orders_response", F.lit(0.0)) * F.col(
        "subsidy_by_room"
    )
    return (
        _with_subsidy_responses(shop_stats, prior_orders)
        .select(
            "shop_id",
            (F.col("promoted_orders_sale") + F.col("promoted_orders_usual")).alias(
                "promoted_orders"
            ),
            baseline.alias("baseline_redeemed_30d"),
            (1 + F.coalesce(float_ratio(incremental_gmv, baseline), F.lit(0.0))).alias(
                "redeemed_lift"
            ),
            incremental_gmv.alias("extra_redeemed_30d"),
            scale_to_30_days(F.col("added_subsidy") + incremental_order_cost).alias(
                "extra_subsidy_30d"
            ),
        )
        .withColumn(
            "return_on_subsidy", float_ratio("extra_redeemed_30d", "extra_subsidy_30d")
        )
        .withColumn(
            "recommended",
            F.coalesce(F.col("return_on_subsidy") >= required_return, F.lit(False)),
        )
    )
