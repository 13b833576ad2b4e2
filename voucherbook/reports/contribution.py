"""Shop contribution to each channel's daily GMV.

A (day, channel) group contains every shop with sales in it, so no window is partitioned by those keys alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded
from voucherbook.functions.money import money_sum_or_zero
from voucherbook.functions.ratios import RATIO_TYPE, ratio_or_zero
from voucherbook.operators.keyed import top_n_per_key
from voucherbook.operators.lookup import lookup
from voucherbook.operators.ordered import (
    POSITION,
    TASK,
    RunningAggregate,
    number_sorted_rows,
    sort_rows,
    task_extent_aggregates,
    with_rank,
)
from voucherbook.operators.periods import pay_date
from voucherbook.sources.scratch import materialize

CHANNEL_DAY_KEYS = ["dt", "channel"]


def _aggregate_shop_sales(orders: DataFrame) -> DataFrame:
    return orders.groupBy(
        pay_date(orders).alias("dt"), folded("channel"), "shop_id"
    ).agg(money_sum_or_zero("user_pay").alias("shop_pay_gmv"))


def channel_shop_gmv_contribution(orders: DataFrame, shop: DataFrame) -> DataFrame:
    """Return each known shop's GMV share and rank within its day and channel.

    ``top10_channel_gmv_share`` is a cumulative share lagged by nine rows: it is null on the first
    nine rows and equals the top ten's share only on the nineteenth. Use
    :func:`channel_top_n_share` for the actual top-N concentration.
    """
    sales = _aggregate_shop_sales(orders).join(
        shop.select("shop_id", "shop_name"), "shop_id"
    )
    sorted_sales = sort_rows(
        sales, [*CHANNEL_DAY_KEYS, F.desc("shop_pay_gmv"), "shop_id"]
    )
    # Roughly one row per day and channel regardless of shop count; used for both row numbers and channel totals.
    partition_stats = sorted_sales.groupBy(TASK, *CHANNEL_DAY_KEYS).agg(
        *task_extent_aggregates(), money_sum_or_zero("shop_pay_gmv").alias("sales")
    )
    partition_stats = materialize(partition_stats).coalesce(1)
    channel_totals = partition_stats.groupBy(*CHANNEL_DAY_KEYS).agg(
        money_sum_or_zero("sales").alias("channel_pay_gmv")
    )
    shares = lookup(
        number_sorted_rows(sorted_sales, partition_stats),
        channel_totals,
        CHANNEL_DAY_KEYS,
        spread_by=["shop_id"],
    ).withColumn("channel_gmv_share", ratio_or_zero("shop_pay_gmv", "channel_pay_gmv"))
    running_aggs = {
        "trailing_share": RunningAggregate(F.sum, F.col("channel_gmv_share"), lag=9)
    }
    return (
        with_rank(
            shares,
            CHANNEL_DAY_KEYS,
            F.col("shop_pay_gmv"),
            "channel_rank",
            also=running_aggs,
        )
        # The partitions are already in report order, so sorting within them gives a global sort.
        .sortWithinPartitions(POSITION).select(
            *CHANNEL_DAY_KEYS,
            "shop_id",
            "shop_name",
            "shop_pay_gmv",
            "channel_pay_gmv",
            "channel_gmv_share",
            "channel_rank",
            F.col("trailing_share").cast(RATIO_TYPE).alias("top10_channel_gmv_share"),
        )
    )


def channel_top_n_share(orders: DataFrame, n: int = 10) -> DataFrame:
    """Return the share of each channel's daily GMV that comes from its top ``n`` shops."""
    sales = _aggregate_shop_sales(orders)
    top_shops = top_n_per_key(
        sales, CHANNEL_DAY_KEYS, [F.desc("shop_pay_gmv"), "shop_id"], n, "place"
    )
    is_top_n = F.col("place").isNotNull()
    return (
        sales.unionByName(top_shops, allowMissingColumns=True)
        .groupBy(*CHANNEL_DAY_KEYS)
        .agg(
            F.count_if(~is_top_n).alias("shop_cnt"),
            money_sum_or_zero("shop_pay_gmv", is_top_n).alias("top_n_gmv"),
            money_sum_or_zero("shop_pay_gmv", ~is_top_n).alias("channel_pay_gmv"),
        )
        .withColumn("top_n_share", ratio_or_zero("top_n_gmv", "channel_pay_gmv"))
    )
