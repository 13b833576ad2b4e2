"""Tests for models against brute-force reference implementations, synthetic effects and holdout periods."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, sample_dir, table
from voucherbook.models import (
    deal_choice,
    effects,
    forecasts,
    queries,
    refund_risk,
    segments,
    uplift,
)
from voucherbook.operators.periods import filter_by_pay_date
from voucherbook.sources.tables import read_table, read_tables
from voucherbook.sources.warehouse import Warehouse

CUTOFF = date(2025, 3, 1)


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.assign(
        **{
            column: pdf[column].str.rstrip(" ").str.lower()
            for column in ("channel", "account_type")
        }
    )


def is_sale_day(day: date) -> bool:
    elapsed_days = (day - date(2025, 1, 1)).days
    return elapsed_days >= 0 and elapsed_days % 30 < 7


def test_refund_risk_meets_auc_and_calibration_thresholds_on_holdout(spark):
    data_dir = sample_dir("sf0.01")
    scored = (
        queries.refund_risk_model(spark, data_dir)
        .toPandas()
        .set_index("order_id")
        .sort_index()
    )
    orders = (
        read_pandas_table(data_dir, "voucher_order").set_index("order_id").sort_index()
    )
    pay_date = orders.pay_time.dt.normalize()
    age_days = (pay_date.max() - pay_date).dt.days
    is_early_refund = (orders.refund_time.dt.normalize() - pay_date).dt.days.between(
        0, 7
    )
    labels = (
        (is_early_refund & ~(orders.writeoff_time <= orders.refund_time))
        .astype(float)
        .where(age_days >= 7)[age_days < 30]
    )
    pd.testing.assert_series_equal(
        scored.label.astype(float), labels, check_names=False
    )
    assert scored.risk.between(0, 1, inclusive="neither").all()

    labeled = scored.dropna()
    is_refunded = labeled.label == 1
    area_under_roc = (
        labeled.risk.rank()[is_refunded].mean() - (is_refunded.sum() + 1) / 2
    ) / (~is_refunded).sum()
    assert area_under_roc >= 0.65
    assert abs(labeled.risk.mean() - labeled.label.mean()) <= 0.03


def test_saved_refund_model_scores_orders_without_outcome_columns(
    spark, warehouse, odd_dir
):
    orders, shop = read_tables(spark, odd_dir, "voucher_order", "shop")
    refund_risk.train_refund_model(
        warehouse, filter_by_pay_date(orders, None, CUTOFF), shop
    )
    unlabeled_orders = orders.select(
        [name for name in orders.columns if not name.startswith(("writeoff", "refund"))]
    )
    scored = refund_risk.score_refund_risk(
        Warehouse(spark, warehouse.location), unlabeled_orders, shop
    )
    assert scored.where("risk > 0 AND risk < 1").count() == orders.count()


def test_segments_are_compact_and_deterministic(spark):
    data_dir = sample_dir("sf0.01")
    shops = (
        queries.shop_segments(spark, data_dir)
        .toPandas()
        .set_index("shop_id")
        .sort_index()
    )
    orders = read_pandas_table(data_dir, "voucher_order")
    channel = orders.channel
    indicators = [
        orders.writeoff_status == 1,
        orders.refund_status == 1,
        channel == "search",
        channel == "live",
    ]
    expected = [
        np.log(orders.groupby("shop_id").size()),
        *[indicator.groupby(orders.shop_id).mean() for indicator in indicators],
    ]
    features = shops[list(segments.FEATURES)]
    np.testing.assert_allclose(features, np.transpose(expected))

    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(shops.segment).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == shops.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(shops)), shops.segment].sum()
        <= 0.5 * (standardized.to_numpy() ** 2).sum()
    )

    rerun_df = segments.shop_segments(
        read_table(spark, data_dir, "voucher_order").repartition(5, "sku_id")
    )
    assert {
        row.shop_id: row.segment for row in rerun_df.collect()
    } == shops.segment.to_dict()


def test_identical_shops_share_a_segment(spark):
    orders = table(spark, "voucher_order", {"shop_id": 1}, {"shop_id": 2})
    assert [row.segment for row in segments.shop_segments(orders).collect()] == [0, 0]


def test_sales_forecast_beats_seasonal_naive_baseline(spark):
    data_dir = sample_dir("sf0.01")
    forecast = queries.shop_gmv_forecast(spark, data_dir).toPandas()
    orders = read_pandas_table(data_dir, "voucher_order")
    sales = (
        orders.groupby(["shop_id", orders.pay_time.dt.date]).user_pay.sum().to_dict()
    )
    cutoff = max(day for _, day in sales) - timedelta(weeks=1)
    expected = [
        (
            shop_id,
            day,
            sales.get((shop_id, day), 0),
            sales.get((shop_id, day - timedelta(weeks=1)), 0),
        )
        for shop_id in {shop_id for shop_id, day in sales if day <= cutoff}
        for day in [cutoff + timedelta(days=horizon) for horizon in range(1, 8)]
    ]
    assert_same_rows(
        forecast.drop(columns="forecast_gmv").itertuples(index=False), expected
    )

    actual = forecast.actual_gmv.astype(float)
    naive = forecast.naive_gmv.astype(float)
    assert forecast.forecast_gmv.sum() == pytest.approx(actual.sum(), rel=0.1)
    assert (forecast.forecast_gmv - actual).abs().sum() <= 0.9 * (
        naive - actual
    ).abs().sum()


def test_sales_forecast_ignores_orders_after_cutoff(spark, odd_dir):
    orders = read_table(spark, odd_dir, "voucher_order")
    with_future_data, without_future_data = (
        forecasts.shop_gmv_forecast(df, CUTOFF)
        .select("shop_id", "dt", "forecast_gmv")
        .collect()
        for df in (orders, filter_by_pay_date(orders, None, CUTOFF))
    )
    assert_same_rows(with_future_data, without_future_data)
    assert all(
        math.isfinite(row.forecast_gmv) and row.forecast_gmv >= 0
        for row in with_future_data
    )


def test_redemption_forecast_is_close_to_actuals(spark):
    data_dir = sample_dir("sf0.01")
    forecast = queries.redemption_load_forecast(spark, data_dir).toPandas()
    orders = read_pandas_table(data_dir, "voucher_order")
    horizon_end = orders.pay_time.max().normalize() + timedelta(days=1)
    cutoff = horizon_end - timedelta(weeks=1)
    open_orders = orders[
        (orders.pay_time < cutoff)
        & ~(orders.writeoff_time < cutoff)
        & ~(orders.refund_time < cutoff)
    ]
    expected = (
        (open_orders.writeoff_time < horizon_end)
        .groupby(open_orders.shop_id)
        .agg(["size", "sum"])
    )
    assert_same_rows(
        forecast.drop(columns="predicted_redemptions").itertuples(index=False),
        expected.itertuples(),
    )

    actual = forecast.actual_redemptions
    assert forecast.predicted_redemptions.sum() == pytest.approx(actual.sum(), rel=0.15)
    assert (forecast.predicted_redemptions - actual).abs().sum() <= 0.4 * actual.sum()


def test_redemption_forecast_ignores_data_after_cutoff(spark, odd_dir):
    outcome_time_cols = ("writeoff_time", "refund_time")
    orders = read_table(spark, odd_dir, "voucher_order").select(
        "shop_id", "channel", "pay_time", *outcome_time_cols
    )
    orders_as_of_cutoff = filter_by_pay_date(orders, None, CUTOFF).withColumns(
        {
            name: F.when(F.to_date(name) <= F.lit(CUTOFF), F.col(name))
            for name in outcome_time_cols
        }
    )
    with_future_data, without_future_data = (
        forecasts.redemption_load_forecast(df, CUTOFF)
        .drop("actual_redemptions")
        .collect()
        for df in (orders, orders_as_of_cutoff)
    )
    assert_same_rows(with_future_data, without_future_data)
    assert all(
        0 <= row.predicted_redemptions <= row.open_orders for row in with_future_data
    )


def test_redemption_forecast_trains_on_full_history(spark):
    old_order = {"pay_time": "2024-03-01 12:00", "writeoff_time": "2024-03-05 12:00"}
    orders = table(
        spark, "voucher_order", *[old_order] * 50, {"pay_time": "2025-02-28 12:00"}
    )
    assert forecasts.redemption_load_forecast(
        orders, CUTOFF
    ).first().predicted_redemptions == pytest.approx(1)


def test_refund_model_is_fitted_on_unrounded_features(spark):
    training_df = spark.range(400).selectExpr(
        "int(id % 2) AS label", "(id % 2) / 100 AS faint_signal"
    )
    assert (
        refund_risk._fit_model(
            training_df, {"faint_signal": F.col("faint_signal")}
        ).coefficients[0]
        > 100
    )


def test_adjusted_redemption_matches_order_level_fit(spark, odd_dir):
    orders = read_pandas_table(odd_dir, "voucher_order")
    is_redeemed = orders.writeoff_status == 1
    group_keys = {
        "channel": orders.channel,
        "date": orders.pay_time.dt.date,
        "shop": orders.shop_id,
    }
    factors = pd.DataFrame(1.0, orders.index, list(group_keys))
    for _ in range(10):
        for name, key in group_keys.items():
            denominator = (
                factors.drop(columns=name).prod(axis=1).groupby(key).transform("sum")
            )
            factors[name] = (
                is_redeemed.groupby(key).transform("sum") / denominator
            ).where(denominator > 0, 0.0)
    expected = pd.DataFrame(
        {"n": 1, "redeemed": is_redeemed, "expected": factors.channel * factors.date}
    )
    expected = (
        expected.groupby(orders.shop_id)
        .sum()
        .assign(factor=factors.shop.groupby(orders.shop_id).first())
    )
    assert_same_rows(
        queries.shop_adjusted_redemption(spark, odd_dir).collect(),
        expected.itertuples(),
    )


def test_exposure_model_matches_least_squares_with_series_fixed_effects(
    spark, data_dir
):
    traffic = read_pandas_table(data_dir, "traffic_daily").query("exposure > 0")
    expected = []
    for channel, rows in traffic.groupby("channel"):
        boost_weekdays = {"short_video": ("Wed", "Sat"), "live": ("Thu", "Sun")}.get(
            channel, ()
        )
        dummies = pd.get_dummies(rows.shop_id.astype(str) + rows.account_type)
        indicators = [
            (is_sale_day(day), f"{day:%a}" in boost_weekdays) for day in rows.stat_date
        ]
        design_matrix = np.hstack([indicators, dummies]).astype(float)
        pseudoinverse = np.linalg.pinv(design_matrix, rcond=1e-10)
        weights, is_identifiable = pseudoinverse @ np.log(rows.exposure), np.isclose(
            np.diag(pseudoinverse[:2] @ design_matrix), 1
        )
        multipliers = [
            math.exp(weight) if identifiable else None
            for weight, identifiable in zip(weights, is_identifiable)
        ]
        expected.append((channel, len(rows), dummies.shape[1], *multipliers))
    assert_same_rows(
        queries.promotion_exposure_model(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize(
    "days",
    [("2025-01-02", "2025-01-10"), ("2025-01-03", "2025-01-09"), ("2025-01-02",)],
)
def test_unidentifiable_exposure_effects_are_null(spark, days):
    traffic_rows = [
        {"stat_date": day, "channel": "live", "exposure": 10 * n}
        for n, day in enumerate(days, 1)
    ]
    (row,) = effects.promotion_exposure_model(
        table(spark, "traffic_daily", *traffic_rows)
    ).collect()
    assert (row.sale_multiplier, row.boost_multiplier) == (None, None)


def test_uplift_recovers_synthetic_effect_despite_sale_day_confounding(spark):
    # Sale days double exposure and orders for both shops. The subsidy adds a further 50% at shop 1 only.
    orders, traffic = [], []
    for day in [date(2025, 1, 1) + timedelta(days=n) for n in range(60)]:
        for shop_id, lift in ((1, 1.5), (2, 1.0)):
            traffic.append(
                {
                    "stat_date": day,
                    "shop_id": shop_id,
                    "exposure": 200 if is_sale_day(day) else 100,
                }
            )
            for sku_id, sale_day_count in ((1, 40 * lift), (2, 40)):
                order = {
                    "shop_id": shop_id,
                    "sku_id": sku_id,
                    "pay_time": f"{day} 12:00",
                    "writeoff_gmv": 100,
                }
                orders += [order] * int(sale_day_count if is_sale_day(day) else 20)
    estimates = uplift.subsidy_uplift(
        table(spark, "voucher_order", *orders),
        table(
            spark,
            "shop",
            {"biz_type": "grill"},
            {"biz_type": "tea"},
            {"biz_type": "grill"},
        ),
        table(
            spark,
            "sku",
            {"is_activity_sku": 1, "platform_subsidy_cap": 10},
            {"platform_subsidy_cap": 10},
        ),
        table(spark, "traffic_daily", *traffic),
        through=CUTOFF,
    )
    responsive_shop, unresponsive_shop, inactive_shop = estimates.orderBy(
        "shop_id"
    ).collect()
    assert responsive_shop.baseline_redeemed_30d == pytest.approx(30 * 40 * 100)
    assert responsive_shop.extra_redeemed_30d == pytest.approx(
        0.5 * 30 * 40 * 100, rel=0.05
    )
    assert responsive_shop.extra_subsidy_30d == pytest.approx(
        1.5 * 30 * 40 * 10, rel=0.05
    )
    assert unresponsive_shop.redeemed_lift == pytest.approx(1, abs=0.02)
    assert inactive_shop.extra_redeemed_30d == 0
    assert [
        row.recommended for row in (responsive_shop, unresponsive_shop, inactive_shop)
    ] == [True, False, False]


def test_uplift_is_proportional_to_subsidy_headroom(spark):
    # On sale days, each 1% of the price that is subsidised increases orders by 5%. Every deal is priced at 100.
    caps = {1: 4, 2: 20, 3: 10, 4: "0.01", 5: 0, 6: 10}
    skus_by_shop = {1: (1, 2), 2: (3,), 3: (4,), 4: (5,), 5: (3, 5), 6: (6,)}
    orders = []
    for day in [date(2025, 1, 1) + timedelta(days=n) for n in range(60)]:
        for shop_id, sku_id in [
            (shop_id, sku_id)
            for shop_id, sku_ids in skus_by_shop.items()
            for sku_id in sku_ids
        ]:
            order = {
                "shop_id": shop_id,
                "sku_id": sku_id,
                "pay_time": f"{day} 12:00",
                "writeoff_gmv": 100,
            }
            order["platform_subsidy"] = 6 if sku_id == 6 else 0
            orders += [order] * (
                20 + caps[sku_id] if is_sale_day(day) and sku_id <= 2 else 20
            )
    estimates = uplift.subsidy_uplift(
        table(spark, "voucher_order", *orders),
        table(spark, "shop", *[{}] * len(skus_by_shop)),
        table(
            spark,
            "sku",
            *[
                {"is_activity_sku": int(n <= 2), "platform_subsidy_cap": caps[n]}
                for n in caps
            ],
        ),
        table(spark, "traffic_daily"),
        through=CUTOFF,
    )
    rows = estimates.orderBy("shop_id").collect()
    baseline_gmv_per_deal = 30 * 20 * 100
    expected = [
        5 * baseline_gmv_per_deal * headroom
        for headroom in (0.04 + 0.2, 0.1, 0.0001, 0, 0.1, 0.04)
    ]
    assert [row.extra_redeemed_30d for row in rows] == pytest.approx(expected, rel=0.02)
    assert rows[2].return_on_subsidy < 2 * rows[1].return_on_subsidy
    assert (rows[3].extra_subsidy_30d, rows[3].recommended) == (0, False)


def test_choice_model_log_likelihood_gradient_is_zero_at_fitted_weights(spark):
    data_dir = sample_dir("sf0.01")
    result = queries.deal_choice_model(spark, data_dir).collect()
    skus = (
        pd.read_parquet(f"{data_dir}/sku.parquet")
        .astype({"deal_price": float})
        .query("deal_price > 0")
    )
    orders = read_pandas_table(data_dir, "voucher_order")[
        ["shop_id", "sku_id", "pay_time"]
    ].merge(skus[["shop_id", "sku_id"]])
    weights = np.log([row.odds_ratio for row in result])
    gradient = np.zeros(6)
    for (shop_id, on_sale), choices in orders.groupby(
        ["shop_id", orders.pay_time.dt.date.map(is_sale_day)]
    ):
        deals = skus[skus.shop_id == shop_id]
        flags = deals[["exclusive_flag", "lowest_price_flag", "is_activity_sku"]] == 1
        discount = 10 * deals.merchant_discount_rate.astype(float).fillna(0)
        features = np.column_stack(
            [np.log(deals.deal_price), discount, flags, flags.is_activity_sku & on_sale]
        )
        exp_utility = np.exp(features @ weights)
        choice_counts = choices.sku_id.value_counts().reindex(
            deals.sku_id, fill_value=0
        )
        gradient += (
            choice_counts.to_numpy() - len(choices) * exp_utility / exp_utility.sum()
        ) @ features
    assert [(row.feature, row.order_cnt) for row in result] == [
        (name, len(orders)) for name in deal_choice.FEATURES
    ]
    assert np.abs(gradient).max() < 1e-9 * len(orders)


@pytest.mark.parametrize(
    ("exclusive_picks", "sale_day", "ratios"),
    [(4, "01-02", [0.5, 3, 4, 5, 2, 3]), (0, "01-02", None), (4, "01-12", None)],
    ids=["determined", "never chosen", "no sale day"],
)
def test_choice_model_odds_ratios_when_deals_differ_in_one_feature(
    spark, exclusive_picks, sale_day, ratios
):
    # Shop n offers a baseline deal (SKU 10 + n) and a variant (SKU n) that differs in one feature.
    overrides = [
        {"deal_price": 200},
        {"merchant_discount_rate": "0.1"},
        {"exclusive_flag": 1},
    ]
    overrides += [{"lowest_price_flag": 1}, {"is_activity_sku": 1}]
    deals = [
        override | {"shop_id": n, "sku_id": n}
        for n, override in enumerate(overrides, 1)
    ]
    deals += [{"shop_id": n, "sku_id": 10 + n} for n in range(1, 6)]
    choice_counts = {
        1: 1,
        11: 2,
        2: 3,
        12: 1,
        3: exclusive_picks,
        13: 1,
        4: 5,
        14: 1,
        5: 2,
        15: 1,
    }
    orders = [
        {"shop_id": n % 10, "sku_id": n}
        for n, count in choice_counts.items()
        for _ in range(count)
    ]
    orders += [
        {"shop_id": 5, "sku_id": n, "pay_time": f"2025-{sale_day} 12:00"}
        for n in (*[5] * 6, 15)
    ]
    result = deal_choice.deal_choice_model(
        table(spark, "voucher_order", *orders), table(spark, "sku", *deals)
    )
    price_ratio, *other_ratios = [row.odds_ratio for row in result.collect()]
    if ratios:
        assert [price_ratio ** math.log(2), *other_ratios] == pytest.approx(ratios)
    else:
        assert {price_ratio, *other_ratios} == {None}
