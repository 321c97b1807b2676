"""A hand-computed example through every layer.

Four orders from three customers over three products, with the clock at
2014-07-15 12:00.  The expected values were worked out by hand from the
business rules, including the ones kept as defined (discount percentage,
per-line order totals, completion above 100, row-based lags).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import bronze, customers, daily, products, silver
from ledgerline.sources.readers import Sources
from ledgerline.sources.schemas import (PERSON, PRODUCT, PRODUCT_CATEGORY, PRODUCT_SUBCATEGORY,
                                        SALES_CUSTOMER, SALES_ORDER_DETAIL, SALES_ORDER_HEADER)

AS_OF = dt.datetime(2014, 7, 15, 12, 0, 0)
LOAD = dt.datetime(2014, 7, 14)


def d(month, day):
    return dt.datetime(2014, month, day)


def money(x):
    return Decimal(str(x)).quantize(Decimal("0.0001"))


def line_total(x):
    return Decimal(str(x)).quantize(Decimal("0.000001"))


def header(order, customer, ordered, due, shipped, status, online, sales_person, subtotal, tax,
           freight, total):
    return (order, 1, ordered, due, shipped, status, online, f"SO{order}", None, customer,
            sales_person, 1, 1, 1, 1, money(subtotal), money(tax), money(freight), money(total),
            None, LOAD)


@pytest.fixture(scope="module")
def example(spark):
    headers = spark.createDataFrame([
        header(1, 1, d(6, 29), d(7, 11), d(7, 6), 5, True, None, 1100, 88, 12, 1200),
        header(2, 1, d(7, 1), d(7, 5), d(7, 9), 5, False, 7, 300, 24, 6, 330),
        header(3, 2, d(7, 1), d(7, 13), None, 6, True, None, 100, 8, 2, 110),
        header(4, 2, d(7, 2), d(7, 14), None, 1, True, None, 0, 0, 0, 0),
    ], SALES_ORDER_HEADER)
    details = spark.createDataFrame([
        (1, 1, None, 1, 10, 1, money(1000), money(0.10), line_total(900), LOAD),
        (1, 2, None, 2, 11, 1, money(100), money(0), line_total(200), LOAD),
        (2, 3, None, 3, 11, 1, money(100), money(0), line_total(300), LOAD),
        (3, 4, None, 2, 11, 1, money(50), money(0), line_total(100), LOAD),
        (3, 5, None, 0, 10, 1, money(1000), money(0), line_total(0), LOAD),
        (3, 5, None, 0, 10, 1, money(1000), money(0), line_total(0), LOAD),  # an exact repeat
    ], SALES_ORDER_DETAIL)
    custs = spark.createDataFrame([
        (1, 100, None, 1, "AW1", LOAD), (2, None, 200, 1, "AW2", LOAD),
        (3, None, None, 1, "AW3", LOAD)], SALES_CUSTOMER)
    persons = spark.createDataFrame([
        (100, "IN", False, None, "Ana", None, "Lima", None, 1, None, LOAD)], PERSON)
    start = dt.datetime(2013, 1, 1)

    def product(pid, list_price, cost):
        return (pid, f"P{pid}", f"PN{pid}", True, True, None, 10, 5, money(cost), money(list_price),
                None, None, "LB", None, 1, None, 1, 1, start, None, None, LOAD)

    prods = spark.createDataFrame([product(10, 1000, 600), product(11, 100, 40),
                                   product(12, 0, 0)], PRODUCT)
    subs = spark.createDataFrame([(1, 1, "Bikes sub", LOAD)], PRODUCT_SUBCATEGORY)
    cats = spark.createDataFrame([(1, "Bikes", LOAD)], PRODUCT_CATEGORY)
    src = Sources(headers, details, custs, persons, prods, subs, cats)
    b_lines = bronze.bronze_sales_orders(src.header, src.detail, AS_OF)
    s_lines = silver.silver_sales_orders(b_lines, AS_OF)
    b_cust = bronze.bronze_customers(src.customer, src.person, AS_OF)
    s_cust = customers.silver_customers(b_cust, s_lines, AS_OF)
    g_cust = customers.gold_customer_metrics(s_cust, AS_OF)
    b_prod = bronze.bronze_products(src.product, src.subcategory, src.category, AS_OF)
    s_prod = products.silver_products(b_prod, s_lines, AS_OF)
    g_prod = products.gold_product_performance(s_prod, AS_OF)
    g_daily = daily.gold_sales_summary(silver.completed_lines(s_lines), AS_OF)
    return {name: {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
            for name, df, key in [
                ("bronze", b_lines, ("order_detail_id",)),
                ("silver", s_lines, ("order_detail_id",)),
                ("customers", g_cust, ("customer_id",)),
                ("silver_customers", s_cust, ("customer_id",)),
                ("products", g_prod, ("product_id",)),
                ("daily", g_daily, ("order_date",)),
            ]}


def test_bronze_drops_zero_quantity_and_orders_without_lines(example):
    assert sorted(k[0] for k in example["bronze"]) == [1, 2, 3, 4]


def test_line_one(example):
    line = example["silver"][(1,)]
    assert line["discount_percentage"] == pytest.approx(0.01)
    assert line["discount_strategy"] == "Minimal Discount"
    assert line["discount_amount"] == Decimal("100")
    assert line["line_item_value_category"] == "Medium Value"
    assert line["product_rank_in_order"] == 1
    assert line["percentage_of_order_total"] == pytest.approx(81.818181818, rel=1e-9)
    assert line["order_day_of_week"] == 1 and line["is_weekend"] == 1 and line["is_weekday"] == 0
    assert (line["fiscal_year"], line["fiscal_quarter"]) == (2014, 4)
    assert line["order_channel_detail"] == "Direct Online"
    assert line["shipping_performance"] == "On Time"
    assert line["shipping_speed_category"] == "Standard"


def test_order_two(example):
    line = example["silver"][(3,)]
    assert (line["fiscal_year"], line["fiscal_quarter"]) == (2015, 1)
    assert line["order_channel_detail"] == "Sales Person"
    assert line["shipping_performance"] == "Late" and line["days_late"] == 4
    assert line["shipping_speed_category"] == "Slow"


def test_running_total_ends_at_order_sum(example):
    order1 = [example["silver"][(1,)], example["silver"][(2,)]]
    assert order1[1]["cumulative_order_total"] == Decimal("1100")


def test_customer_one(example):
    c = example["customers"][(1,)]
    assert c["total_orders"] == 2 and c["lifetime_value"] == Decimal("1400")
    assert c["avg_order_value"] == pytest.approx(1365.0)
    assert c["order_completion_rate"] == pytest.approx(150.0)
    assert c["days_since_last_order"] == 14 and c["customer_age_months"] == 1
    assert c["channel_preference"] == "Online Preferred"
    assert c["discount_usage_pattern"] == "Sometimes Discounted"
    assert c["customer_segment"] == "Potential Loyalist"
    assert c["engagement_score"] == pytest.approx(90.0)
    assert c["churn_risk_score"] == 10


def test_customer_two_counts_a_cancelled_order(example):
    c = example["customers"][(2,)]
    assert c["customer_type"] == "Business" and c["full_name"] == ""
    assert c["lifetime_value"] == Decimal("100")
    assert c["customer_segment"] == "New Customer"
    assert c["engagement_score"] == pytest.approx(45.0) and c["churn_risk_score"] == 40


def test_customer_without_orders(example):
    c = example["customers"][(3,)]
    assert c["customer_type"] == "Unknown" and c["customer_segment"] == "Prospect"
    assert c["days_since_last_order"] is None
    assert c["engagement_score"] == 0.0 and c["churn_risk_score"] == 40
    assert example["silver_customers"][(3,)]["total_orders"] == 0


def test_product_sold_on_one_day(example):
    p = example["products"][(10,)]
    assert p["actual_days_on_sale"] == 0 and p["units_per_day"] == 0.0
    assert p["velocity_category"] == "No Movement"


def test_product_eleven(example):
    p = example["products"][(11,)]
    assert p["total_orders"] == 3 and p["total_units_sold"] == 7
    assert p["total_revenue"] == Decimal("600")
    assert p["units_per_day"] == pytest.approx(3.5)
    assert p["total_profit"] == Decimal("320")
    assert p["profitability_rating"] == 5 and p["sales_performance_score"] == 18
    assert p["lifecycle_stage"] == "Growing"
    assert p["strategic_recommendation"] == "Test & Learn"
    assert p["product_health_score"] == pytest.approx(46.2)


def test_product_never_sold(example):
    p = example["products"][(12,)]
    assert p["lifecycle_stage"] == "Never Sold"
    assert p["inventory_movement_category"] == "Dead Stock" and p["stock_health"] == "Critical"
    assert p["sales_performance_score"] == 8 and p["profitability_rating"] == 1
    assert p["strategic_recommendation"] == "Discontinue or Clearance"
    assert p["inventory_action"] == "Clearance Sale"
    assert p["product_health_score"] == pytest.approx(13.7) and p["management_priority"] == 1


def test_daily_rows(example):
    first = example["daily"][(dt.date(2014, 6, 29),)]
    assert first["total_orders"] == 1 and first["total_revenue"] == Decimal("1100")
    assert first["total_revenue_with_tax"] == Decimal("2400")
    assert first["online_orders_count"] == 2 and first["avg_units_per_line_item"] == 1
    assert first["prev_day_revenue"] is None
    second = example["daily"][(dt.date(2014, 7, 1),)]
    assert second["total_revenue"] == Decimal("300")
    assert second["prev_day_revenue"] == Decimal("1100")
    assert second["revenue_growth_dod_percentage"] == pytest.approx(-72.727272727)
    assert second["ytd_revenue"] == Decimal("1400")
    assert second["moving_avg_7d_revenue"] == pytest.approx(700.0)
    assert len(example["daily"]) == 2
