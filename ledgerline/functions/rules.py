"""Business rules of the warehouse: labels, bands, scores and recommendations.

Each rule is a ``Column`` function.  Rules are searched CASE chains: the first
matching condition wins and a NULL comparison falls through to the next one.
Several rules are kept exactly as the business defined them even where they
look surprising; the docstrings call those out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .scalar import ColumnLike, col, first_match

# --------------------------------------------------------------------------
# Order lines (bronze and silver)
# --------------------------------------------------------------------------

# Order status codes and their labels.
ORDER_STATUS_LABELS = {1: "In process", 2: "Approved", 3: "Backordered", 4: "Rejected",
                       5: "Shipped", 6: "Cancelled"}

# Person type codes and their labels.
PERSON_TYPE_LABELS = {"SC": "Store Contact", "IN": "Individual Customer", "SP": "Sales Person",
                      "EM": "Employee", "VC": "Vendor Contact", "GC": "General Contact"}

# The ten customer segments, in rule order.
CUSTOMER_SEGMENTS = ("VIP", "Champion", "Loyal", "Potential Loyalist", "New Customer", "At Risk",
                     "Lost", "Hibernating", "Prospect", "Other")


def order_status_label(status: ColumnLike) -> Column:
    s = col(status)
    return first_match(((s == k, v) for k, v in ORDER_STATUS_LABELS.items()), "Unknown")


def order_channel(online_flag: ColumnLike) -> Column:
    """Flag 1 (or true) is Online; anything else, NULL included, is Offline."""
    return F.when(col(online_flag).cast("int") == 1, "Online").otherwise("Offline")


def discount_percentage(unit_price: ColumnLike, unit_price_discount: ColumnLike) -> Column:
    """Discount divided by price x 100 when the price is positive, else 0.

    The discount is stored as a fraction of the price, so this reports 0.01 for
    10% off a 1000 item.  The value is kept as the business defined it; use
    ``unit_price_discount`` x 100 for the true percentage.
    """
    p = col(unit_price)
    return (F.when(p > 0, col(unit_price_discount).cast("double") / p.cast("double") * 100.0)
            .otherwise(F.lit(0.0)))


def is_discounted(unit_price_discount: ColumnLike) -> Column:
    return F.when(col(unit_price_discount) > 0, 1).otherwise(0)


def channel_detail(online_flag: ColumnLike, sales_person_id: ColumnLike) -> Column:
    online = col(online_flag).cast("int")
    sp = col(sales_person_id)
    return first_match([
        ((online == 1) & sp.isNull(), "Direct Online"),
        ((online == 1) & sp.isNotNull(), "Assisted Online"),
        ((online == 0) & sp.isNotNull(), "Sales Person"),
        ((online == 0) & sp.isNull(), "Walk-in"),
    ], "Unknown")


def line_value_band(line_total: ColumnLike) -> Column:
    t = col(line_total)
    return first_match([(t >= 1000, "High Value"), (t >= 500, "Medium Value"),
                        (t >= 100, "Low Value")], "Minimal Value")


def discount_strategy(discount_pct: ColumnLike) -> Column:
    """Band of ``discount_percentage``; a NULL percentage falls through to Clearance."""
    d = col(discount_pct)
    return first_match([(d == 0, "No Discount"), (d < 5, "Minimal Discount"),
                        (d < 15, "Standard Discount"), (d < 30, "High Discount")], "Clearance")


def order_value_tier(total_due: ColumnLike) -> Column:
    t = col(total_due)
    return first_match([(t >= 5000, "Enterprise"), (t >= 2000, "High Value"),
                        (t >= 500, "Medium Value")], "Standard")


def shipping_performance(ship_date: ColumnLike, due_date: ColumnLike) -> Column:
    s, d = col(ship_date), col(due_date)
    return first_match([(s.isNull(), "Not Shipped"), (s <= d, "On Time"), (s > d, "Late")],
                       "Unknown")


def shipping_speed(days_to_ship: ColumnLike) -> Column:
    """Band of days to ship; a negative value falls into Next Day."""
    d = col(days_to_ship)
    return first_match([(d.isNull(), "Not Shipped"), (d == 0, "Same Day"), (d <= 1, "Next Day"),
                        (d <= 3, "Express"), (d <= 7, "Standard")], "Slow")


def order_size_band(order_qty: ColumnLike) -> Column:
    q = col(order_qty)
    return first_match([(q >= 100, "Bulk Order"), (q >= 20, "Large Order"),
                        (q >= 5, "Medium Order")], "Small Order")


def is_cancelled(status: ColumnLike) -> Column:
    return F.when(col(status).isin(4, 6), 1).otherwise(0)


def is_completed(status: ColumnLike, ship_date: ColumnLike) -> Column:
    return F.when((col(status) == 5) & col(ship_date).isNotNull(), 1).otherwise(0)


def completed_condition(status: ColumnLike, ship_date: ColumnLike) -> Column:
    """Predicate form of :func:`is_completed`: shipped status with a ship date."""
    return (col(status) == 5) & col(ship_date).isNotNull()


# --------------------------------------------------------------------------
# Customers and persons
# --------------------------------------------------------------------------

def person_type_label(person_type: ColumnLike) -> Column:
    """Exact match: case and blanks count, so ' in' or 'IN ' is Unknown."""
    t = col(person_type)
    return first_match(((t == k, v) for k, v in PERSON_TYPE_LABELS.items()), "Unknown")


def customer_type(store_id: ColumnLike, person_id: ColumnLike) -> Column:
    return first_match([(col(store_id).isNotNull(), "Business"),
                        (col(person_id).isNotNull(), "Individual")], "Unknown")


def recency_segment(recency: ColumnLike, has_orders: ColumnLike) -> Column:
    r = col(recency)
    return first_match([(~col(has_orders), "Never Purchased"), (r <= 30, "Active"),
                        (r <= 90, "Recent"), (r <= 180, "Lapsed")], "Dormant")


def frequency_segment(frequency: ColumnLike) -> Column:
    f = col(frequency)
    return first_match([(f == 0, "No Orders"), (f == 1, "One-time"), (f <= 5, "Occasional"),
                        (f <= 10, "Regular")], "Frequent")


def monetary_segment(monetary: ColumnLike) -> Column:
    m = col(monetary)
    return first_match([(m == 0, "No Value"), (m < 1000, "Low Value"), (m < 5000, "Medium Value"),
                        (m < 20000, "High Value")], "VIP")


def customer_segment(recency: ColumnLike, frequency: ColumnLike, monetary: ColumnLike,
                     days_since_first: ColumnLike, has_orders: ColumnLike) -> Column:
    """The ten-way rule segment.  Loyal ignores recency and precedes At Risk and
    Lost, so a frequent, valuable customer stays Loyal however long ago they
    ordered.  Recency is NULL without orders, so such customers reach Prospect."""
    r, f, m, first = col(recency), col(frequency), col(monetary), col(days_since_first)
    return first_match([
        ((r <= 90) & (f > 10) & (m >= 20000), "VIP"),
        ((r <= 30) & (f >= 5) & (m >= 5000), "Champion"),
        ((f >= 5) & (m >= 5000), "Loyal"),
        ((r <= 90) & (f >= 2) & (m >= 1000), "Potential Loyalist"),
        ((first <= 90) & (f == 1), "New Customer"),
        (r.between(91, 180) & (f >= 3), "At Risk"),
        ((r > 180) & (f >= 3), "Lost"),
        ((r > 180) & (f <= 2), "Hibernating"),
        (~col(has_orders), "Prospect"),
    ], "Other")


def channel_preference(online_lines: ColumnLike, offline_lines: ColumnLike) -> Column:
    on, off = col(online_lines), col(offline_lines)
    return first_match([(on > off, "Online Preferred"), (off > on, "Offline Preferred"),
                        ((on == off) & (on > 0), "Omnichannel")], "No Orders")


def usage_pattern(discounted: ColumnLike, total: ColumnLike) -> Column:
    """Never / Rarely / Sometimes / Frequently Discounted by the discounted share."""
    d, t = col(discounted), col(total)
    share = d.cast("double") / t.cast("double")
    return first_match([(F.coalesce(d, F.lit(0)) == 0, "Never Discounted"),
                        (share < 0.25, "Rarely Discounted"),
                        (share < 0.75, "Sometimes Discounted")], "Frequently Discounted")


def customer_value_rating(monetary: ColumnLike) -> Column:
    m = col(monetary)
    return first_match([(m >= 50000, 5), (m >= 20000, 4), (m >= 5000, 3), (m >= 1000, 2)], 1)


def engagement_score(recency: ColumnLike, orders_per_month: ColumnLike,
                     completion_rate: ColumnLike, has_orders: ColumnLike) -> Column:
    """0 without orders, else min(100, recency points + frequency points +
    0.3 x completion rate).  The completion rate can exceed 100, which can
    saturate the score."""
    r, opm = col(recency), col(orders_per_month)
    recency_points = first_match([(r <= 30, 40), (r <= 90, 30), (r <= 180, 15)], 5)
    frequency_points = first_match([(opm >= 2, 30), (opm >= 1, 20), (opm >= 0.5, 10)], 5)
    total = (recency_points + frequency_points).cast("double") + 0.3 * F.coalesce(
        col(completion_rate).cast("double"), F.lit(0.0))
    return F.when(~col(has_orders), F.lit(0.0)).otherwise(F.least(total, F.lit(100.0)))


def churn_risk(segment: ColumnLike, recency: ColumnLike, completion_rate: ColumnLike) -> Column:
    s, r = col(segment), col(recency)
    return first_match([(s == "Lost", 90), (s == "At Risk", 70), (s == "Hibernating", 60),
                        (r > 180, 50), (r > 90, 30), (col(completion_rate) < 50, 40)], 10)


def reactivation_potential(segment: ColumnLike, monetary: ColumnLike,
                           frequency: ColumnLike) -> Column:
    s, m, f = col(segment), col(monetary), col(frequency)
    return first_match([
        (s.isin("At Risk", "Lost", "Hibernating") & (m >= 5000) & (f >= 5), "High Potential"),
        (s.isin("At Risk", "Lost") & (f >= 3), "Medium Potential"),
        (s.isin("Hibernating", "Lost"), "Low Potential"),
    ], "Not Applicable")


def upsell_opportunity(segment: ColumnLike, avg_order_value: ColumnLike, frequency: ColumnLike,
                       largest_order_value: ColumnLike) -> Column:
    s, aov, f = col(segment), col(avg_order_value), col(frequency)
    return first_match([
        (s.isin("Champion", "Loyal") & (aov < 1000), "High Upsell Opportunity"),
        ((s == "Potential Loyalist") & (aov < 500), "Medium Upsell Opportunity"),
        ((f >= 3) & (aov < col(largest_order_value).cast("double") / 2), "Upsell Potential"),
    ], "Standard")


def crosssell_opportunity(products: ColumnLike, frequency: ColumnLike) -> Column:
    p, f = col(products), col(frequency)
    return first_match([((p < 3) & (f >= 3), "High Cross-sell Opportunity"),
                        ((p < 5) & (f >= 5), "Medium Cross-sell Opportunity")], "Standard")


# Segment -> recommended next action.
SEGMENT_ACTIONS = {"VIP": "VIP Retention Program", "Champion": "Loyalty Rewards",
                   "Loyal": "Upsell Campaign", "Potential Loyalist": "Nurture Campaign",
                   "New Customer": "Onboarding Program", "At Risk": "Win-back Campaign",
                   "Lost": "Reactivation Campaign", "Hibernating": "Re-engagement Email",
                   "Prospect": "Acquisition Campaign"}


def recommended_action(segment: ColumnLike) -> Column:
    s = col(segment)
    return first_match(((s == k, v) for k, v in SEGMENT_ACTIONS.items()), "Review")


def marketing_priority(segment: ColumnLike) -> Column:
    s = col(segment)
    return first_match([(s.isin("VIP", "Champion"), 1), (s.isin("Loyal", "At Risk"), 2),
                        (s.isin("Potential Loyalist", "Lost"), 3)], 4)


# --------------------------------------------------------------------------
# Products
# --------------------------------------------------------------------------

def make_description(make_flag: ColumnLike) -> Column:
    m = col(make_flag).cast("int")
    return first_match([(m == 0, "Purchased"), (m == 1, "Manufactured")], "Unknown")


def finished_goods_description(flag: ColumnLike) -> Column:
    g = col(flag).cast("int")
    return first_match([(g == 0, "Not Salable"), (g == 1, "Salable")], "Unknown")


def product_status(sell_start: ColumnLike, sell_end: ColumnLike, discontinued: ColumnLike,
                   as_of: Column) -> Column:
    """Any discontinued date, even a future one, means Discontinued."""
    return first_match([(col(discontinued).isNotNull(), "Discontinued"),
                        (col(sell_end) < as_of, "Ended"),
                        (col(sell_start) > as_of, "Not Yet Available")], "Active")


def days_on_market(sell_start: ColumnLike, sell_end: ColumnLike, as_of: Column) -> Column:
    """Days from sell start to sell end (or as_of); a future end counts in full."""
    start = col(sell_start)
    end = F.coalesce(col(sell_end), as_of)
    return F.when(start <= as_of, F.datediff(F.to_date(end), F.to_date(start))).otherwise(0)


def popularity_tier(orders: ColumnLike, customers: ColumnLike) -> Column:
    o, c = col(orders), col(customers)
    return first_match([((o >= 100) & (c >= 50), "Best Seller"), ((o >= 50) & (c >= 25), "Popular"),
                        (o >= 10, "Moderate"), (o > 0, "Low Demand")], "No Sales")


def revenue_tier(revenue: ColumnLike) -> Column:
    r = col(revenue)
    return first_match([(F.coalesce(r, F.lit(0)) == 0, "No Revenue"), (r < 10000, "Low Revenue"),
                        (r < 50000, "Medium Revenue"), (r < 200000, "High Revenue")],
                       "Top Revenue")


def value_mix(high: ColumnLike, medium: ColumnLike, low: ColumnLike) -> Column:
    h, m, lo = (F.coalesce(col(c), F.lit(0)) for c in (high, medium, low))
    return first_match([(h > m + lo, "Premium Product"), (lo > h + m, "Volume Product")],
                       "Balanced Product")


def customer_reach(customers: ColumnLike) -> Column:
    c = col(customers)
    return first_match([(c >= 100, "Wide Reach"), (c >= 25, "Moderate Reach"),
                        (c > 0, "Limited Reach")], "No Reach")


def lifecycle_stage(status: ColumnLike, sold: ColumnLike, idle_days: ColumnLike,
                    days_since_start: ColumnLike, orders: ColumnLike) -> Column:
    s = col(status)
    return first_match([
        (s == "Discontinued", "Discontinued"),
        (s == "Ended", "End of Life"),
        (~col(sold), "Never Sold"),
        (col(idle_days) > 180, "Dormant"),
        (col(days_since_start) <= 90, "New Launch"),
        (col(orders) >= 50, "Mature"),
    ], "Growing")


def inventory_movement(status: ColumnLike, sold: ColumnLike, idle_days: ColumnLike,
                       units: ColumnLike, span_days: ColumnLike) -> Column:
    """Dormant products (idle > 180 days) are always Slow Moving here, so the
    Stop Reordering inventory action never applies to them."""
    s, span = col(status), col(span_days)
    return first_match([
        (s == "Discontinued", "Obsolete"),
        ((~col(sold)) & (s == "Active"), "Dead Stock"),
        (col(idle_days) > 180, "Slow Moving"),
        ((span > 0) & (col(units).cast("double") / span.cast("double") >= 10), "Fast Moving"),
    ], "Normal")


def price_segment(list_price: ColumnLike) -> Column:
    p = col(list_price)
    return first_match([(p >= 2000, "Premium"), (p >= 500, "Mid-Range"), (p >= 100, "Value")],
                       "Budget")


def profitability_rating_exact(profit: ColumnLike, revenue: ColumnLike, list_price: ColumnLike,
                               standard_cost: ColumnLike) -> Column:
    """Rating 1-5 on the actual margin, compared exactly in decimal.

    With revenue > 0 the margin is profit / revenue x 100 and the cut
    ``margin >= k`` is evaluated as ``profit x 100 >= k x revenue``, so a margin
    of exactly 30% is not lost to floating-point rounding.  Without revenue the
    list margin (list - cost) / list x 100 applies, compared the same way, and
    is 0 for a product without a positive list price.
    """
    p, r = col(profit), col(revenue)
    lp, sc = col(list_price), col(standard_cost)

    def at_least(k: int) -> Column:
        list_cut = F.when(lp > 0, (lp - sc) * 100 >= lp * k).otherwise(F.lit(0 >= k))
        return F.when(r > 0, p * 100 >= r * k).otherwise(list_cut)

    return first_match([(at_least(50), 5), (at_least(40), 4), (at_least(30), 3),
                        (at_least(20), 2)], 1)


def sales_performance_score(revenue: ColumnLike, units: ColumnLike,
                            customers: ColumnLike) -> Column:
    r, u, c = (F.coalesce(col(x), F.lit(0)) for x in (revenue, units, customers))
    revenue_points = first_match([(r >= 200000, 50), (r >= 50000, 40), (r >= 10000, 25),
                                  (r > 0, 10)], 0)
    unit_points = first_match([(u >= 1000, 30), (u >= 500, 20), (u >= 100, 10)], 5)
    customer_points = first_match([(c >= 100, 20), (c >= 50, 15), (c >= 10, 8)], 3)
    return F.least(revenue_points + unit_points + customer_points, F.lit(100)).cast("int")


def abc_class(tier: ColumnLike) -> Column:
    """Fixed revenue cuts, not a cumulative share (see the Pareto ABC report)."""
    t = col(tier)
    return first_match([(t.isin("Top Revenue", "High Revenue"), "A"),
                        (t == "Medium Revenue", "B")], "C")


def velocity_category(units_per_day: ColumnLike) -> Column:
    v = col(units_per_day)
    return first_match([(v >= 10, "Very Fast"), (v >= 5, "Fast"), (v >= 1, "Moderate"),
                        (v > 0, "Slow")], "No Movement")


def loyalty_pattern(orders_per_customer: ColumnLike) -> Column:
    o = col(orders_per_customer)
    return first_match([(o >= 3, "High Loyalty"), (o >= 2, "Repeat Purchases"),
                        (o > 1, "Some Repeat")], "Single Purchase")


def stock_health(movement: ColumnLike, stage: ColumnLike) -> Column:
    m, s = col(movement), col(stage)
    return first_match([(m.isin("Dead Stock", "Obsolete"), "Critical"),
                        ((m == "Slow Moving") | (s == "Dormant"), "Warning"),
                        (m == "Fast Moving", "Healthy")], "Normal")


def days_of_inventory(safety_stock: ColumnLike, units_per_day: ColumnLike) -> Column:
    s, u = col(safety_stock), col(units_per_day)
    return F.when((s > 0) & (u > 0), s.cast("double") / u.cast("double"))


def product_strategy(score: ColumnLike, rating: ColumnLike, stage: ColumnLike,
                     movement: ColumnLike) -> Column:
    sc, ra, st, mv = col(score), col(rating), col(stage), col(movement)
    return first_match([
        ((sc >= 70) & (ra >= 4), "Invest & Promote"),
        ((sc >= 50) & (ra >= 3), "Maintain & Optimize"),
        ((sc < 50) & (ra >= 4) & st.isin("New Launch", "Growing"), "Test & Learn"),
        ((sc < 30) & (ra <= 2), "Discontinue or Clearance"),
        ((st == "Dormant") | (mv == "Slow Moving"), "Markdown or Exit"),
        ((st == "Discontinued") | (mv == "Obsolete"), "Liquidate"),
    ], "Monitor")


def pricing_recommendation(variance: ColumnLike, frequency: ColumnLike, rating: ColumnLike,
                           score: ColumnLike) -> Column:
    v, f, ra, sc = col(variance), col(frequency), col(rating), col(score)
    return first_match([
        ((v < -10) & (f > 50), "Reduce List Price"),
        (f > 75, "Review Pricing Strategy"),
        ((ra <= 2) & (sc < 30), "Consider Price Increase or Discontinue"),
        ((sc >= 70) & (f < 25), "Maintain Current Pricing"),
    ], "Standard Pricing")


def inventory_action(movement: ColumnLike, days: ColumnLike, stage: ColumnLike) -> Column:
    m = col(movement)
    return first_match([
        (m == "Dead Stock", "Clearance Sale"),
        (m == "Slow Moving", "Promotional Campaign"),
        ((m == "Fast Moving") & (F.coalesce(col(days), F.lit(999.0)) < 7), "Increase Stock Level"),
        (col(stage) == "Dormant", "Stop Reordering"),
    ], "Normal Operations")


def product_health_score(score: ColumnLike, rating: ColumnLike, stage: ColumnLike) -> Column:
    """0.4 x score + 6 x rating + 0.3 x stage points, exact to one decimal.

    Worked in integer tenths and divided by 10 once, so no binary rounding
    creeps into the tenths digit.  The maximum is 79, not 100.
    """
    st = col(stage)
    stage_points = first_match([(st.isin("Mature", "Growing"), 30), (st == "New Launch", 20),
                                (st == "Dormant", 5)], 15)
    tenths = 4 * col(score) + 60 * col(rating) + 3 * stage_points
    return tenths.cast("double") / 10.0


def management_priority(score: ColumnLike, movement: ColumnLike, stage: ColumnLike,
                        rating: ColumnLike) -> Column:
    return first_match([
        ((col(score) >= 70) | col(movement).isin("Dead Stock", "Slow Moving"), 1),
        ((col(stage) == "New Launch") | (col(rating) <= 2), 2),
    ], 3)


def list_price_tier(list_price: ColumnLike) -> Column:
    """Premium above 1000, Standard above 100, else Budget (bounds are exclusive)."""
    p = col(list_price)
    return first_match([(p > 1000, "Premium"), (p > 100, "Standard")], "Budget")


def performance_band(revenue: ColumnLike) -> Column:
    r = col(revenue)
    return first_match([(r >= 50000, "High Performer"), (r >= 10000, "Medium Performer"),
                        (r > 0, "Low Performer")], "No Sales")


def three_way_value_band(line_total: ColumnLike) -> Column:
    t = col(line_total)
    return first_match([(t >= 1000, "High Value"), (t >= 100, "Medium Value")], "Low Value")


def percentile_tier(percentile: ColumnLike) -> Column:
    p = col(percentile)
    return first_match([(p >= 0.9, "Top 10%"), (p >= 0.75, "Top 25%"), (p >= 0.5, "Top 50%")],
                       "Bottom 50%")


def rfm_segment(r_score: ColumnLike, f_score: ColumnLike) -> Column:
    r, f = col(r_score), col(f_score)
    return first_match([((r >= 4) & (f >= 4), "Champions"), ((r >= 3) & (f >= 3), "Loyal Customers"),
                        (r <= 2, "At Risk")], "Regular")
