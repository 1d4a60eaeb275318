"""Queries on trends, products, customers and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets, customers, products, trends
from tillbook.queries import shared_sql as sql
from tillbook.sources.datasets import order_facts


def store_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net sales per store with rolling 7-day, 28-day and month-to-date totals."""
    return trends.store_rolling_sales(order_facts(spark, data_dir))


STORE_ROLLING_SALES_SQL = f"""
WITH daily AS (SELECT store_id, order_date, {sql.NET_SALES} FROM order_facts GROUP BY ALL)
SELECT d.store_id, d.order_date, d.net_sales,
    CAST(sum(e.net_sales) FILTER (e.order_date > d.order_date - 7) AS DECIMAL(28, 2)) AS net_7d,
    CAST(sum(e.net_sales) FILTER (e.order_date > d.order_date - 28) AS DECIMAL(28, 2)) AS net_28d,
    CAST(sum(e.net_sales) FILTER (e.order_date >= date_trunc('month', d.order_date))
        AS DECIMAL(28, 2)) AS month_to_date
FROM daily d JOIN daily e
    ON d.store_id = e.store_id AND e.order_date BETWEEN d.order_date - 31 AND d.order_date
GROUP BY d.store_id, d.order_date, d.net_sales"""


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month growth and rank of each category's net sales."""
    return trends.monthly_growth(order_facts(spark, data_dir))


MONTHLY_GROWTH_SQL = f"""
WITH monthly AS (
    SELECT category, {sql.ORDER_MONTH} AS order_month, {sql.NET_SALES}
    FROM order_facts GROUP BY ALL)
SELECT m.*, p.net_sales AS previous_net_sales,
    CASE WHEN p.net_sales > 0 THEN {sql.percentage("m.net_sales - p.net_sales", "p.net_sales")} END
        AS growth_percentage,
    CAST(rank() OVER (PARTITION BY m.order_month ORDER BY m.net_sales DESC) AS INTEGER)
        AS month_rank
FROM monthly m LEFT JOIN monthly p
    ON m.category = p.category AND m.order_month = p.order_month + INTERVAL 1 MONTH"""


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top five products and their share of its net sales."""
    return products.top_products_per_store(order_facts(spark, data_dir))


TOP_PRODUCTS_PER_STORE_SQL = f"""
WITH sold AS (
    SELECT store_id, product_id, {sql.TOTAL_QUANTITY}, {sql.NET_SALES}
    FROM order_facts GROUP BY ALL)
SELECT store_id,
    CAST(row_number() OVER (PARTITION BY store_id ORDER BY net_sales DESC, product_id) AS INTEGER)
        AS "position",
    product_id, total_quantity, net_sales,
    {sql.percentage("net_sales", "sum(net_sales) OVER (PARTITION BY store_id)")} AS store_percentage
FROM sold QUALIFY "position" <= 5"""


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by net sales and classify them as A, B or C by cumulative share."""
    return products.product_abc(order_facts(spark, data_dir))


PRODUCT_ABC_SQL = f"""
SELECT product_id, net_sales, row_number() OVER ranking AS "position",
    CAST(sum(net_sales) OVER ranking AS DECIMAL(28, 2)) AS cumulative_net_sales, CASE
        WHEN net_sales <= 0 OR sum(net_sales) OVER () <= 0 THEN 'C'
        WHEN sum(net_sales) OVER ranking - net_sales < 0.80 * sum(net_sales) OVER () THEN 'A'
        WHEN sum(net_sales) OVER ranking - net_sales < 0.95 * sum(net_sales) OVER () THEN 'B'
        ELSE 'C' END AS abc_class
FROM (SELECT product_id, {sql.NET_SALES} FROM order_facts GROUP BY product_id)
WINDOW ranking AS (ORDER BY net_sales DESC, product_id)"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's list prices and their validity periods from order prices."""
    return products.price_history(order_facts(spark, data_dir))


PRICE_HISTORY_SQL = """
WITH daily AS (
    SELECT product_id, order_date, unit_price FROM order_facts
    GROUP BY product_id, order_date, unit_price
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, order_date ORDER BY count(*) DESC, unit_price DESC)),
starts AS (
    SELECT * FROM daily
    QUALIFY unit_price IS DISTINCT FROM
        lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date)),
periods AS (
    SELECT product_id, order_date AS valid_from,
        lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS valid_to, unit_price
    FROM starts)
SELECT p.*, count(*) AS order_count
FROM order_facts f ASOF JOIN periods p ON f.product_id = p.product_id AND order_date >= valid_from
GROUP BY ALL"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (net spend)."""
    return customers.customer_rfm(order_facts(spark, data_dir))


CUSTOMER_RFM_SQL = f"""
WITH customers AS (
    SELECT customer_id,
        CAST(max(max(order_date)) OVER () - max(order_date) AS INTEGER) AS recency_days,
        count(DISTINCT order_date) AS frequency, {sql.NET_SALES}, count(*) OVER () AS n
    FROM order_facts GROUP BY customer_id)
SELECT * EXCLUDE (n),
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n AS INTEGER) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY net_sales) - 1) // n AS INTEGER) AS m_score
FROM customers"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(order_facts(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH dated AS (
    SELECT *, min({sql.ORDER_MONTH}) OVER (PARTITION BY customer_id) AS cohort_month
    FROM order_facts),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention, {sql.NET_SALES}
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size"""


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that customers buy together, with support and lift."""
    return baskets.score_basket_pairs(order_facts(spark, data_dir))


_BASKET_ITEMS = """
items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, order_date) AS basket,
        product_id
    FROM order_facts)"""

BASKET_PAIRS_SQL = f"""
WITH {_BASKET_ITEMS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.n AS baskets_a, b.n AS baskets_b,
    count(*) * (SELECT max(basket) FROM items) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 3"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets as candidates for product bundles."""
    return baskets.find_frequent_itemsets(order_facts(spark, data_dir))


FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE {_BASKET_ITEMS},
held(basket, products) AS (
    SELECT basket, [product_id] FROM items
    UNION ALL
    SELECT basket, list_append(products, product_id)
    FROM held JOIN items USING (basket)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id)
        >= (SELECT greatest(5, max(basket) / 10000) FROM items))
SELECT products, CAST(len(products) AS INTEGER) AS set_size, count(*) AS baskets
FROM held WHERE len(products) > 1 GROUP BY products"""


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return baskets.find_product_groups(order_facts(spark, data_dir))


PRODUCT_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM ({BASKET_PAIRS_SQL})
    WHERE pair_baskets >= 0.03 * (baskets_a + baskets_b - pair_baskets)),
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM order_facts
    UNION
    SELECT there, origin FROM reached JOIN links ON product_id = here WHERE origin < there)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY product_id"""
