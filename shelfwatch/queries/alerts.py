"""Queries for price and stock changes over the full capture history."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import bargains, changes, shops
from shelfwatch.queries import sql_parts as sql
from shelfwatch.sources.tables import read_table, read_tables


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price and stock alert in the history, with its message."""
    return changes.build_alert_feed(
        *read_tables(spark, data_dir, "captures", "products")
    )


ALERT_FEED_SQL = f"""
WITH {sql.LAGGED_CAPTURES_CTE}
SELECT a.id AS capture_id, alert_type, product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY captured_at, a.id, alert_rank) AS alert_no,
       captured_at AS created_at, old_value, new_value, opening || name || closing AS message
FROM {sql.select_alerts("compared")} a LEFT JOIN products p ON p.id = product_id
"""


def detect_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures where a product's price decreased."""
    return changes.detect_price_drops(read_table(spark, data_dir, "captures"))


DETECT_PRICE_DROPS_SQL = f"""
WITH {sql.LAGGED_CAPTURES_CTE}
SELECT id AS capture_id, product_id, captured_at AS created_at, previous_at, old_cents, price_cents AS new_cents
FROM compared WHERE price_cents < old_cents
"""


def detect_price_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures where a product's price increased."""
    return changes.detect_price_increases(read_table(spark, data_dir, "captures"))


DETECT_PRICE_INCREASES_SQL = f"""
WITH {sql.LAGGED_CAPTURES_CTE}
SELECT id AS capture_id, product_id, captured_at AS created_at, previous_at, old_cents, price_cents AS new_cents
FROM compared WHERE price_cents > old_cents
"""


def detect_availability_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures where a product went out of stock or was restocked."""
    return changes.detect_availability_changes(read_table(spark, data_dir, "captures"))


DETECT_AVAILABILITY_CHANGES_SQL = f"""
WITH {sql.LAGGED_CAPTURES_CTE}
SELECT id AS capture_id, product_id, captured_at AS created_at, previous_at, available AS now_available
FROM compared WHERE available != old_available
"""


def price_blips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price changes that were reverted in the next capture."""
    return changes.detect_price_blips(read_table(spark, data_dir, "captures"))


PRICE_BLIPS_SQL = f"""
SELECT id AS capture_id, product_id, captured_at, lead(captured_at) OVER w AS reverted_at,
       lag(price_cents) OVER w AS usual_cents, price_cents AS blip_cents
FROM captures WINDOW w AS {sql.TIMELINE_WINDOW}
QUALIFY blip_cents != usual_cents AND lead(price_cents) OVER w = usual_cents
"""


def repair_alerts_after_late_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts to add to or retract from the live feed to account for late-arriving captures."""
    return changes.compute_alert_corrections(read_table(spark, data_dir, "captures"))


REPAIR_ALERTS_AFTER_LATE_CAPTURES_SQL = f"""
WITH {sql.LAGGED_CAPTURES_CTE}, {sql.ON_TIME_LAGGED_CAPTURES_CTE},
live AS (SELECT id, alert_type, product_id, old_value, new_value FROM {sql.select_alerts("on_time_compared")}),
correct AS (SELECT id, alert_type, product_id, old_value, new_value FROM {sql.select_alerts("compared")})
SELECT id AS capture_id, alert_type, repair, product_id, old_value, new_value FROM (
    SELECT *, 'retract' AS repair FROM (FROM live EXCEPT FROM correct)
    UNION ALL
    SELECT *, 'add' FROM (FROM correct EXCEPT FROM live)
)
"""


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts and affected products per shop and week."""
    return shops.build_alert_digest(read_table(spark, data_dir, "captures"))


ALERT_DIGEST_SQL = f"""
WITH {sql.LAGGED_CAPTURES_CTE}
SELECT {sql.host("source_url")} AS host, {sql.week_start("captured_at")} AS week_start,
       coalesce(a.alert_type, 'all') AS alert_type, count(*) AS alert_count, count(DISTINCT product_id) AS product_count
FROM {sql.select_alerts("compared")} a GROUP BY 1, 2, ROLLUP (a.alert_type)
"""


def discount_against_30_day_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each price drop falls below the lowest price of the preceding 30 days."""
    return bargains.discounts_against_recent_low(
        read_table(spark, data_dir, "captures")
    )


DISCOUNT_AGAINST_30_DAY_LOW_SQL = """
WITH priced AS (
    SELECT *, row_number() OVER w AS pos, lag(price_cents) OVER w AS old_cents
    FROM captures WHERE price_cents > 0 WINDOW w AS (PARTITION BY product_id, currency ORDER BY captured_at, id)
)
SELECT d.id AS capture_id, d.product_id, d.captured_at, d.currency, d.old_cents, d.price_cents AS new_cents,
       min(e.price_cents) AS low_cents, d.price_cents < min(e.price_cents) AS real_discount
FROM priced d JOIN priced e USING (product_id, currency)
WHERE d.price_cents < d.old_cents AND e.pos < d.pos
  AND (e.pos = d.pos - 1 OR e.captured_at >= d.captured_at - INTERVAL 720 HOURS)
GROUP BY 1, 2, 3, 4, 5, 6
"""


def biggest_drops_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest single price drops on in-stock products per shop and currency."""
    return bargains.biggest_drops_per_shop(
        *read_tables(spark, data_dir, "captures", "products")
    )


BIGGEST_DROPS_PER_SHOP_SQL = f"""
WITH {sql.LAGGED_CAPTURES_CTE}, best AS (
    SELECT *, old_cents - price_cents AS drop_cents FROM compared
    WHERE available AND price_cents > 0 AND price_cents < old_cents AND currency = old_currency
    QUALIFY row_number() OVER (
        PARTITION BY product_id, currency ORDER BY drop_cents DESC, captured_at DESC, id DESC) = 1
)
SELECT {sql.host("url")} AS host, b.currency,
       row_number() OVER (PARTITION BY host, b.currency ORDER BY drop_cents DESC, captured_at DESC, b.id DESC)::INT
           AS pos,
       product_id, name, b.id AS capture_id, old_cents, price_cents AS new_cents, drop_cents
FROM best b JOIN products p ON p.id = product_id QUALIFY pos <= 10
"""
