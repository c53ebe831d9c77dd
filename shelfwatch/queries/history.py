"""Queries over the capture history: time series, periods, statistics and data quality checks."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import currencies, history, outlook, quality, shops, sketches
from shelfwatch.queries import sql_parts as sql
from shelfwatch.sources.store import TrackerStore
from shelfwatch.sources.tables import read_table, read_tables

# Default timestamps for point-in-time reconstruction of the catalogue.
MONTH_STARTS = tuple(datetime(2025, month, 1, tzinfo=UTC) for month in (2, 3, 4))


def product_history(
    spark: SparkSession, data_dir: str, product_id: int | None = None
) -> DataFrame:
    """Return one product's captures from the store at ``data_dir``, oldest first.

    Defaults to the product with the most captures.
    """
    captures = TrackerStore(spark, data_dir).read("captures")
    if product_id is None:
        most_captured = (
            captures.groupBy("product_id")
            .count()
            .orderBy(F.desc("count"), "product_id")
            .first()
        )
        product_id = most_captured.product_id if most_captured else None
    return history.product_history(captures, product_id)


PRODUCT_HISTORY_SQL = f"""
SELECT id AS capture_id, product_id, row_number() OVER {sql.TIMELINE_WINDOW} AS pos, captured_at, price_cents, available
FROM captures WHERE product_id = (SELECT product_id FROM captures GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""


def price_history_in_euros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each price to euros at the exchange rate as of its capture date, for comparison across currencies."""
    return currencies.convert_to_euros(
        *read_tables(spark, data_dir, "captures", "exchange_rates")
    )


PRICE_HISTORY_IN_EUROS_SQL = f"""
WITH rated AS (
    SELECT DISTINCT ON (c.id) c.*, rate_day, if({sql.fold_ascii("c.currency")} = 'eur', 1, units_per_eur) AS rate
    FROM captures c LEFT JOIN (
        FROM exchange_rates
        WHERE isfinite(units_per_eur) AND units_per_eur > 0 AND {sql.fold_ascii("currency")} != 'eur'
    ) r ON {sql.fold_ascii("r.currency")} = {sql.fold_ascii("c.currency")} AND rate_day <= captured_at::DATE
    ORDER BY rate_day DESC, rate_id DESC
)
SELECT id AS capture_id, product_id, captured_at, price_cents, currency, available, rate_day, rate AS units_per_eur,
       price_cents / 100 / rate AS price_eur
FROM rated
"""


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the history into periods of constant price, currency and availability."""
    return history.price_periods(read_table(spark, data_dir, "captures"))


PRICE_PERIODS_SQL = f"""
WITH {sql.LAGGED_CAPTURES_CTE}, numbered AS (
    SELECT *, count_if((price_cents, currency, available) IS DISTINCT FROM (old_cents, old_currency, old_available))
              OVER {sql.TIMELINE_WINDOW} AS period
    FROM compared
)
SELECT first(id ORDER BY captured_at, id) AS first_capture_id, product_id, price_cents, currency, available,
       min(captured_at) AS valid_from, max(captured_at) AS last_seen_at,
       lead(min(captured_at)) OVER (PARTITION BY product_id ORDER BY period) AS valid_to, count(*) AS capture_count
FROM numbered GROUP BY product_id, period, price_cents, currency, available
"""


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period during which a product was out of stock."""
    return history.stockout_episodes(read_table(spark, data_dir, "captures"))


STOCKOUT_EPISODES_SQL = f"""
WITH numbered AS (
    SELECT *, count_if(available) OVER w AS episode, lag(price_cents) OVER w AS old_cents,
           lead(price_cents) OVER w AS next_cents, lead(captured_at) OVER w AS next_at, row_number() OVER w AS pos
    FROM captures WINDOW w AS {sql.TIMELINE_WINDOW}
)
SELECT first(id ORDER BY pos) AS first_capture_id, product_id, min(captured_at) AS sold_out_at,
       count(*) AS capture_count, first(old_cents ORDER BY pos) AS cents_before,
       last(next_at ORDER BY pos) AS restocked_at, last(next_cents ORDER BY pos) AS cents_after
FROM numbered WHERE NOT available GROUP BY product_id, episode
"""


def restock_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per shop, the probability that an out-of-stock product is restocked within a given number of days."""
    return outlook.estimate_restock_probability(
        *read_tables(spark, data_dir, "captures", "products")
    )


RESTOCK_OUTLOOK_SQL = f"""
WITH ends AS (SELECT product_id, max(captured_at) AS last_at FROM captures GROUP BY 1), spells AS (
    SELECT {sql.host("url")} AS host, restocked_at,
           ceil((epoch_us(coalesce(restocked_at, last_at)) - epoch_us(sold_out_at)) / 86400e6)::BIGINT AS days
    FROM ({STOCKOUT_EPISODES_SQL}) JOIN ends USING (product_id) JOIN products p ON p.id = product_id
    WHERE cents_before IS NOT NULL
), lengths AS (
    SELECT host, days, (SELECT count(*) FROM spells o WHERE o.host = s.host AND o.days >= s.days) AS waiting,
           count(restocked_at) AS restocked
    FROM spells s GROUP BY 1, 2
)
SELECT *, 1 - product(1 - restocked / waiting) OVER (PARTITION BY host ORDER BY days) AS restocked_share FROM lengths
"""


def suggest_polling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a polling interval for each product based on its change rate."""
    return outlook.polling_intervals(read_table(spark, data_dir, "captures"))


SUGGEST_POLLING_INTERVALS_SQL = f"""
WITH {sql.LAGGED_CAPTURES_CTE}
SELECT product_id, count(*) AS polls,
       count(*) FILTER (price_cents != old_cents OR available != old_available) AS changes,
       (epoch_us(max(captured_at)) - epoch_us(min(previous_at))) / 1e6 / polls AS mean_gap_seconds,
       86400 * ln((polls + 0.5) / (polls - changes + 0.5)) / mean_gap_seconds AS changes_per_day,
       greatest(3600, 86400 / greatest(4 * changes_per_day, 1 / 7)) AS suggested_gap_seconds
FROM compared WHERE captured_at > previous_at GROUP BY 1
"""


def time_weighted_price_and_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's in-stock share and mean price, time-weighted to avoid bias from polling frequency."""
    return history.time_weighted_price_and_stock(
        read_table(spark, data_dir, "captures")
    )


TIME_WEIGHTED_PRICE_AND_STOCK_SQL = f"""
WITH timed AS (
    SELECT *, coalesce(epoch_us(lead(captured_at) OVER {sql.TIMELINE_WINDOW}) - epoch_us(captured_at), 0)::HUGEINT AS held
    FROM captures
)
SELECT product_id, sum(held) / 1e6 AS observed_seconds,
       sum(if(available, held, 0)) / nullif(sum(held), 0) AS in_stock_share,
       sum(held * price_cents) / nullif(sum(held), 0) AS mean_price_cents
FROM timed GROUP BY 1
"""


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one OHLC price bar per product and day, forward-filling days without captures."""
    return history.daily_price_bars(read_table(spark, data_dir, "captures"))


DAILY_PRICE_BARS_SQL = f"""
WITH bars AS (
    SELECT product_id, {sql.utc_day("captured_at")} AS day, first(price_cents ORDER BY captured_at, id) AS opening,
           max(price_cents) AS high, min(price_cents) AS low, last(price_cents ORDER BY captured_at, id) AS closing,
           last(available ORDER BY captured_at, id) AS available, count(*) AS n
    FROM captures GROUP BY 1, 2
), calendar AS (
    SELECT product_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS capture_day
    FROM bars GROUP BY 1
)
SELECT c.product_id, capture_day, if(day = capture_day, opening, closing) AS open_cents,
       if(day = capture_day, high, closing) AS high_cents, if(day = capture_day, low, closing) AS low_cents,
       closing AS close_cents, available, if(day = capture_day, n, 0) AS capture_count
FROM calendar c ASOF JOIN bars b ON c.product_id = b.product_id AND capture_day >= day
"""


def catalog_as_of(
    spark: SparkSession, data_dir: str, instants: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Return every product's price and availability as of each timestamp in ``instants``."""
    return history.catalog_as_of(
        *read_tables(spark, data_dir, "captures", "products"), instants
    )


CATALOG_AS_OF_SQL = f"""
SELECT as_of, product_id, name, c.id AS capture_id, captured_at, price_cents, c.currency, available
FROM unnest({[instant.isoformat() for instant in MONTH_STARTS]}::TIMESTAMPTZ[]) AS instants(as_of)
JOIN captures c ON captured_at <= as_of LEFT JOIN products p ON p.id = product_id
QUALIFY row_number() OVER (PARTITION BY as_of, product_id ORDER BY captured_at DESC, c.id DESC) = 1
"""


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each product's daily closing prices."""
    return history.price_trends(read_table(spark, data_dir, "captures"))


PRICE_TRENDS_SQL = f"""
WITH daily AS (
    SELECT product_id, currency, {sql.utc_day("captured_at")} - DATE '2025-01-01' AS day,
           last(price_cents ORDER BY captured_at, id) AS cents
    FROM captures WHERE price_cents > 0 GROUP BY 1, 2, 3
)
SELECT product_id, currency, count(*) AS day_count, regr_slope(cents, day) AS cents_per_day,
       regr_intercept(cents, day) + regr_slope(cents, day) * max(day) AS fitted_last_cents
FROM daily GROUP BY 1, 2 HAVING count(*) >= 2
"""


def shop_sale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which a shop held a sale."""
    return shops.detect_sale_days(*read_tables(spark, data_dir, "captures", "products"))


SHOP_SALE_DAYS_SQL = f"""
WITH {sql.LAGGED_CAPTURES_CTE}
SELECT {sql.host("url")} AS host, {sql.utc_day("captured_at")} AS sale_day, count(DISTINCT product_id) AS product_count,
       count(DISTINCT product_id) FILTER (price_cents < old_cents) AS reduced_count,
       reduced_count / product_count AS reduced_share
FROM compared JOIN products p ON p.id = product_id
GROUP BY 1, 2 HAVING reduced_count >= 3 AND 3 * reduced_count >= product_count
"""


def shop_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained weekly price index for each shop."""
    return shops.price_index(*read_tables(spark, data_dir, "captures", "products"))


SHOP_PRICE_INDEX_SQL = f"""
WITH weekly AS (
    SELECT product_id, currency, {sql.week_start("captured_at")} AS week_start,
           last(price_cents ORDER BY captured_at, id) AS cents
    FROM captures WHERE price_cents > 0 GROUP BY 1, 2, 3
), links AS (
    SELECT {sql.host("url")} AS host, w.currency, w.week_start, count(b.cents) AS matched_count,
           coalesce(geomean(w.cents / b.cents), 1) AS week_ratio
    FROM weekly w JOIN products p ON p.id = w.product_id
    LEFT JOIN weekly b ON b.product_id = w.product_id AND b.currency = w.currency AND b.week_start = w.week_start - 7
    GROUP BY 1, 2, 3
)
SELECT *, 100 * product(week_ratio) OVER (PARTITION BY host, currency ORDER BY week_start) AS price_index FROM links
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures with outlier prices, which are likely parsing errors."""
    return quality.detect_price_outliers(read_table(spark, data_dir, "captures"))


PRICE_OUTLIERS_SQL = """
WITH medians AS (
    SELECT product_id, list_sort(list(price_cents))[(count(*) + 1) // 2] AS median_cents
    FROM captures WHERE price_cents > 0 GROUP BY 1
)
SELECT id AS capture_id, product_id, captured_at, price_cents, median_cents,
       CASE WHEN price_cents <= 0 THEN 'non_positive' WHEN 10 * price_cents <= median_cents THEN 'too_low'
            WHEN price_cents >= 10 * median_cents THEN 'too_high' END AS reason
FROM captures LEFT JOIN medians USING (product_id) WHERE reason IS NOT NULL
"""


def overdue_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that are overdue for a capture, relative to their median capture interval."""
    return quality.find_overdue_products(read_table(spark, data_dir, "captures"))


OVERDUE_PRODUCTS_SQL = """
WITH gaps AS (
    SELECT *, epoch_us(captured_at) - epoch_us(lag(captured_at) OVER w) AS gap
    FROM (SELECT DISTINCT product_id, captured_at FROM captures)
    WINDOW w AS (PARTITION BY product_id ORDER BY captured_at)
), rhythms AS (
    SELECT product_id, max(captured_at) AS last_captured_at, list_sort(list(gap))[(count(*) + 1) // 2] AS usual,
           (SELECT epoch_us(max(captured_at)) FROM captures) - epoch_us(max(captured_at)) AS silent
    FROM gaps WHERE gap IS NOT NULL GROUP BY 1
)
SELECT product_id, last_captured_at, usual / 1e6 AS usual_gap_seconds, silent / 1e6 AS silent_seconds
FROM rhythms WHERE silent > 3 * usual
"""


def audit_tracker_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the catalogue and history for inconsistencies and out-of-order captures."""
    return quality.audit_tables(*read_tables(spark, data_dir, "products", "captures"))


AUDIT_TRACKER_TABLES_SQL = """
WITH latest AS (SELECT DISTINCT ON (product_id) * FROM captures ORDER BY captured_at DESC, id DESC),
late AS (SELECT * FROM captures QUALIFY captured_at < max(captured_at) OVER (PARTITION BY product_id ORDER BY id))
FROM (
    SELECT product_id, 'orphan_captures' AS issue, count(*) AS row_count
    FROM captures WHERE product_id NOT IN (SELECT id FROM products) GROUP BY 1
    UNION ALL SELECT id, 'no_captures', 1 FROM products WHERE id NOT IN (SELECT product_id FROM captures)
    UNION ALL SELECT p.id, 'stale_state', 1 FROM products p JOIN latest l ON p.id = product_id
        WHERE (last_price_cents, last_available, p.currency) != (price_cents, available, l.currency)
    UNION ALL SELECT product_id, 'same_instant', count(*) - count(DISTINCT captured_at) FROM captures GROUP BY 1
    UNION ALL SELECT product_id, 'late_captures', count(*) FROM late GROUP BY 1
    UNION ALL SELECT product_id, 'non_positive_price', count(*) FROM captures WHERE price_cents <= 0 GROUP BY 1
) WHERE row_count > 0
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per shop and currency."""
    return sketches.estimate_price_quantiles(read_table(spark, data_dir, "captures"))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products captured per day and per trailing week."""
    return sketches.estimate_distinct_products(read_table(spark, data_dir, "captures"))
