"""Entity resolution queries that find catalogue entries for the same product, within and across shops."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import identity, matching, shops, similarity
from shelfwatch.queries import sql_parts as sql
from shelfwatch.sources.tables import read_table, read_tables


def product_url_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that are tracked more than once under variants of the same URL."""
    return identity.find_url_aliases(
        *read_tables(spark, data_dir, "products", "captures")
    )


PRODUCT_URL_ALIASES_SQL = f"""
WITH keyed AS (
    SELECT id AS product_id, url, {sql.bare_host("url")} || regexp_replace(url, '^https?://[^/]*', '') AS alias_key,
           (SELECT count(*) FROM captures c WHERE c.product_id = p.id) AS capture_count
    FROM products p WHERE url LIKE 'http://%' OR url LIKE 'https://%'
)
SELECT product_id, url, alias_key, min(product_id) OVER w AS main_product_id, capture_count,
       (sum(capture_count) OVER w)::BIGINT AS group_capture_count
FROM keyed WINDOW w AS (PARTITION BY alias_key) QUALIFY count(*) OVER w > 1
"""


def cross_shop_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices across shops for products with the same normalized name."""
    return shops.compare_prices(read_table(spark, data_dir, "products"))


CROSS_SHOP_PRICE_COMPARISON_SQL = f"""
SELECT name_key, currency, count(DISTINCT host) AS shop_count, count(*) AS product_count,
       min(last_price_cents) AS min_cents, max(last_price_cents) AS max_cents,
       first(id ORDER BY last_price_cents, id) AS cheapest_product_id,
       first(host ORDER BY last_price_cents, id) AS cheapest_host
FROM (SELECT *, {sql.name_key("name")} AS name_key, {sql.bare_host("url")} AS host FROM products)
WHERE last_available AND last_price_cents > 0 AND name_key != '' GROUP BY 1, 2 HAVING shop_count >= 2
"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components linked by a shared name or handle."""
    return identity.assign_identity_groups(read_table(spark, data_dir, "products"))


PRODUCT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE signs AS (
    SELECT id, 'name' AS kind, {sql.name_key("name")} AS value FROM products
    UNION ALL SELECT id, 'handle', handle FROM products
), links AS (
    SELECT a.id AS source, b.id AS target FROM signs a JOIN signs b USING (kind, value) WHERE value != ''
), reached AS (
    SELECT id AS product_id, id AS member FROM products
    UNION SELECT product_id, target FROM reached JOIN links ON source = member
)
SELECT product_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
"""


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate product names within each shop."""
    return similarity.find_near_duplicate_names(read_table(spark, data_dir, "products"))


NEAR_DUPLICATE_NAMES_SQL = f"""
WITH names AS (
    SELECT {sql.host("url")} AS host, {sql.name_key("name")} AS key, min(id) AS id FROM products GROUP BY 1, 2
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT host, id, substr(key, unnest(range(1, length(key) - 1)), 3) AS gram FROM names)
)
SELECT a.id AS product_id, b.id AS other_product_id, host, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b USING (host, gram) WHERE a.id < b.id
GROUP BY a.id, b.id, host, a.size, b.size HAVING similarity >= 0.8
"""


def match_products_across_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match listings of the same product across shops and return their prices and availability."""
    return matching.match_across_shops(
        *read_tables(spark, data_dir, "products", "captures")
    )
