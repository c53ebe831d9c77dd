"""Explicit schemas for all tables. Nothing is inferred, so an empty or missing table still has a schema."""

PRODUCTS = """
    id bigint, url string, handle string, name string, currency string,
    last_price_cents bigint, last_available boolean, last_seen_at timestamp
"""
CAPTURES = """
    id bigint, product_id bigint, captured_at timestamp, price_cents bigint, available boolean,
    currency string, source_url string
"""

INPUT_TABLES = {
    "products": PRODUCTS,
    "captures": CAPTURES,
    "scrape_runs": """
        run_id bigint, shop_host string, started_at timestamp, all_products boolean, stop_on_error boolean,
        list_id bigint
    """,
    "url_lines": "line_id bigint, list_id bigint, from_file boolean, raw_line string",
    "responses": "response_id bigint, run_id bigint, request_url string, status int, body string, fetched_at timestamp",
    "snapshot_runs": "run_id bigint, shop_host string, started_at timestamp",
    "snapshots": """
        snapshot_id bigint, run_id bigint, url string, handle string, name string, price_cents bigint,
        currency string, available boolean, source_url string, captured_at timestamp
    """,
    "offers": "offer_id bigint, url string, price_json string, currency string, seen_at timestamp",
    "url_files": "file_id bigint, file_name string, file_text string",
    "report_terms": "term_id bigint, term string",
    "exchange_rates": "rate_id bigint, currency string, rate_day date, units_per_eur double",
}

# The extra columns record the product's URL, handle and name at capture time, and a scraped capture's position in
# its run. They are null in imported history.
STORED_CAPTURES = f"{CAPTURES}, run_id bigint, url string, handle string, name string, input_pos bigint, link_pos int"

STORE_TABLES = {
    "products": PRODUCTS,
    "captures": STORED_CAPTURES,
    "archived_captures": STORED_CAPTURES,
    "alerts": """
        id bigint, capture_id bigint, product_id bigint, run_id bigint, created_at timestamp,
        alert_type string, old_value string, new_value string, message string
    """,
    # The latest capture per product, so that storing a run does not require scanning the history.
    "latest_captures": "product_id bigint, captured_at timestamp, id bigint, price_cents bigint, available boolean",
    "errors": "run_id bigint, input_pos bigint, link_pos int, url string, stage string, reason string",
    # Runs that have already been ingested. Scrape runs and snapshot runs have independent ID sequences.
    "scrape_outcomes": """
        run_id bigint, status string, capture_count bigint, name_duplicates bigint, error_count bigint,
        skipped_count bigint, first_error_url string, report_made boolean, abort_reason string,
        offending_input string, started_at timestamp, iteration bigint, store_version bigint
    """,
    # The number of scrapes per shop and URL list, or per shop for whole-shop runs.
    "scrape_series": "series string, iterations bigint",
    "snapshot_outcomes": "run_id bigint, capture_count bigint",
}

PRODUCT_REPORTS = """
    report_name string, title string, product_id bigint, point_no bigint, capture_id bigint,
    captured_at timestamp, price_eur double, stock int, valid_to timestamp
"""
RUN_REPORTS = """
    run_id bigint, report_name string, product_count bigint, in_stock bigint, sold_out bigint,
    mean_price_eur double,
    stock_split array<struct<status: string, product_count: bigint, percentage: double>>,
    top_prices array<struct<pos: int, name: string, price_eur: double>>
"""

LIVE_ALERT_TABLES = {
    "alerts": """
        capture_id bigint, alert_type string, product_id bigint, created_at timestamp, old_value string,
        new_value string
    """,
    "latest_captures": STORE_TABLES["latest_captures"],
}
RECORD_LOW_TABLES = {
    "record_lows": """
        capture_id bigint, product_id bigint, captured_at timestamp, currency string, old_low_cents bigint,
        price_cents bigint
    """,
    "lowest_prices": "product_id bigint, currency string, low_cents bigint",
}
LIVE_CATALOG = """
    url string, handle string, name string, currency string, last_price_cents bigint, last_available boolean,
    first_seen_at timestamp, last_seen_at timestamp
"""
FETCH_WINDOW_TABLES = {
    "counted_responses": "response_id bigint, run_id bigint, status int, fetched_at timestamp",
    # Incremental counts from each batch, by run and hour.
    "run_hours": """
        run_id bigint, hour_start timestamp, attempt_count bigint, no_connection_count bigint, http_error_count bigint
    """,
}
POLLING_BURSTS = """
    host string, period_start timestamp, started_at timestamp, ended_at timestamp, capture_count bigint,
    sold_out_count bigint
"""
