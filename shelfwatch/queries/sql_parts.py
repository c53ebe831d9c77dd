"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

_WHITESPACE_PATTERN = r"[\s\pZ\x0b\x1c-\x1f\x85]"

TIMELINE_WINDOW = "(PARTITION BY product_id ORDER BY captured_at, id)"

LAGGED_CAPTURES_CTE = f"""compared AS (
    SELECT *, lag(captured_at) OVER w AS previous_at, lag(price_cents) OVER w AS old_cents,
           lag(available) OVER w AS old_available, lag(currency) OVER w AS old_currency
    FROM captures WINDOW w AS {TIMELINE_WINDOW}
)"""

ON_TIME_LAGGED_CAPTURES_CTE = f"""on_time AS (
    SELECT * FROM captures QUALIFY captured_at = max(captured_at) OVER (PARTITION BY product_id ORDER BY id)
), on_time_compared AS (
    SELECT *, lag(price_cents) OVER w AS old_cents, lag(available) OVER w AS old_available
    FROM on_time WINDOW w AS {TIMELINE_WINDOW}
)"""

DISTINCT_RESPONSES_CTE = """attempts AS (
    SELECT DISTINCT *, status IS NULL OR status BETWEEN 400 AND 599 AS failed FROM responses
)"""


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def name_key(name: str) -> str:
    """Return SQL that normalizes a name into a deduplication key.

    DuckDB has no case folding, so only the German and Greek special cases are handled.
    """
    return f"replace(replace(lower(trim(regexp_replace({name}, '{_WHITESPACE_PATTERN}+', ' ', 'g'))), 'ß', 'ss'), 'ς', 'σ')"


def slug(name: str) -> str:
    """Return SQL that slugifies a name for use in a report name."""
    sanitized = rf"regexp_replace(regexp_replace({name}, '{_WHITESPACE_PATTERN}', '_', 'g'), '[^\pL\pN_-]', '', 'g')"
    return f"coalesce(nullif(trim({sanitized}, '_'), ''), 'reporte')"


def fold_ascii(text: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def host(url: str) -> str:
    """Return SQL that extracts the lowercase host from a URL."""
    return f"lower(split_part({url}, '/', 3))"


def bare_host(url: str) -> str:
    """Return SQL that extracts the host from a URL, without ``www.`` or a default port."""
    return (
        rf"regexp_replace(regexp_replace({host(url)}, '^www\.', ''), ':(443|80)$', '')"
    )


def utc_day(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def week_start(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the Monday of its week, in UTC."""
    return f"CAST(date_trunc('week', {utc_day(timestamp)}) AS DATE)"


def format_euros(cents: str) -> str:
    """Return SQL that formats cents as a euro amount for display."""
    return f"printf('€%.2f', {cents} / 100)"


def select_alerts(lagged_captures: str) -> str:
    """Return a subquery that derives alerts from rows with ``old_cents`` and ``old_available`` columns.

    Each alert includes the prefix and suffix of its message.
    """
    return f"""(
        SELECT *, 0 AS alert_rank, if(price_cents < old_cents, 'price_drop', 'price_increase') AS alert_type,
               old_cents::VARCHAR AS old_value, price_cents::VARCHAR AS new_value,
               if(price_cents < old_cents, 'Bajada de precio para ', 'Subida de precio para ') AS opening,
               ': ' || {format_euros("old_cents")} || ' -> ' || {format_euros("price_cents")} AS closing
        FROM {lagged_captures} WHERE price_cents != old_cents
        UNION ALL
        SELECT *, 1, 'availability_change', if(available, 'False', 'True'), if(available, 'True', 'False'),
               'Cambio de stock para ', if(available, ': agotado -> disponible', ': disponible -> agotado')
        FROM {lagged_captures} WHERE available != old_available
    )"""


def product_reports(captures: str, products: str) -> str:
    """Return a query that selects the time series points for each product report."""
    return f"""
    SELECT c.id AS capture_id, product_id, p.id || '_' || {slug("p.name")} AS report_name,
           row_number() OVER w AS point_no, captured_at, price_cents / 100 AS price_eur, available::INT AS stock,
           lead(captured_at) OVER w AS valid_to
    FROM {captures} c JOIN {products} p ON p.id = product_id
    WINDOW w AS (PARTITION BY product_id ORDER BY captured_at, c.id)
    """


DEDUPED_SNAPSHOTS_CTE = f"""first_of_url AS (
    SELECT * FROM snapshots QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY snapshot_id) = 1
), kept AS (
    SELECT * FROM first_of_url
    QUALIFY row_number() OVER (PARTITION BY run_id, {name_key("name")} ORDER BY snapshot_id) = 1
)"""


def product_ids(snapshots: str) -> str:
    """Return a subquery that maps each URL in ``snapshots`` to an existing or new product ID."""
    return f"""(
        SELECT url, id IS NULL AS is_new, run_id AS first_run_id, snapshot_id AS first_snapshot_id,
               coalesce(id, (SELECT coalesce(max(id), 0) FROM products)
                            + row_number() OVER (PARTITION BY id IS NULL ORDER BY run_id, snapshot_id)) AS product_id
        FROM (SELECT DISTINCT ON (url) url, run_id, snapshot_id FROM {snapshots} ORDER BY run_id, snapshot_id)
        LEFT JOIN products USING (url)
    )"""
