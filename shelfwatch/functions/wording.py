"""User-facing text formatting for alerts, catalog lines, logs and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.dates import format_iso_timestamp, time_label
from shelfwatch.functions.money import format_euros
from shelfwatch.functions.text import slug

# Alert types and their message templates. The placeholders are product name, old value and new value.
PRICE_DROP = "price_drop"
PRICE_INCREASE = "price_increase"
AVAILABILITY_CHANGE = "availability_change"
_MESSAGES = {
    PRICE_DROP: "Bajada de precio para %s: %s -> %s",
    PRICE_INCREASE: "Subida de precio para %s: %s -> %s",
    AVAILABILITY_CHANGE: "Cambio de stock para %s: %s -> %s",
}

# Stock statuses as inline text and as report labels.
IN_STOCK = "disponible"
SOLD_OUT = "agotado"
IN_STOCK_LABEL = "Disponible"
SOLD_OUT_LABEL = "Agotado"

# Format strings for catalog lines and report names.
_CATALOG_LINE = "%s: %s | %s | %s | %s"
_PRODUCT_REPORT_NAME = "%s_%s"
_RUN_REPORT_NAME = "scrape_run_%s"

# Format strings for scrape log lines, and the error prefixes that precede a failed product's URL.
_START_LINE = "--- Captura %s | %s ---"
_CAPTURE_LINE = "[OK] %s | %s | %s | %s"
_ALERT_LINE = "  [ALERTA] %s"
_ERROR_LINE = "[ERROR] %s%s: %s"
_REPORT_LINE = "[REPORTE-RUN] %s"
_FETCH_ERROR_PREFIX = "Conexión fallida en "
_PROCESSING_ERROR_PREFIX = "No se pudo procesar "


def format_availability(available: Column) -> Column:
    """Format an availability flag as display text."""
    return F.when(available, IN_STOCK).otherwise(SOLD_OUT)


def flag_value(available: Column) -> Column:
    """Serialize an availability flag to the string stored in an alert's old and new values."""
    return F.when(available, "True").otherwise("False")


def format_alert_message(
    alert_type: str, name: str, old_value: str, new_value: str
) -> Column:
    """Build an alert message from the named columns. Returns null if the product name is null."""

    def format_value(col_name: str) -> Column:
        status = format_availability(F.col(col_name) == "True")
        price = format_euros(F.col(col_name).try_cast("bigint"))
        return F.when(F.col(alert_type) == AVAILABILITY_CHANGE, status).otherwise(price)

    template = F.create_map(
        *(F.lit(text) for pair in _MESSAGES.items() for text in pair)
    )[F.col(alert_type)]
    return F.when(
        F.isnotnull(name),
        F.printf(template, name, format_value(old_value), format_value(new_value)),
    )


def format_catalog_line(
    product_id: str, name: str, price: str, status: str, url: str
) -> Column:
    """Build a product's catalog line from the named columns."""
    return F.format_string(_CATALOG_LINE, product_id, name, price, status, url)


def format_start_line(iteration: str, started_at: str) -> Column:
    """Build the log header for a periodic run from the named columns."""
    return F.format_string(_START_LINE, iteration, format_iso_timestamp(started_at))


def format_report_line(started_at: str) -> Column:
    """Build the log line with a run's report name from the named start time column."""
    return F.format_string(_REPORT_LINE, format_run_report_name(started_at))


def format_capture_line(
    name: str, price_cents: str, available: str, url: str
) -> Column:
    """Build the log line for a stored capture from the named columns."""
    return F.format_string(
        _CAPTURE_LINE,
        name,
        format_euros(F.col(price_cents)),
        format_availability(F.col(available)),
        url,
    )


def format_alert_line(message: str) -> Column:
    """Build the log line for an alert from the named message column."""
    return F.format_string(_ALERT_LINE, message)


def format_error_line(stage: str, url: str, reason: str) -> Column:
    """Build the log line for a failure from the named columns."""
    prefix = F.when(F.col(stage) == "discover", "").when(
        F.col(reason) == "fetch_failed", _FETCH_ERROR_PREFIX
    )
    return F.format_string(
        _ERROR_LINE, prefix.otherwise(_PROCESSING_ERROR_PREFIX), url, reason
    )


def format_product_report_name(product_id: Column | str, name: Column | str) -> Column:
    """Build a product's report name, prefixed with the product id for uniqueness."""
    return F.format_string(_PRODUCT_REPORT_NAME, product_id, slug(name))


def format_run_report_name(started_at: Column | str) -> Column:
    """Build a run's report name. Runs that start in the same second get the same name."""
    return F.format_string(_RUN_REPORT_NAME, time_label(started_at))
