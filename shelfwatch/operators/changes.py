"""Detect price and stock changes between a product's captures and generate alerts for them.

Each capture is compared with the previous one, regardless of the time between them. There is no threshold,
currency is ignored, and a product's first capture generates no alerts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.wording import (
    AVAILABILITY_CHANGE,
    PRICE_DROP,
    PRICE_INCREASE,
    format_alert_message,
    flag_value,
)
from shelfwatch.operators.picks import last_per_key
from shelfwatch.operators.slices import (
    Slices,
    SlicedWindowFunction,
    next_value,
    max_before,
    min_after,
    position,
    previous,
)

# Ids increase in ingestion order, which differs from event-time order for late-arriving captures.
TIME_ORDER = ("captured_at", "id")
_STATE_COLUMNS = (*TIME_ORDER, "price_cents", "available")


def slice_by_product_and_time(captures: DataFrame) -> Slices:
    """Slice materialized captures by product and time, for window scans over product history."""
    return Slices.of(captures, ["product_id"], TIME_ORDER)


def latest_captures(captures: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the timestamp, id, price and availability of each product's latest capture."""
    return last_per_key(
        captures.select("product_id", *_STATE_COLUMNS, *extra_columns),
        ["product_id"],
        TIME_ORDER,
    )


def update_latest_captures(latest: DataFrame, captures: DataFrame) -> DataFrame:
    """Merge new captures into a ``latest_captures`` result, keeping the latest row per product."""
    return latest_captures(latest.unionByName(captures.select(*latest.columns)))


def with_previous(
    captures: DataFrame,
    slices: Slices | None = None,
    **window_fns: SlicedWindowFunction
) -> DataFrame:
    """Add lag columns from the previous capture in event-time order. Unused columns are never computed."""
    return (slices or slice_by_product_and_time(captures)).scan(
        captures,
        previous_id=previous("id"),
        previous_at=previous("captured_at"),
        previous_cents=previous("price_cents"),
        previous_available=previous("available"),
        previous_currency=previous("currency"),
        **window_fns,
    )


def with_known_state(
    captures: DataFrame, prior_state: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Add ``known``: the product's latest capture as of the time each row was ingested.

    ``prior_state`` holds these products' ``latest_captures`` from before any of ``captures`` were ingested.
    """
    slices = Slices.of(captures, ["product_id"], ["id"], row_count)
    scanned = slices.scan(
        slices.label(captures), known=max_before(F.struct(*_STATE_COLUMNS))
    )
    joined = slices.join(
        scanned,
        prior_state.select("product_id", F.struct(*_STATE_COLUMNS).alias("stored")),
        "left",
    )
    return joined.select(
        *captures.columns, F.greatest("known", "stored").alias("known")
    )


def generate_alerts(
    captures: DataFrame, old_cents_col: str, old_available_col: str
) -> DataFrame:
    """Compare each capture with an earlier state and return one row per alert.

    ``alert_rank`` orders price alerts before stock alerts.
    """
    return (
        captures.filter(
            (F.col("price_cents") != F.col(old_cents_col))
            | (F.col("available") != F.col(old_available_col))
        )
        .select(
            "*",
            F.posexplode(_build_alerts_column(old_cents_col, old_available_col)).alias(
                "alert_rank", "alert"
            ),
        )
        .filter(F.col("alert").isNotNull())
        .selectExpr("*", "alert.*", "id AS capture_id", "captured_at AS created_at")
    )


def _build_alerts_column(old_cents_col: str, old_available_col: str) -> Column:
    """Build an array of a capture's price alert and stock alert, each null if the value is unchanged."""

    def build_alert(
        alert_type: Column,
        old: Column,
        new: Column,
        formatter: Callable[[Column], Column],
    ) -> Column:
        fields = (
            alert_type.alias("alert_type"),
            formatter(old).alias("old_value"),
            formatter(new).alias("new_value"),
        )
        return F.when(old != new, F.struct(*fields))

    price_alert_type = F.when(
        F.col("price_cents") < F.col(old_cents_col), PRICE_DROP
    ).otherwise(PRICE_INCREASE)
    return F.array(
        build_alert(
            price_alert_type,
            F.col(old_cents_col),
            F.col("price_cents"),
            lambda cents: cents.cast("string"),
        ),
        build_alert(
            F.lit(AVAILABILITY_CHANGE),
            F.col(old_available_col),
            F.col("available"),
            flag_value,
        ),
    )


def detect_price_drops(captures: DataFrame) -> DataFrame:
    """Return captures priced lower than the previous capture."""
    return _price_changes(captures).filter("new_cents < old_cents")


def detect_price_increases(captures: DataFrame) -> DataFrame:
    """Return captures priced higher than the previous capture."""
    return _price_changes(captures).filter("new_cents > old_cents")


def _price_changes(captures: DataFrame) -> DataFrame:
    return with_previous(captures).selectExpr(
        "id AS capture_id",
        "product_id",
        "captured_at AS created_at",
        "previous_at",
        "previous_cents AS old_cents",
        "price_cents AS new_cents",
    )


def detect_availability_changes(captures: DataFrame) -> DataFrame:
    """Return captures where a product went out of stock or was restocked."""
    return (
        with_previous(captures)
        .filter("available != previous_available")
        .selectExpr(
            "id AS capture_id",
            "product_id",
            "captured_at AS created_at",
            "previous_at",
            "available AS now_available",
        )
    )


def detect_price_blips(captures: DataFrame) -> DataFrame:
    """Return price changes that revert at the next capture. Each generates two alerts and may be a scraping error."""
    return (
        with_previous(
            captures,
            next_cents=next_value("price_cents"),
            next_at=next_value("captured_at"),
        )
        .filter("price_cents != previous_cents AND next_cents = previous_cents")
        .selectExpr(
            "id AS capture_id",
            "product_id",
            "captured_at",
            "next_at AS reverted_at",
            "previous_cents AS usual_cents",
            "price_cents AS blip_cents",
        )
    )


def build_alert_feed(captures: DataFrame, products: DataFrame) -> DataFrame:
    """Return all historical alerts, numbered per product, with messages that use the product's current name."""
    slices = slice_by_product_and_time(captures)
    alerts = generate_alerts(
        with_previous(slices.label(captures), slices),
        "previous_cents",
        "previous_available",
    )
    unused_columns = (
        "currency",
        "source_url",
        "name",
        "alert",
        "previous_id",
        "previous_at",
        "previous_currency",
    )
    numbered = slices.then_by("alert_rank").scan(
        slices.settle(alerts.drop(*unused_columns)), alert_no=position()
    )
    return slices.join(
        numbered, products.selectExpr("id AS product_id", "name"), "left"
    ).select(
        "capture_id",
        "alert_type",
        "product_id",
        "alert_no",
        "created_at",
        "old_value",
        "new_value",
        format_alert_message("alert_type", "name", "old_value", "new_value").alias(
            "message"
        ),
    )


def generate_live_alerts(captures: DataFrame, prior_state: DataFrame) -> DataFrame:
    """Generate alerts for captures ingested after ``prior_state``, skipping late-arriving and duplicate captures."""
    newer_captures = with_known_state(captures, prior_state).filter(
        F.struct(*_STATE_COLUMNS) > F.col("known")
    )
    return generate_alerts(
        newer_captures, "known.price_cents", "known.available"
    ).select(
        "capture_id", "alert_type", "product_id", "created_at", "old_value", "new_value"
    )


def compute_alert_corrections(captures: DataFrame) -> DataFrame:
    """Return the alerts to retract from or add to the live feed once late captures are put in event-time order.

    The live and corrected alerts are computed on the same capture row, which avoids joining the two feeds.
    """
    slices = slice_by_product_and_time(captures)
    scanned = slices.scan(slices.label(captures), least_later_id=min_after("id"))
    is_on_time = F.expr("least_later_id IS NULL OR least_later_id > id")
    with_states = with_previous(
        scanned, slices, known=max_before(F.when(is_on_time, F.struct(*_STATE_COLUMNS)))
    )
    affected = with_states.filter(
        ~is_on_time | F.expr("NOT known.id <=> previous_id")
    ).withColumns(
        {
            "live": F.when(
                is_on_time, _build_alerts_column("known.price_cents", "known.available")
            ).otherwise(F.array()),
            "correct": _build_alerts_column("previous_cents", "previous_available"),
        }
    )
    return (
        affected.selectExpr(
            "id AS capture_id",
            "product_id",
            "array_except(live, correct) AS retract",
            "array_except(correct, live) AS add",
        )
        .unpivot(["capture_id", "product_id"], ["retract", "add"], "repair", "alerts")
        .select("*", F.inline(F.array_compact("alerts")))
        .select(
            "capture_id", "alert_type", "repair", "product_id", "old_value", "new_value"
        )
    )
