"""Match requests to their responses and summarize fetch outcomes.

A request is keyed by run and exact URL. Each of its responses is an attempt, and the last attempt determines
the outcome, even if an earlier one succeeded. Rows that share a ``response_id`` are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.urls import JSON_SUFFIX, PRODUCT_MARKER, extract_raw_host
from shelfwatch.operators.picks import last_per_key
from shelfwatch.operators.slices import Slices
from shelfwatch.sources.keys import Keys

UNKNOWN_SHOP = "unknown"
_ATTEMPT_ORDER = ("fetched_at", "response_id")
_HTTP_ERROR = "status >= 400 AND status <= 599"
_TOO_MANY_REQUESTS = 429


def is_http_error() -> Column:
    """Return whether an attempt has a 4xx or 5xx status, or null if the shop did not respond."""
    return F.expr(_HTTP_ERROR)


def is_successful() -> Column:
    """Return whether an attempt received a response with a non-error status."""
    return F.expr(f"status IS NOT NULL AND NOT ({_HTTP_ERROR})")


def get_last_attempts(responses: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the last attempt of each request. Select or parse first, because every input column is shuffled."""
    return last_per_key(
        responses, ["run_id", "request_url"], _ATTEMPT_ORDER, **aggregates
    )


def with_shop(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``shop_host`` to a DataFrame with few rows per run.

    Responses can arrive before their run is recorded, so unmatched rows get ``UNKNOWN_SHOP``.
    """
    return df.join(runs.select("run_id", "shop_host"), "run_id", "left").fillna(
        UNKNOWN_SHOP, ["shop_host"]
    )


def build_catalog_requests(runs: DataFrame, products: DataFrame) -> DataFrame:
    """Return the JSON URL of every known product in each run's shop."""
    product_urls = products.select(
        F.col("id").alias("product_id"),
        extract_raw_host("url").alias("shop_host"),
        F.concat("url", F.lit(JSON_SUFFIX)).alias("request_url"),
    )
    return (
        Slices.of(product_urls, ["shop_host"], ["product_id"])
        .join_many(
            product_urls, runs.select("run_id", "shop_host"), spread_other_by="run_id"
        )
        .select("run_id", "product_id", "request_url")
    )


def attach_catalog_responses(
    runs: DataFrame, products: DataFrame, responses: DataFrame
) -> DataFrame:
    """Apply ``attach_responses`` to ``build_catalog_requests``, pruning responses that cannot match at scan time."""
    candidates = Keys.of(runs, "run_id").prune(
        responses.filter(F.col("request_url").endswith(JSON_SUFFIX))
    )
    return attach_responses(build_catalog_requests(runs, products), candidates)


def attach_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each request to its last attempt and add its ``outcome``. The body is null unless the outcome is ``ok``."""
    masked = responses.withColumn(
        "body", F.when(is_successful(), F.coalesce("body", F.lit("")))
    )
    outcome = (
        F.when(F.isnull("response_id"), "missing")
        .when(F.isnull("status"), "no_connection")
        .when(is_http_error(), "http_error")
        .otherwise("ok")
    )
    return requests.join(
        get_last_attempts(masked), ["run_id", "request_url"], "left"
    ).select(
        *requests.columns,
        outcome.alias("outcome"),
        "response_id",
        "status",
        "fetched_at",
        "body",
    )


def summarize_fetch_health(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate request, retry and failure metrics per shop and document type."""
    attempts = responses.select(
        "run_id", "request_url", *_ATTEMPT_ORDER, "status"
    ).distinct()
    requests = get_last_attempts(
        attempts,
        attempts=F.count("*"),
        any_failed=F.bool_or(~is_successful()),
        throttled=F.count_if(F.col("status") == _TOO_MANY_REQUESTS),
    )
    url = F.col("request_url")
    kind = (
        F.when(url.endswith(JSON_SUFFIX), "json")
        .when(url.contains(".xml"), "sitemap")
        .when(url.contains(PRODUCT_MARKER), "page")
        .otherwise("listing")
    )
    counts = {
        "request_count": F.count("*"),
        "attempt_count": F.sum("attempts"),
        "failed_count": F.count_if(~is_successful()),
        "recovered_count": F.count_if(is_successful() & F.col("any_failed")),
        "throttled_count": F.sum("throttled"),
    }
    per_run = requests.groupBy("run_id", kind.alias("kind")).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        with_shop(per_run, runs)
        .groupBy("shop_host", "kind")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn("failure_rate", F.expr("failed_count / request_count"))
    )
