"""Fuzzy matching of listings for the same article across shops that name it differently.

A ``wording`` is a normalized name: its set of tokens, ignoring order, case, accents and punctuation.
Two wordings match when

1. they share at least one exact token;
2. every token of one appears in the other, allowing a one-character typo, so that a shop may add
   words such as "new season" but a different colour or size is a different article;
3. their shared tokens reach a minimum fraction of each wording's weight, using inverse document frequency (IDF); and
4. their typical prices are within a maximum ratio in a currency that both are sold in, if there is one.

An article is a connected component of wordings. Typo variants are computed once over the vocabulary, which
makes rule 2 an exact containment join. Frequent tokens are never dropped as stop words.

The token, wording and article tables all grow with the catalogue, so their joins use sort-merge hints. Spark estimates
their size from compressed files, even after an explode, and would otherwise build hundreds of megabytes of broadcasts
on the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.binding import let
from shelfwatch.functions.text import words
from shelfwatch.functions.urls import bare_host
from shelfwatch.operators.changes import TIME_ORDER
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.containment import find_containment_candidates
from shelfwatch.operators.similarity import sort_tokens_by_frequency
from shelfwatch.operators.slices import Slices, skew_join, overall_min
from shelfwatch.sources.workspace import materialize

# In a number or a shorter word, a one-character edit means a different quantity or size rather than a typo.
_MIN_TYPO_WORD_LENGTH = 3


def match_across_shops(
    products: DataFrame,
    captures: DataFrame,
    min_shared_weight: float = 0.4,
    max_price_ratio: float = 3.0,
) -> DataFrame:
    """Return the listings of articles sold by two or more shops, with the lowest available price per currency."""
    listings = _build_listings(products, captures)
    edges = _drop_price_conflicts(
        _find_similar_names(listings, min_shared_weight), listings, max_price_ratio
    )
    components = connected_components(edges).withColumnRenamed("node", "wording_id")
    clustered = skew_join(
        listings, components, on=["wording_id"], spread_by="id", how="left"
    )
    members = materialize(
        clustered.withColumn("component", F.coalesce("component", "wording_id")),
        "articles",
    )

    articles = (
        members.groupBy("component")
        .agg(
            F.min("id").alias("article_id"),
            F.count_distinct("host").alias("shop_count"),
        )
        .filter("shop_count >= 2")
    )
    matched_listings = skew_join(
        members, articles.hint("merge"), on=["component"], spread_by="id"
    )
    best_cents = overall_min(
        F.expr("if(available AND price_cents > 0, price_cents, NULL)")
    )
    return (
        Slices.of(members, ["component", "currency"], ["id"])
        .scan(matched_listings, best_cents=best_cents)
        .withColumnRenamed("id", "product_id")
        .select(
            *("article_id", "shop_count", "product_id", "host", "name"),
            *("currency", "price_cents", "available", "best_cents"),
        )
    )


def _build_listings(products: DataFrame, captures: DataFrame) -> DataFrame:
    """Enrich each product with its wording, its latest state from the catalogue or history, and its mean log price."""
    latest_captures = captures.groupBy(F.col("product_id").alias("id")).agg(
        F.max_by(
            F.struct("captured_at", "price_cents", "available", "currency"),
            F.struct(*TIME_ORDER),
        ).alias("seen")
    )
    mean_log_prices = captures.groupBy(F.col("product_id").alias("id"), "currency").agg(
        F.avg(F.ln("price_cents")).alias("usual")
    )
    catalogue_state_sql = "last_seen_at AS captured_at, last_price_cents AS price_cents, last_available AS available, currency"
    normalized = materialize(
        products.drop("handle").withColumn("wording", F.array_join(words("name"), " ")),
        "worded",
    )
    enriched = (
        normalized.join(latest_captures, "id", "left")
        .withColumn(
            "state",
            F.expr(
                f"if(seen.captured_at >= last_seen_at, seen, struct({catalogue_state_sql}))"
            ),
        )
        .select("id", bare_host("url").alias("host"), "name", "wording", "state.*")
        .join(mean_log_prices, ["id", "currency"], "left")
        .withColumn("usual", F.coalesce("usual", F.ln("price_cents")))
    )
    listings = Slices.of(normalized, ["wording"], ["id"]).scan(
        enriched, wording_id=overall_min("id")
    )
    return materialize(listings, "listings").filter("wording != ''")


def _find_similar_names(listings: DataFrame, min_shared_weight: float) -> DataFrame:
    wordings = listings.filter("id = wording_id").select(
        "id", F.split("wording", " ").alias("tokens")
    )
    wording_count = wordings.count()

    def idf_weight(tokens: Column | str) -> Column:
        return F.aggregate(
            tokens,
            F.lit(0.0),
            lambda acc, word: acc + F.log1p(wording_count / word.frequency) ** 2,
        )

    def is_match(shared: Column) -> Column:
        is_contained = (shared[0] == F.col("tokens")) | (
            shared[1] == F.col("other_tokens")
        )
        return (
            is_contained
            & (idf_weight(shared[0]) >= F.col("needed"))
            & (idf_weight(shared[1]) >= F.col("other_needed"))
        )

    sorted_tokens = sort_tokens_by_frequency(wordings)
    pairs = find_containment_candidates(
        sorted_tokens.selectExpr("id", "tokens.token AS tokens"),
        _with_typo_variants(sorted_tokens),
        screen=True,
    )
    pairs = pairs.filter(
        "id != other_id AND size(array_except(tokens, other_tokens)) = 0"
    ).select("id", "other_id")
    weighted = sorted_tokens.withColumn(
        "needed", min_shared_weight * idf_weight("tokens")
    ).hint("merge")
    shared_tokens = F.array(
        _fuzzy_intersect("tokens", "other_tokens"),
        _fuzzy_intersect("other_tokens", "tokens"),
    )
    return (
        skew_join(
            materialize(pairs, "contained"), weighted, on=["id"], spread_by="other_id"
        )
        .join(weighted.toDF("other_id", "other_tokens", "other_needed"), "other_id")
        .filter(
            F.arrays_overlap("tokens.token", "other_tokens.token")
            & let(shared_tokens, is_match)
        )
        .selectExpr("id AS left", "other_id AS right")
    )


def _with_typo_variants(sorted_tokens: DataFrame) -> DataFrame:
    """Expand each wording's ``tokens`` with their one-edit typo variants from the vocabulary, sorted rarest first."""
    occurrences = sorted_tokens.select(
        "id", F.explode("tokens").alias("word")
    ).withColumn("token", F.col("word.token"))
    # Words at edit distance 1 share a pattern, formed by replacing a character with a wildcard or inserting one.
    patterns_sql = """concat(transform(sequence(1, length(token)), place -> xxhash64(overlay(token, ' ', place, 1))),
                       transform(sequence(1, length(token) + 1), place -> xxhash64(overlay(token, ' ', place, 0))))"""
    vocabulary = (
        occurrences.drop("id")
        .filter(F.length("token") >= _MIN_TYPO_WORD_LENGTH - 1)
        .distinct()
    )
    patterns = vocabulary.withColumn("pattern", F.explode(F.expr(patterns_sql)))
    typo_variants = (
        patterns.select("token", "pattern")
        .join(patterns.select("word", "pattern").hint("merge"), "pattern")
        .filter(_is_typo(F.col("word.token"), F.col("token")))
        .groupBy("token")
        .agg(F.collect_set("word").alias("slips"))
    )
    expanded_tokens = F.array_append(F.coalesce("slips", F.array()), F.col("word"))
    return (
        skew_join(
            occurrences,
            typo_variants.hint("merge"),
            on=["token"],
            spread_by="id",
            how="left",
        )
        .groupBy("id")
        .agg(
            F.array_distinct(
                F.sort_array(F.flatten(F.collect_list(expanded_tokens))).token
            ).alias("tokens")
        )
    )


def _is_typo(word: Column, other: Column) -> Column:
    allows_typo = (
        F.greatest(F.length(word), F.length(other)) >= _MIN_TYPO_WORD_LENGTH
    ) & ~word.rlike(r"\A\p{N}")
    return (F.levenshtein(word, other, 1) == 1) & allows_typo


def _fuzzy_intersect(tokens: str, other_tokens: str) -> Column:
    def is_fuzzy_match(word: Column, other: Column) -> Column:
        return (word == other) | _is_typo(word, other)

    return F.filter(
        tokens,
        lambda word: F.exists(
            other_tokens, lambda other: is_fuzzy_match(word.token, other.token)
        ),
    )


def _drop_price_conflicts(
    edges: DataFrame, listings: DataFrame, max_price_ratio: float
) -> DataFrame:
    mean_log_prices = (
        listings.groupBy("wording_id", "currency").agg(F.avg("usual")).hint("merge")
    )
    return (
        edges.join(mean_log_prices.toDF("left", "currency", "left_level"), "left")
        .join(
            mean_log_prices.toDF("right", "currency", "right_level"),
            ["right", "currency"],
            "left",
        )
        .groupBy("left", "right")
        .agg(F.expr("coalesce(exp(min(abs(left_level - right_level))), 1) AS ratio"))
        .filter(F.col("ratio") <= max_price_ratio)
    )
