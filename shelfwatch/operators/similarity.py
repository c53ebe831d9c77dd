"""An exact similarity join on product names using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

With tokens sorted by ascending frequency, two similar names must share a token in their prefixes. Candidate pairs
are therefore blocked on rare tokens only, so a common word never causes a cross join of a shop's catalogue.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import name_key, trigrams
from shelfwatch.functions.urls import extract_host
from shelfwatch.operators.slices import Slices, skew_join
from shelfwatch.sources.workspace import materialize

# Prevents floating-point error in the filters from dropping a pair that lies exactly on the threshold.
_EPSILON = 1e-9
# The self-join is quadratic per signature, so it uses much smaller slices than the default.
_BLOCK_ROWS = 2000


def sort_tokens_by_frequency(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialize each ``id`` with its ``tokens`` as (``frequency``, ``token``) structs, sorted rarest first."""
    keys = [*group_cols, "token"]
    occurrences = df.select("id", *group_cols, F.explode("tokens").alias("token"))
    occurrence_count = df.agg(F.sum(F.size("tokens"))).first()[0] or 0
    frequencies = occurrences.groupBy(*keys).agg(F.count("*").alias("frequency"))
    # Spark estimates the size of exploded rows from their source files and would broadcast them without the hint.
    sorted_tokens = (
        skew_join(
            occurrences,
            frequencies.hint("merge"),
            on=keys,
            spread_by="id",
            row_count=occurrence_count,
        )
        .groupBy("id", *group_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "token"))).alias("tokens")
        )
    )
    return materialize(sorted_tokens, "tokens")


def generate_candidate_pairs(
    sorted_tokens: DataFrame, signatures: DataFrame, pair_filter: Column | str = "true"
) -> DataFrame:
    """Pair rows of ``sorted_tokens`` that share a ``signature``, prefixing the larger id's columns with ``other_``.

    ``pair_filter`` is evaluated on both ``signatures`` rows inside the join, so rejected pairs are never emitted.
    """

    def add_other_prefix(df: DataFrame) -> DataFrame:
        return df.toDF(
            *(name if name == "signature" else f"other_{name}" for name in df.columns)
        )

    joined = Slices.of(signatures, ["signature"], ["id"], size=_BLOCK_ROWS).join(
        signatures, add_other_prefix(signatures)
    )
    pairs = (
        joined.filter("id < other_id")
        .filter(pair_filter)
        .select("id", "other_id")
        .distinct()
    )
    return pairs.join(sorted_tokens, "id").join(
        add_other_prefix(sorted_tokens), "other_id"
    )


def find_near_duplicate_names(
    products: DataFrame, threshold: float = 0.8, hot_token_threshold: int = 500
) -> DataFrame:
    """Return all pairs of distinct names within a shop whose trigram Jaccard similarity is at least ``threshold``.

    Equal names are deduplicated to their smallest product id. ``hot_token_threshold`` affects performance only.
    """
    names = products.groupBy(
        extract_host("url").alias("host"), name_key("name").alias("key")
    ).agg(F.min("id").alias("id"))
    sorted_tokens = sort_tokens_by_frequency(
        materialize(
            names.select("id", "host", trigrams("key").alias("tokens")), "names"
        ),
        ["host"],
    )

    # Each token flips one bit, so the bitmaps' Hamming distance is a lower bound on the number of differing tokens.
    bitmap = F.expr(
        "aggregate(tokens.token, 0L, (bits, token) -> bits ^ shiftleft(1L, pmod(hash(token), 64)))"
    )
    signatures = sorted_tokens.withColumns(
        {"size": F.size("tokens"), "bitmap": bitmap}
    ).select(
        "id",
        "size",
        "bitmap",
        F.inline(_prefix_signatures(threshold, hot_token_threshold)),
    )
    total_size = F.col("size") + F.col("other_size")
    min_overlap = total_size * (threshold / (1 + threshold)) - _EPSILON
    pair_filter = (F.least("remaining", "other_remaining") >= min_overlap) & (
        F.expr("bit_count(bitmap ^ other_bitmap)") <= total_size - 2 * min_overlap
    )
    return (
        generate_candidate_pairs(sorted_tokens, signatures, pair_filter)
        .withColumn(
            "shared", F.size(F.array_intersect("tokens.token", "other_tokens.token"))
        )
        .withColumn(
            "similarity",
            F.expr("shared / (size(tokens) + size(other_tokens) - shared)"),
        )
        .filter(
            (F.col("host") == F.col("other_host")) & (F.col("similarity") >= threshold)
        )
        .selectExpr(
            "id AS product_id", "other_id AS other_product_id", "host", "similarity"
        )
    )


def _prefix_signatures(threshold: float, hot_token_threshold: int) -> Column:
    """Build the signatures for each prefix token, with the number of tokens ``remaining`` from its position.

    A token found in more than ``hot_token_threshold`` names is split by pairing it with each possible second shared
    token. Names short enough to match on one token also keep the single-token signature.
    """
    size = F.col("size")
    min_overlap = F.ceil(size * threshold - _EPSILON).cast("int")
    prefix_length = size - min_overlap + 1

    def build_token_signatures(first: Column, index: Column) -> Column:
        def build_signature(second_token: Column) -> Column:
            signature = F.xxhash64("host", first.token, second_token)
            return F.struct(
                signature.alias("signature"), (size - index).alias("remaining")
            )

        is_hot = first.frequency > hot_token_threshold
        second_tokens = F.slice(
            "tokens", index + 2, F.when(is_hot, prefix_length - index).otherwise(0)
        ).token
        emit_single_token = ~is_hot | (min_overlap <= 1)
        return F.transform(
            F.when(emit_single_token, F.array_append(second_tokens, "")).otherwise(
                second_tokens
            ),
            build_signature,
        )

    return F.flatten(
        F.transform(F.slice("tokens", 1, prefix_length), build_token_signatures)
    )
