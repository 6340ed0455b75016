"""Find senders with nearly identical receiver sets, which suggests that one owner controls many wallets.

This is an exact set-similarity join based on the pigeonhole principle. If a match can miss at most s of a
set's receivers, it must fully contain one of any s + 1 disjoint groups of them. A group of several receivers
is selective even when each receiver is a hub. Sets are stored as rows, so they can be arbitrarily large.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from transferlens.runtime.scratch import materialize
from transferlens.scaling.joins import join_lookup, salted_join
from transferlens.scaling.ordering import with_running_total

MIN_RECEIVERS = 5
MIN_SIMILARITY = Fraction(7, 10)
ROWS_PER_SALT = 500

# Number of receivers in a group's signature (its lookup key). The least frequent receivers are used.
SIGNATURE_LENGTH = 8


def _sender_receiver_pairs(transfers: DataFrame) -> DataFrame:
    return (
        transfers.selectExpr("fromAddress AS address", "toAddress AS receiver")
        .dropna()
        .distinct()
    )


def _group_by_receiver_set(edges: DataFrame, min_receivers: int) -> DataFrame:
    """Group senders by receiver count and a 128-bit fingerprint of their receiver set."""
    fingerprint_columns = ["receiver_count", "left_half", "right_half"]
    senders = (
        edges.groupBy("address")
        .agg(
            expr("count(*) AS receiver_count"),
            expr("bit_xor(xxhash64(1, receiver)) AS left_half"),
            expr("bit_xor(xxhash64(2, receiver)) AS right_half"),
        )
        .where(col("receiver_count") >= min_receivers)
    )
    groups = senders.groupBy(*fingerprint_columns).agg(
        F.min("address").alias("family"), count("*").alias("family_size")
    )
    return join_lookup(senders, groups, fingerprint_columns).select(
        "address", "family", "family_size", "receiver_count"
    )


def find_identical_senders(
    transfers: DataFrame, min_receivers: int = MIN_RECEIVERS
) -> DataFrame:
    """Return senders with identical receiver sets, using each group's smallest address as its ``family``.

    Unlike a list of pairs, the output stays linear in the number of senders even for very large groups.
    """
    return _group_by_receiver_set(
        _sender_receiver_pairs(transfers), min_receivers
    ).where("family_size > 1")


def find_similar_senders(
    transfers: DataFrame,
    min_similarity: Fraction = MIN_SIMILARITY,
    min_receivers: int = MIN_RECEIVERS,
) -> DataFrame:
    """Return all sender pairs whose receiver sets have a Jaccard similarity of at least ``min_similarity``.

    Senders with identical sets are deduplicated to one representative and expanded into pairs at the end.
    """
    edges = materialize(_sender_receiver_pairs(transfers))
    members = materialize(_group_by_receiver_set(edges, min_receivers))
    representatives = members.where("address = family")
    entries = _rank_receivers_by_rarity(
        join_lookup(
            edges,
            representatives.selectExpr("address", "receiver_count AS size"),
            ["address"],
        )
    )

    similar_pairs = _overlaps(
        _generate_candidate_pairs(entries, min_similarity), entries
    ).where(
        f"shared * {min_similarity.denominator} >= combined * {min_similarity.numerator}"
    )
    identical_pairs = representatives.where("family_size > 1").selectExpr(
        "family AS small",
        "family AS large",
        "receiver_count AS shared",
        "receiver_count AS combined",
    )
    return _expand_to_member_pairs(similar_pairs.unionByName(identical_pairs), members)


def _rank_receivers_by_rarity(edges: DataFrame) -> DataFrame:
    """Rank each sender's shared receivers, least frequent first, as 0-based ``place``; ``shareable`` counts them."""
    frequencies = (
        edges.groupBy("receiver").agg(count("*").alias("senders")).where("senders > 1")
    )
    ranked = with_running_total(
        join_lookup(edges, frequencies, ["receiver"]),
        ["address"],
        ["senders", "receiver"],
        lit(1),
    )
    return materialize(
        ranked.selectExpr(
            "address",
            "size",
            "receiver",
            "running - 1 AS place",
            "group_total AS shareable",
        )
    )


def _generate_candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs in which the larger set contains a signature of the smaller and the sizes allow a match.

    Sets of sizes a <= b must share at least (a + b) * t / (1 + t) receivers.
    """
    num = threshold.numerator
    den = threshold.denominator
    min_overlap = f"(2 * size * {num} + {num + den - 1}) DIV {num + den}"
    padded_tokens = f"transform(sequence(1, {SIGNATURE_LENGTH}), n -> element_at(members, least(n, size(members))).token)"
    signatures = materialize(
        entries.withColumn("groups", expr(f"shareable - {min_overlap} + 1"))
        .where(f"place < groups * {SIGNATURE_LENGTH}")
        .groupBy("address", "size", "shareable", expr("place % groups"))
        .agg(
            expr(
                "sort_array(collect_list(struct(place, xxhash64(receiver) AS token))) AS members"
            )
        )
        .selectExpr(
            "address AS small",
            "size AS small_size",
            "shareable AS small_shareable",
            f"{padded_tokens} AS tokens",
        )
    )
    signature_matches = materialize(
        _holders(signatures, entries.where(f"shareable * {den} >= size * {num}"))
    )
    hashed_signatures = signatures.withColumn("signature", xxhash64("tokens"))
    return (
        salted_join(
            signature_matches, hashed_signatures, "signature", "large", ROWS_PER_SALT
        )
        .where("small_size < size OR (small_size = size AND small < large)")
        .where(
            f"least(small_shareable, shareable) * {num + den} >= (small_size + size) * {num}"
        )
        .selectExpr("small", "large", "small_size + size AS sizes")
        .distinct()
    )


def _holders(signatures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each distinct ``signature`` to the senders (``large``) that pay all of its receivers.

    Signatures are matched one receiver at a time and common prefixes are matched once, so a hub's
    senders join only the few distinct next receivers, which are even more frequent hubs.
    """
    sender_tokens = entries.selectExpr(
        "address AS large", "size", "shareable", "xxhash64(receiver) AS token"
    )

    def get_prefixes(length: int) -> DataFrame:
        return signatures.selectExpr(
            f"xxhash64(slice(tokens, 1, {length - 1})) AS so_far",
            f"tokens[{length - 1}] AS token",
            f"xxhash64(slice(tokens, 1, {length})) AS signature",
        ).distinct()

    matched = join_lookup(sender_tokens, get_prefixes(1), ["token"])
    for length in range(2, SIGNATURE_LENGTH + 1):
        extended = join_lookup(
            matched.selectExpr("large", "signature AS so_far"),
            get_prefixes(length),
            ["so_far"],
        )
        matched = join_lookup(extended, sender_tokens, ["large", "token"])
    return matched.select("signature", "large", "size", "shareable")


def _overlaps(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the exact intersection size (``shared``) and union size (``combined``) of each candidate pair."""
    candidate_receivers = join_lookup(
        candidates, entries.selectExpr("address AS small", "receiver"), ["small"]
    )
    return (
        join_lookup(
            candidate_receivers,
            entries.selectExpr("address AS large", "receiver"),
            ["large", "receiver"],
        )
        .groupBy("small", "large")
        .agg(expr("count(*) AS shared"), expr("max(sizes) - count(*) AS combined"))
    )


def _expand_to_member_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    left_members = join_lookup(
        members.selectExpr("family AS small", "address AS first"),
        group_pairs,
        ["small"],
    )
    right_members = members.selectExpr("family AS large", "address AS second")
    pairs = salted_join(right_members, left_members, "large", "second", ROWS_PER_SALT)
    return pairs.where("small != large OR first < second").selectExpr(
        "least(first, second) AS address_a",
        "greatest(first, second) AS address_b",
        "shared AS shared_receivers",
        "shared / combined AS similarity",
    )
