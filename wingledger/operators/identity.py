"""Entity resolution for member IDs and partner names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingledger.operators.components import component_roots
from wingledger.operators.frames import total, union
from wingledger.operators.similarity import match_similar_names
from wingledger.operators.skew import skew_join, skew_join_many_to_many
from wingledger.sources.scratch import materialize


def _identities(members: DataFrame) -> DataFrame:
    return members.select("member_id", "dob", F.lower("member_name").alias("name"))


def link_accounts(valid_df: DataFrame) -> DataFrame:
    """Transitively link member IDs that share a name and birth date.

    ``person_id`` is the minimum ID in the connected component. Each ID is linked only to the minimum ID with
    the same name and birth date, so a group of n IDs produces n edges rather than n squared.
    """
    identities = materialize(_identities(valid_df).distinct())
    with_dob = identities.filter(F.col("dob").isNotNull())
    groups = with_dob.groupBy("dob", "name").agg(
        F.min("member_id").alias("least"), F.count("*").alias("ids")
    )
    duplicate_groups = groups.filter(F.col("ids") > 1).drop("ids")
    roots = component_roots(
        skew_join(with_dob, duplicate_groups, ["dob", "name"]), "member_id", "least"
    )

    self_links = identities.select("member_id", F.col("member_id").alias("person_id"))
    root_links = roots.select(
        F.col("node").alias("member_id"), F.col("root").alias("person_id")
    )
    person_ids = (
        union([self_links, root_links])
        .groupBy("member_id")
        .agg(F.min("person_id").alias("person_id"))
    )
    account_counts = root_links.groupBy("person_id").agg(
        (F.count("*") + 1).alias("accounts")
    )
    return skew_join(person_ids, account_counts, ["person_id"], "left").select(
        "member_id", "person_id", F.coalesce("accounts", F.lit(1)).alias("accounts")
    )


def probable_duplicates(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Fuzzy-match new members in ``incoming`` against stored members to find probable duplicates.

    A match has the same birth date and an edit distance of at most 2 between the lowercased names. Distinct
    names are matched first, so a name shared by many members is compared only once.
    """
    new_members = incoming.filter(F.col("dob").isNotNull()).join(
        stored.select("member_id"), "member_id", "left_anti"
    )
    new_identities = materialize(_identities(new_members))
    stored_identities = _identities(stored)
    name_matches = materialize(
        match_similar_names(new_identities, stored_identities, block="dob")
    )

    def prefix_columns(members: DataFrame, prefix: str) -> DataFrame:
        return members.withColumnsRenamed(
            {"member_id": f"{prefix}_member_id", "name": f"{prefix}_name"}
        )

    with_new_ids = skew_join_many_to_many(
        name_matches, prefix_columns(new_identities, "new"), ["dob", "new_name"]
    )
    pairs = skew_join_many_to_many(
        with_new_ids,
        prefix_columns(stored_identities, "stored"),
        ["dob", "stored_name"],
    )
    return pairs.select(
        "new_member_id", "stored_member_id", F.col("distance").alias("name_distance")
    )


def orphan_owners(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Match orphan member IDs in the fact table to known members, with each orphan's row count and total miles.

    Sources pad IDs, prefix them with letters and strip leading zeros, so IDs are matched on their numeric
    part. A numeric part shared by several members is ambiguous and produces no match.
    """
    digits = F.regexp_extract(
        "member_id", r"\A[\p{L}\p{Z}\s#-]*+0*([0-9]+)[\p{Z}\s]*+\z", 1
    )
    numeric_id = F.nullif(digits, F.lit("")).alias("number")
    member_lookup = members.groupBy(numeric_id).agg(
        F.min("member_id").alias("owner"), F.count("*").alias("members")
    )
    member_totals = fact.groupBy("member_id").agg(
        F.count("*").alias("rows"), total("miles_redeemed").alias("miles")
    )
    orphans = member_totals.join(members, "member_id", "left_anti").select(
        "*", numeric_id
    )
    return skew_join(
        orphans, member_lookup.filter(F.col("members") == 1), ["number"]
    ).select(
        F.col("member_id").alias("orphan_member_id"),
        F.col("owner").alias("member_id"),
        F.col("rows").alias("orphan_rows"),
        F.col("miles").alias("orphan_miles"),
    )


def partner_spellings(fact: DataFrame) -> DataFrame:
    """Map each partner name to its most frequent spelling, so that statements can be merged.

    Spellings are grouped if they differ only in case, whitespace and punctuation. Ties go to the first
    spelling in code point order.
    """
    normalised_name = F.lower(F.regexp_replace("partner", r"[\p{Z}\p{P}\s]+", ""))
    counts = fact.groupBy("partner").agg(F.count("*").alias("row_count"))
    spellings = materialize(counts.withColumn("letters", normalised_name)).filter(
        F.col("letters") != ""
    )
    most_frequent = F.min(F.struct(-F.col("row_count"), "partner"))["partner"]
    canonical_names = spellings.groupBy("letters").agg(
        most_frequent.alias("usual_spelling")
    )
    return skew_join(spellings, canonical_names, ["letters"]).select(
        "partner", "usual_spelling", "row_count"
    )
