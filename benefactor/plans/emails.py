"""Email jobs: valid addresses, candidates, Email 1/2, domains and shared-address clusters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.functions.email import email_domain, normalize_email
from benefactor.functions.text import clean_text
from benefactor.operators import emails as ops
from benefactor.operators.graph import clusters
from benefactor.plans import common
from benefactor.plans.records import kept_records
from benefactor.sources.storage import Stages


def _valid(spark, data_dir):
    return ops.filter_valid_emails(common.emails(spark, data_dir))


def filter_valid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email rows whose address is valid after standardizing."""
    return _valid(spark, data_dir)


def collect_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ID's distinct valid addresses, sorted."""
    return ops.collect_emails(_valid(spark, data_dir))


def join_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept record's candidate list ([] when it has none)."""
    kept = kept_records(spark, data_dir).select("patron_id")
    lists = ops.collect_emails(_valid(spark, data_dir))
    return kept.join(lists, "patron_id", "left").select(
        "patron_id", F.coalesce("emails", F.array().cast("array<string>")).alias("candidates")
    )


def pick_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email 1 and Email 2 of each kept record."""
    kept = kept_records(spark, data_dir).select("patron_id", "primary_email")
    cands = ops.first_candidates(_valid(spark, data_dir), 2)
    joined = kept.join(cands, "patron_id", "left")
    e1, e2 = ops.pick_emails(F.col("primary_email"), F.col("candidates"))
    return joined.select("patron_id", e1.alias("email1"), e2.alias("email2"))


def all_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """(patron_id, email) of every valid address in either export."""
    from_emails = _valid(spark, data_dir).select("patron_id", "email")
    from_primary = common.constituents(spark, data_dir).select(
        clean_text(F.col("patron_id").cast("string")).alias("patron_id"),
        normalize_email(F.col("primary_email")).alias("email"),
    ).where(F.col("email").isNotNull())
    return from_emails.unionByName(from_primary)


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct addresses and owning IDs per email domain."""
    a = all_addresses(spark, data_dir).withColumn("domain", email_domain("email"))
    return a.groupBy("domain").agg(
        F.count_distinct("email").alias("addresses"), F.count_distinct("patron_id").alias("ids")
    )


def addresses_of(kept: DataFrame, valid_emails: DataFrame) -> DataFrame:
    """Distinct (patron_id, email) of the kept records, from both exports."""
    primary = kept.select("patron_id", normalize_email(F.col("primary_email")).alias("email"))
    more = valid_emails.select("patron_id", "email").join(kept.select("patron_id"), "patron_id", "left_semi")
    return primary.unionByName(more).where(F.col("email").isNotNull()).distinct()


def shared_email_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept records linked through shared addresses, as connected components."""
    kept = kept_records(spark, data_dir).where(F.col("patron_id").isNotNull()).select("patron_id", "primary_email")
    kept = Stages(spark, "shared-emails").keep(kept, "kept")
    return clusters(addresses_of(kept, _valid(spark, data_dir)), "patron_id", "email")


def domain_variants(domain) -> F.Column:
    """The domain and every string made by deleting one of its characters."""
    n = F.length(domain)
    deletions = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.concat(F.substring(domain, 1, i - 1), F.substring(domain, i + 1, 1 << 20)),
    )
    return F.array_union(F.array(domain), deletions)


def suggest_domain_fixes(
    domain_counts: DataFrame, min_share: float = 0.01, max_distance: int = 2
) -> DataFrame:
    """Rare domains with the closest common domain as suggested correction.

    A domain is common when it holds at least ``min_share`` of all distinct
    addresses.  Candidates are found by an equi-join on one-deletion
    variants (symmetric-delete neighbourhoods), so substitutions,
    insertions, deletions and swaps of adjacent letters meet without
    comparing every pair; the Levenshtein distance then checks them.  The
    nearest common domain wins, then the more frequent one, then by name.
    """
    total = domain_counts.agg(F.sum("addresses")).first()[0] or 0
    threshold = max(1, math.ceil(min_share * total))
    common = domain_counts.where(F.col("addresses") >= threshold).select(
        F.col("domain").alias("suggestion"),
        F.col("addresses").alias("suggestion_addresses"),
        F.explode(domain_variants(F.col("domain"))).alias("variant"),
    )
    rare = domain_counts.where(F.col("addresses") < threshold).select(
        "domain", "addresses", F.explode(domain_variants(F.col("domain"))).alias("variant")
    )
    candidates = (
        rare.join(common, "variant")
        .select("domain", "addresses", "suggestion", "suggestion_addresses")
        .distinct()
        .withColumn("distance", F.levenshtein("domain", "suggestion"))
        .where(F.col("distance") <= max_distance)
    )
    best = candidates.groupBy("domain", "addresses").agg(
        F.min_by(
            F.struct("suggestion", "distance", "suggestion_addresses"),
            F.struct("distance", (-F.col("suggestion_addresses")).alias("n"), "suggestion"),
        ).alias("b")
    )
    return best.select(
        "domain", "addresses", "b.suggestion", "b.distance", "b.suggestion_addresses"
    )


def email_domain_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely misspelt email domains with the common domain they probably mean."""
    return suggest_domain_fixes(email_domain_counts(spark, data_dir))
