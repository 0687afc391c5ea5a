"""One record per person, households, and who gets a letter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.functions.money import TOTAL_TYPE
from benefactor.functions.records import classify_constituent
from benefactor.functions.tags import split_tags
from benefactor.functions.text import clean_text
from benefactor.operators import donations as donation_ops
from benefactor.operators import emails as email_ops
from benefactor.operators.graph import connected_components
from benefactor.operators.records import conform_columns, dedupe_keep_first
from benefactor.plans import common
from benefactor.plans.emails import addresses_of
from benefactor.sources.storage import Stages
from benefactor.sources.tables import read_table

NO_MAIL_TAG = "do not mail"
# Long forms of street words and the short forms they equal.
STREET_WORDS = {"street": "st", "avenue": "ave", "road": "rd"}
_BETWEEN = "\u0001"


def _key(kind: str, *parts: Column) -> Column:
    """One text for equal parts; null if a part is missing."""
    missing = F.lit(False)
    for part in parts:
        missing = missing | part.isNull()
    return F.when(~missing, F.concat_ws(_BETWEEN, F.lit(kind), *parts))


# -- duplicates ---------------------------------------------------------------------


def merge_duplicates(constituents: DataFrame, emails: DataFrame, donations: DataFrame) -> DataFrame:
    """Merge kept records that share an email address and have the same first and last name.

    Matches chain.  Each person or company, also one without duplicates, is one row under the
    smallest of its IDs (``merged_ids`` has all): of each field the first value there is in
    the order of the IDs, all email addresses, the lifetime total and the latest gift's time.
    Names are compared without case and extra white space; a record without both names
    matches nothing.
    """
    stages = Stages(constituents.sparkSession, "merged-people")
    kept = dedupe_keep_first(conform_columns(constituents)).where(F.col("patron_id").isNotNull())
    kept = stages.keep(kept, "kept")
    addresses = stages.keep(addresses_of(kept, email_ops.filter_valid_emails(emails)), "addresses")
    names = [F.regexp_replace(F.lower(c), r"(?U)\s+", " ") for c in ("first_name", "last_name")]
    named = kept.select("patron_id", _key("", *names).alias("name")).where(F.col("name").isNotNull())
    links = addresses.join(named, "patron_id").select("patron_id", F.concat_ws(_BETWEEN, "email", "name").alias("link"))
    person = stages.keep(connected_components(links, "patron_id", "link"), "people")
    records = kept.join(person, "patron_id", "left").withColumn("person", F.coalesce("component", "patron_id"))
    records = stages.keep(records.select("person", "patron_id", "first_name", "last_name", "company", "title"), "records")

    giving = donation_ops.giving_rollup(donation_ops.filter_paid(donations))
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("patron_id"))).alias(c) for c in ("first_name", "last_name", "company", "title")]
    merged = records.join(giving, "patron_id", "left").groupBy("person").agg(
        F.sort_array(F.collect_list("patron_id")).alias("merged_ids"),
        *first,
        F.sum("total").cast(TOTAL_TYPE).alias("total"),
        F.max("latest_ts").alias("latest_ts"),
    )
    found = addresses.join(records.select("patron_id", "person"), "patron_id")
    found = found.groupBy("person").agg(F.sort_array(F.collect_set("email")).alias("emails"))
    return merged.join(found, "person", "left").select(
        F.col("person").alias("patron_id"), "merged_ids", "first_name", "last_name", "company", "title",
        F.coalesce("emails", F.array().cast("array<string>")).alias("emails"), "total", "latest_ts",
    )


def merge_duplicate_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per person with all their email addresses and gifts."""
    return merge_duplicates(common.constituents(spark, data_dir), common.emails(spark, data_dir), common.donations(spark, data_dir))


# -- households -----------------------------------------------------------------------


def folded(value: Column) -> Column:
    """A cleaned value in lower case, with one space for all that is neither letter nor digit."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(value), r"[^\p{L}\p{N}]+", " ")), F.lit(""))


def folded_street(value: Column) -> Column:
    street = folded(value)
    for long, short in STREET_WORDS.items():
        street = F.regexp_replace(street, f"(?<![^ ]){long}(?![^ ])", short)
    return street


def current_addresses(addresses: DataFrame) -> DataFrame:
    """The last exported address of each ID, cleaned."""
    parts = ("street", "city", "postcode")
    cleaned = addresses.select(
        "source_row",
        clean_text(F.col("patron_id").cast("string")).alias("patron_id"),
        F.struct(*[clean_text(c).alias(c) for c in parts]).alias("address"),
    )
    latest = cleaned.where(F.col("patron_id").isNotNull()).groupBy("patron_id").agg(F.max_by("address", "source_row").alias("address"))
    return latest.select("patron_id", "address.*")


def people_with_addresses(constituents: DataFrame, addresses: DataFrame) -> DataFrame:
    """Kept records of persons with their current address and its folded parts."""
    kept = dedupe_keep_first(conform_columns(constituents)).where(F.col("patron_id").isNotNull())
    persons = kept.where(classify_constituent(F.col("first_name"), F.col("last_name"), F.col("company")) == "Person")
    return persons.select("patron_id", "first_name", "last_name").join(current_addresses(addresses), "patron_id").withColumns(
        {
            "street_key": folded_street(F.col("street")),
            "city_key": folded(F.col("city")),
            "postcode_key": folded(F.col("postcode")),
            "last_name_key": folded(F.col("last_name")),
        }
    )


def group_households(people: DataFrame) -> DataFrame:
    """(``patron_id``, ``component``) of people who share an address, or a last name and a street.

    Links chain.  A block of flats is a star around one member, never all pairs.
    """
    street, city = F.col("street_key"), F.col("city_key")
    links = F.array(_key("address", street, city, F.col("postcode_key")), _key("name", street, city, F.col("last_name_key")))
    return connected_components(people.select("patron_id", F.explode(links).alias("link")), "patron_id", "link")


def household_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every household of two or more."""
    stages = Stages(spark, "households")
    people = people_with_addresses(common.constituents(spark, data_dir), read_table(spark, data_dir, "constituent_addresses"))
    members = stages.keep(group_households(people), "members")
    sizes = stages.keep(members.groupBy("component").agg(F.count("*").alias("household_size")), "sizes")
    return members.join(sizes.where("household_size > 1"), "component").select(
        "patron_id", F.col("component").alias("household_id"), "household_size"
    )


def mailing_list(constituents: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per household that can be written to, with the names and address for the letter.

    Who declined mail in any exported row, later batches included, or has no name is not
    addressed, but still counts for the household's ID.  People without a street and a city are left out.
    """
    stages = Stages(constituents.sparkSession, "mailing-list")
    people = stages.keep(people_with_addresses(constituents, addresses), "people")
    people = people.where(F.col("street_key").isNotNull() & F.col("city_key").isNotNull())
    declined = constituents.where(F.exists(split_tags(F.col("tags")), lambda t: F.lower(t) == NO_MAIL_TAG))
    declined = declined.select(clean_text(F.col("patron_id").cast("string")).alias("patron_id"), F.lit(True).alias("declined"))
    members = people.join(group_households(people), "patron_id", "left").join(declined.distinct(), "patron_id", "left")
    name = F.nullif(F.concat_ws(" ", "first_name", "last_name"), F.lit(""))
    addressed = F.when(F.col("declined").isNull() & name.isNotNull(), F.struct("patron_id", name.alias("name"), "street", "city", "postcode"))
    households = members.groupBy(F.coalesce("component", "patron_id").alias("household_id")).agg(
        F.sort_array(F.collect_list(addressed)).alias("to")
    )
    return households.where(F.size("to") > 0).select(
        "household_id",
        F.col("to.patron_id").alias("patron_ids"),
        F.col("to.name").alias("names"),
        *[F.col("to")[0][part].alias(part) for part in ("street", "city", "postcode")],
    )


def household_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address list for a postal appeal: one letter per household."""
    return mailing_list(common.constituents(spark, data_dir), read_table(spark, data_dir, "constituent_addresses"))
