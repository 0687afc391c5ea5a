"""What a client checks before and after a migration: exports, gifts, statements."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from benefactor.functions.dates import parse_created_date
from benefactor.functions.email import normalize_email
from benefactor.functions.money import TOTAL_TYPE
from benefactor.functions.records import classify_constituent
from benefactor.functions.salutation import normalize_salutation
from benefactor.functions.text import clean_text
from benefactor.operators import donations as ops
from benefactor.operators.emails import filter_valid_emails, first_candidates, pick_emails
from benefactor.operators.records import conform_columns, dedupe_keep_first
from benefactor.operators.running import running_totals
from benefactor.plans import common
from benefactor.sources.storage import Stages
from benefactor.sources.tables import read_table

PROFILED_TABLES = ("constituents", "constituent_emails", "constituent_addresses", "donations")


def constituent_ids(constituents: DataFrame, stages: Stages) -> DataFrame:
    """Every distinct cleaned ID: those of the kept records."""
    ids = constituents.select(clean_text(F.col("patron_id").cast("string")).alias("patron_id"))
    return stages.keep(ids.where(F.col("patron_id").isNotNull()).distinct(), "ids")


# -- profile ----------------------------------------------------------------------


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing, padded, distinct and most frequent values of all text columns.

    Each table is scanned once: a row gives one value per column, and equal raw values
    are counted before any is cleaned.  A tie for the most frequent value goes to
    the smallest.  An empty table has a row for each column all the same.
    """
    spark = next(iter(tables.values())).sparkSession
    names, values = [], []
    for table, df in tables.items():
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        names += [(table, c) for c in columns]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns])
        values.append(df.select(F.lit(table).alias("table_name"), F.explode(cells).alias("v")).select("table_name", "v.*"))
    every = values[0]
    for more in values[1:]:
        every = every.unionByName(more)
    keys = ["table_name", "column_name"]
    raw = every.groupBy(*keys, "raw").agg(F.count("*").alias("n")).withColumn("value", clean_text("raw"))
    padded = F.when(F.col("value") != F.col("raw"), F.col("n")).otherwise(0)
    cleaned = raw.groupBy(*keys, "value").agg(F.sum("n").alias("n"), F.sum(padded).alias("padded"))
    first = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("less"), "value")))
    found = cleaned.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.sum("padded").alias("padded"),
        F.count("value").alias("distinct_values"),
        first.alias("top"),
    )
    zero = F.lit(0).cast("long")
    return spark.createDataFrame(names, "table_name string, column_name string").join(found, keys, "left").select(
        *keys,
        *[F.coalesce(c, zero).alias(c) for c in ("rows", "missing", "padded", "distinct_values")],
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.less"), zero).alias("top_rows"),
    )


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row per text column of the raw exports, to judge them before an import."""
    return profile_columns({name: read_table(spark, data_dir, name) for name in PROFILED_TABLES})


# -- reconciliation -----------------------------------------------------------------

OUTCOMES = ("not_paid", "no_amount", "no_id", "unknown_id", "imported")


def reconcile_donations(donations: DataFrame, constituents: DataFrame) -> DataFrame:
    """Rows and amounts of all exported gifts by what becomes of them, one of ``OUTCOMES`` each.

    ``repeat_rows`` and ``repeat_amount`` are the part due to rows delivered again.
    Copies are counted first, then gifts are added up by ID, and only then are the IDs
    looked up, so an ID with most of the gifts is one row in that join.
    """
    spark = donations.sparkSession
    stages = Stages(spark, "reconciliation")
    ids = constituent_ids(constituents, stages).withColumn("known", F.lit(True))
    rows = ops.parsed_donations(donations, F.coalesce(ops.is_paid(), F.lit(False)).alias("paid"))
    copies = rows.groupBy("source_row", "patron_id", "amount", "paid").agg(F.count("*").alias("n"))
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast(TOTAL_TYPE)
    no_amount = F.col("amount").isNull().alias("no_amount")
    by_id = copies.groupBy("patron_id", "paid", no_amount).agg(
        F.sum("n").alias("rows"),
        F.sum((amount * F.col("n")).cast(TOTAL_TYPE)).alias("amount"),
        F.sum(F.col("n") - 1).alias("repeat_rows"),
        F.sum((amount * (F.col("n") - 1)).cast(TOTAL_TYPE)).alias("repeat_amount"),
    )
    outcome = (
        F.when(~F.col("paid"), OUTCOMES[0])
        .when(F.col("no_amount"), OUTCOMES[1])
        .when(F.col("patron_id").isNull(), OUTCOMES[2])
        .when(F.col("known").isNull(), OUTCOMES[3])
        .otherwise(OUTCOMES[4])
    )
    sums = ("rows", "amount", "repeat_rows", "repeat_amount")
    found = by_id.join(ids, "patron_id", "left").groupBy(outcome.alias("outcome")).agg(*[F.sum(c).alias(c) for c in sums])
    kinds = {"rows": "long", "amount": TOTAL_TYPE, "repeat_rows": "long", "repeat_amount": TOTAL_TYPE}
    every = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string").join(found, "outcome", "left")
    return every.select("outcome", *[F.coalesce(c, F.lit(0)).cast(kinds[c]).alias(c) for c in sums])


def unexplained_amount(reconciled: DataFrame, lifetime_totals: DataFrame, ids: DataFrame):
    """The imported amount less what the import's lifetime totals of known IDs add up to."""
    imported = reconciled.where(F.col("outcome") == "imported").first()["amount"]
    used = lifetime_totals.join(ids, "patron_id", "left_semi").agg(F.sum("total").cast(TOTAL_TYPE)).first()[0]
    return imported - (used or 0)


def donation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported gift row and dollar by outcome; warns if the import's totals differ."""
    stages = Stages(spark, "reconciliation")
    gifts, constituents = common.donations(spark, data_dir), common.constituents(spark, data_dir)
    reconciled = stages.keep(reconcile_donations(gifts, constituents), "outcomes")
    difference = unexplained_amount(
        reconciled, ops.lifetime_total(ops.filter_paid(gifts)), constituent_ids(constituents, stages)
    )
    if difference:
        warnings.warn(f"imported gifts and the import's lifetime totals differ by {difference}", stacklevel=2)
    return reconciled


# -- statements ---------------------------------------------------------------------

STATEMENT_YEAR = 2024


def statement_lines(donations: DataFrame, constituents: DataFrame, year: int = STATEMENT_YEAR) -> DataFrame:
    """Each constituent's paid gifts of ``year``, numbered, with a running total.

    A gift delivered more than once is one line.  Gifts of unknown IDs are left out.
    """
    stages = Stages(donations.sparkSession, "statements")
    paid = ops.filter_paid(donations, clean_text("campaign").alias("campaign"))
    # Written before the join, so that a join on an ID with most of the gifts can be split.
    paid = paid.where((F.year("ts") == year) & F.col("amount").isNotNull()).dropDuplicates(["source_row"])
    lines = stages.keep(paid, "paid").join(constituent_ids(constituents, stages), "patron_id", "left_semi")
    numbered = running_totals(stages.keep(lines, "lines"), "patron_id", ["ts", "source_row"], "amount", stages)
    return numbered.select("patron_id", "line", F.to_date("ts").alias("gift_date"), "campaign", "amount", "running_total")


def giving_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end giving statements for 2024, a row per gift."""
    return statement_lines(common.donations(spark, data_dir), common.constituents(spark, data_dir))


# -- losses ---------------------------------------------------------------------------


def value_losses(constituents: DataFrame, emails: DataFrame) -> DataFrame:
    """(``patron_id``, ``field``, ``value``) of what the exports hold and the import leaves out.

    That is the company of a person, salutations, dates and addresses that can't be read, and
    valid email addresses beyond an ID's first two.  Each value is listed once.
    """
    stages = Stages(constituents.sparkSession, "value-losses")
    kept = stages.keep(dedupe_keep_first(conform_columns(constituents)).where(F.col("patron_id").isNotNull()), "kept")
    person = classify_constituent(F.col("first_name"), F.col("last_name"), F.col("company")) == "Person"
    unread = {
        "company": person,
        "salutation": normalize_salutation(F.col("salutation")).isNull(),
        "date_entered": parse_created_date(F.col("date_entered")).isNull(),
        "primary_email": normalize_email(F.col("primary_email")).isNull(),
    }
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.when(lost, F.col(f)).alias("value")) for f, lost in unread.items()])
    own = kept.select("patron_id", F.explode(fields).alias("v")).select("patron_id", "v.*").where(F.col("value").isNotNull())

    # Distinct addresses are written before the join, so that a join on an ID with very many can be split.
    text = clean_text("email")
    found = emails.select(clean_text(F.col("patron_id").cast("string")).alias("patron_id"), text.alias("text"), normalize_email(F.col("email")).alias("email"))
    found = found.where(F.col("patron_id").isNotNull() & F.col("text").isNotNull()).select(
        "patron_id", F.when(F.col("email").isNull(), "invalid_email").otherwise("email").alias("field"), F.coalesce("email", "text").alias("value")
    )
    found = stages.keep(found.distinct(), "addresses")
    candidates = first_candidates(filter_valid_emails(emails), 2)
    first, second = pick_emails(F.col("primary_email"), F.col("candidates"))
    used = kept.select("patron_id", "primary_email").join(candidates, "patron_id", "left")
    used = stages.keep(used.select("patron_id", F.array(first, second).alias("used")), "used")
    taken = F.exists("used", lambda e: F.coalesce(e == F.col("value"), F.lit(False)))
    others = found.join(used, "patron_id").where((F.col("field") == "invalid_email") | ~taken)
    return own.unionByName(others.drop("used"))


def import_value_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported value that the import table lacks, for the client's sign-off."""
    return value_losses(common.constituents(spark, data_dir), common.emails(spark, data_dir))
