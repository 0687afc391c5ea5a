"""Learned and fuzzy jobs: donor lapse scores and duplicate persons.

``donor_lapse_model`` scores how likely each donor is to give again in the
year after a cutoff.  Features are computed from paid gifts dated before a
cutoff; the model is trained one year earlier (features before cutoff - 1
year, label: gave in the following year), so nothing dated on or after the
scoring cutoff informs a score.  Training and scoring are distributed
(Spark ML logistic regression over assembled feature vectors).

``fuzzy_duplicate_persons`` links person records under different IDs that
have near names and share one more piece of evidence (an address, an
address's local part, or the creation date).  Names are near when they are
equal but for one letter (see ``near_names``).  Records sharing a blocking key
are linked through the key (not pairwise), and clusters are the connected
components of those links.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.functions.dates import parse_created_date
from benefactor.functions.email import normalize_email
from benefactor.functions.text import clean_text
from benefactor.operators import donations as ops
from benefactor.operators import emails as email_ops
from benefactor.operators.graph import clusters
from benefactor.operators.records import with_type_and_masks
from benefactor.plans import common
from benefactor.plans.records import kept_records
from benefactor.sources.storage import Stages

SCORE_CUTOFF = dt.datetime(2024, 1, 1)

FEATURES = (
    "recency_days",
    "tenure_days",
    "log_gifts",
    "active_years",
    "gave_last_year",
    "log_gifts_last_year",
    "log_total",
    "gave_two_years_ago",
    "has_email",
)


def yearly_giving(paid: DataFrame, *cutoffs: dt.datetime) -> DataFrame:
    """Dated paid gifts summed up per ID and year; a year with a cutoff inside is split there."""
    passed = [(F.col("ts") >= F.lit(c).cast("timestamp_ntz")).alias(f"after_{i}") for i, c in enumerate(cutoffs)]
    dated = paid.where(F.col("patron_id").isNotNull() & F.col("ts").isNotNull())
    return dated.groupBy("patron_id", F.year("ts").alias("year"), *passed).agg(
        F.max("ts").alias("last_ts"),
        F.min("ts").alias("first_ts"),
        F.count(F.lit(1)).alias("gifts"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("total"),
    ).drop(*[f"after_{i}" for i in range(len(cutoffs))])


def giving_features(paid: DataFrame, has_email: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """One row per ID with a dated paid gift before ``cutoff``: model features."""
    return yearly_features(yearly_giving(paid, cutoff), has_email, cutoff)


def yearly_features(yearly: DataFrame, has_email: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``giving_features`` from gifts that ``yearly_giving`` summed up with this cutoff."""
    c = F.lit(cutoff).cast("timestamp_ntz")
    last_year = cutoff.year - 1
    agg = yearly.where(F.col("last_ts") < c).groupBy("patron_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.min("first_ts").alias("first_ts"),
        F.sum("gifts").alias("gifts"),
        F.size(F.collect_set("year")).alias("active_years"),
        F.sum(F.when(F.col("year") == last_year, F.col("gifts")).otherwise(0)).alias("gifts_last_year"),
        F.sum(F.when(F.col("year") == last_year - 1, F.col("gifts")).otherwise(0)).alias("gifts_two_years_ago"),
        F.sum("total").cast("double").alias("total"),
    )
    feats = agg.join(has_email, "patron_id", "left").select(
        "patron_id",
        F.datediff(c.cast("date"), F.col("last_ts").cast("date")).cast("double").alias("recency_days"),
        F.datediff(c.cast("date"), F.col("first_ts").cast("date")).cast("double").alias("tenure_days"),
        F.log1p("gifts").alias("log_gifts"),
        F.col("active_years").cast("double").alias("active_years"),
        (F.col("gifts_last_year") > 0).cast("double").alias("gave_last_year"),
        F.log1p("gifts_last_year").alias("log_gifts_last_year"),
        F.log1p(F.coalesce("total", F.lit(0.0))).alias("log_total"),
        (F.col("gifts_two_years_ago") > 0).cast("double").alias("gave_two_years_ago"),
        F.coalesce(F.col("has_email"), F.lit(0.0)).alias("has_email"),
    )
    return feats


def gave_in_year(paid: DataFrame, year: int) -> DataFrame:
    return (
        paid.where(F.col("patron_id").isNotNull() & (F.year("ts") == year))
        .select("patron_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )


def lapse_scores(paid: DataFrame, has_email: DataFrame, cutoff: dt.datetime = SCORE_CUTOFF) -> DataFrame:
    """(patron_id, score): probability of a paid gift in the year starting at ``cutoff``.

    Gifts are parsed and summed up per year once; fitting reads the finished features.
    """
    stages = Stages(paid.sparkSession, "lapse-model")
    train_cutoff = cutoff.replace(year=cutoff.year - 1)
    yearly = stages.keep(yearly_giving(paid, train_cutoff, cutoff), "yearly")
    has_email = stages.keep(has_email, "has-email")
    gave = gave_in_year(yearly.withColumnRenamed("last_ts", "ts"), train_cutoff.year)
    train = yearly_features(yearly, has_email, train_cutoff).join(gave, "patron_id", "left").fillna({"label": 0.0})
    train = stages.keep(train, "train")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(yearly_features(yearly, has_email, cutoff))
    return scored.select("patron_id", vector_to_array("probability")[1].alias("score"))


def donor_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood that each donor with pre-2024 history gives in 2024."""
    paid = ops.filter_paid(common.donations(spark, data_dir))
    primary = common.constituents(spark, data_dir).select(
        F.col("patron_id"), normalize_email(F.col("primary_email")).alias("email")
    )
    extra = email_ops.filter_valid_emails(common.emails(spark, data_dir)).select("patron_id", "email")
    has_email = (
        primary.select(clean_text(F.col("patron_id").cast("string")).alias("patron_id"), "email")
        .unionByName(extra)
        .where(F.col("email").isNotNull() & F.col("patron_id").isNotNull())
        .select("patron_id")
        .distinct()
        .withColumn("has_email", F.lit(1.0))
    )
    return lapse_scores(paid, has_email, SCORE_CUTOFF)


# -- duplicate persons ---------------------------------------------------------------

# Letters without a Unicode decomposition and the plain letters they fold to.
_UNDECOMPOSED = {"ø": "o", "ł": "l", "đ": "d", "ħ": "h", "ı": "i"}


def _fold_table() -> tuple[str, str]:
    """Lower-case Latin letters U+00E0..U+017F folded to their ASCII base letter."""
    src, dst = [], []
    for code in range(0x00E0, 0x0180):
        ch = chr(code)
        if ch != ch.lower():
            continue
        base = unicodedata.normalize("NFKD", ch)[:1]
        if ch in _UNDECOMPOSED:
            base = _UNDECOMPOSED[ch]
        if base.isascii() and base.isalpha() and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, PLAIN = _fold_table()


def name_key(c) -> F.Column:
    """Lower-case letters of any script, Latin accents folded: 'José  O\\'Neil' -> 'joseoneil'."""
    return F.regexp_replace(F.translate(F.lower(c), ACCENTED, PLAIN), r"[^\p{L}\p{M}]|[\u0300-\u036f]", "")


def _without_one_letter(part: F.Column) -> F.Column:
    """``part`` without each of its letters in turn; none for parts under 4 letters."""
    n = F.length(part)
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.struct(
            F.concat(F.substring(part, F.lit(1), i - 1), F.substring(part, i + 1, n)).alias("variant"),
            (n < 6).alias("short"),
        ),
    )
    return F.when(n >= 4, shorter).otherwise(F.slice(shorter, 1, 0))


def shared_variants(keyed: DataFrame, part: str) -> DataFrame:
    """(``part``, variant, short): names without one letter that another name is, or becomes too.

    Only these can link two names, and most names have none.
    """
    names = keyed.select(part).distinct()
    variants = names.select(part, F.explode(_without_one_letter(F.col(part))).alias("v")).select(part, "v.*").distinct()
    origins = variants.select("variant", part).unionByName(names.select(F.col(part).alias("variant"), part))
    shared = origins.groupBy("variant").agg(F.min(part).alias("a"), F.max(part).alias("b")).where("a < b")
    return variants.join(shared.select("variant"), "variant", "left_semi").select(part, "variant", "short")


def near_names(keyed: DataFrame) -> DataFrame:
    """(patron_id, key) so that records with near names and the same ``evidence`` share a key.

    Two names are near if one has a letter more than the other (Jon, John), or, in a
    part of 6 letters or more, if one letter differs or has moved.  Shorter names that
    differ in a letter are often two people of one household (Mary, Mark).  So a short
    name is linked to no longer one when several fit (Jon, with both John and Joan there).
    A name gets a key for each letter left out that may lead to another name, so no pairs
    are made in a block of any size.
    """
    stages = Stages(keyed.sparkSession, "near-names")
    keyed = stages.keep(keyed.distinct(), "names")
    whole = keyed.select("patron_id", F.concat_ws("|", "evidence", "first", "last").alias("key"))
    full_name = F.concat_ws("|", "first", "last").alias("full_name")
    by_part = [
        keyed.join(stages.keep(shared_variants(keyed, part), part), part).select(
            "patron_id", full_name, F.concat_ws("|", "evidence", *names).alias("key"), "short"
        )
        for part, names in (("first", ("variant", "last")), ("last", ("first", "variant")))
    ]
    variants = stages.keep(by_part[0].unionByName(by_part[1]), "variants")
    # A variant of a short part counts only where it is someone's whole name, and of one longer name.
    short = variants.where("short")
    certain = short.groupBy("key").agg(F.min("full_name").alias("a"), F.max("full_name").alias("b")).where("a = b")
    certain = certain.select("key").join(whole.select("key").distinct(), "key", "left_semi")
    short = short.select("patron_id", "key").join(certain, "key", "left_semi")
    return whole.unionByName(variants.where("not short").select("patron_id", "key")).unionByName(short).distinct()


def duplicate_person_keys(kept: DataFrame, addresses: DataFrame) -> DataFrame:
    """(patron_id, key) blocking keys of person records with both names."""
    people = with_type_and_masks(kept).where(
        (F.col("cb_type") == "Person")
        & F.col("patron_id").isNotNull()
        & F.col("first_name").isNotNull()
        & F.col("last_name").isNotNull()
    ).select(
        "patron_id",
        name_key(F.col("first_name")).alias("first"),
        name_key(F.col("last_name")).alias("last"),
        parse_created_date(F.col("date_entered")).alias("created"),
    ).where("first != '' or last != ''")
    names = ("patron_id", "first", "last")
    by_date = people.where(F.col("created").isNotNull()).select(
        *names, F.concat_ws("|", F.lit("date"), F.col("created").cast("string")).alias("evidence")
    )
    with_addr = people.join(addresses, "patron_id")
    by_email = with_addr.select(*names, F.concat_ws("|", F.lit("email"), "email").alias("evidence"))
    by_local = with_addr.select(
        *names, F.concat_ws("|", F.lit("local"), F.substring_index("email", "@", 1)).alias("evidence")
    )
    return near_names(by_date.unionByName(by_email).unionByName(by_local))


def fuzzy_duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of person records that look like one person under different IDs.

    Columns: patron_id, cluster_id (smallest ID of the cluster), cluster_size.
    """
    kept = Stages(spark, "duplicate-persons").keep(kept_records(spark, data_dir), "kept")
    primary = kept.select("patron_id", normalize_email(F.col("primary_email")).alias("email"))
    extra = email_ops.filter_valid_emails(common.emails(spark, data_dir)).select("patron_id", "email")
    addresses = primary.unionByName(extra).where(
        F.col("email").isNotNull() & F.col("patron_id").isNotNull()
    ).distinct()
    return clusters(duplicate_person_keys(kept, addresses), "patron_id", "key")
