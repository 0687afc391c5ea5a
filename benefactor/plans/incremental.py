"""The import table kept current day by day, handing over only what each day's exports changed.

What is known of an ID after a day follows from what was known before and the day's new
rows: the latest record, the first two email addresses, the sum and the latest of its gifts.
So new rows are first reduced to one row per ID and day, and running values over these give
the import row after every due day in one pass. Earlier gifts and emails are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefactor.functions.dates import utc_date
from benefactor.functions.money import TOTAL_TYPE
from benefactor.operators import donations as donation_ops
from benefactor.operators import emails as email_ops
from benefactor.operators.import_table import IMPORT_TABLE_COLUMNS, import_values, typed_records
from benefactor.operators.records import IMPORT_COLUMNS, conform_columns, keep_first
from benefactor.operators.tags import TagRenamer
from benefactor.plans import common
from benefactor.sources.storage import Stages, current_version, inputs_key, point_to, work_dir
from benefactor.sources.tables import table_path

RECORD = ("source_row", *(c for c in IMPORT_COLUMNS if c != "patron_id"))
_RECORD_TYPE = "struct<source_row: bigint, " + ", ".join(f"{c}: string" for c in RECORD[1:]) + ">"
_ROW_TYPE = "struct<" + ", ".join(f"{c}: string" for c in IMPORT_TABLE_COLUMNS) + ">"
# What is kept of an ID: enough to go on without its earlier rows.
KNOWN = {
    "record": _RECORD_TYPE,
    "email_1": "string",
    "email_2": "string",
    "total": TOTAL_TYPE,
    "latest": "struct<key: decimal(38,0), ts: timestamp_ntz, amount: decimal(38,6)>",
    "import_row": _ROW_TYPE,
}
STORED = "patron_id string, run_date date, " + ", ".join(f"{c} {t}" for c, t in KNOWN.items()) + ", action string, newest boolean, step int"
FINISHED = "last_day date, exported_rows long, mapping string"


def _known(df: DataFrame, **values) -> DataFrame:
    """``patron_id``, ``run_date`` and all columns of ``KNOWN``, null unless given."""
    return df.select(
        "patron_id", "run_date", *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in KNOWN.items()]
    )


def daily_news(
    constituents: DataFrame, emails: DataFrame, donations: DataFrame, since: dt.date | None = None
) -> DataFrame:
    """What the export rows of each UTC day say about each ID, one row per ID and day.

    Rows of days before ``since`` count as news of that day. Every part is reduced inside
    each task before the shuffle, so an account with a large share of all gifts costs a row per day.
    """
    day = utc_date("exported_at")
    day = (day if since is None else F.greatest(day, F.lit(since))).alias("run_date")
    records = keep_first(conform_columns(constituents, day), ["run_date", "patron_id"])
    addresses = email_ops.first_candidates(email_ops.filter_valid_emails(emails, day), 2, "run_date")
    paid = donation_ops.filter_paid(donations, day).where(F.col("patron_id").isNotNull())
    giving = paid.groupBy("patron_id", "run_date").agg(
        F.sum("amount").alias("total"),
        F.max(donation_ops.latest_order_key()).alias("key"),
        *donation_ops.latest_aggregates(),
    )
    latest = F.struct(F.col("key"), F.col("latest_ts").alias("ts"), F.col("latest_amount").alias("amount"))
    parts = (
        _known(records, record=F.struct(*RECORD))
        .unionByName(_known(addresses, email_1=F.get("candidates", 0), email_2=F.get("candidates", 1)))
        .unionByName(_known(giving, total=F.col("total"), latest=F.when(F.col("key").isNotNull(), latest)))
    )
    return _one_per_day(parts)


def _one_per_day(parts: DataFrame) -> DataFrame:
    # Dealt by ID alone, the rows lie and are sorted as the running values over an ID's days need them.
    return parts.repartition("patron_id").groupBy("patron_id", "run_date").agg(*[F.first(c, ignorenulls=True).alias(c) for c in KNOWN])


def after_each_day(known: DataFrame, renamer: TagRenamer) -> DataFrame:
    """Turn news per ID and day into what is known after that day, with the import row and ``action``.

    A row without ``run_date`` is what was known before. ``action`` is 'new' or 'changed' where
    the import row is new or differs from the one before, else null; ``newest`` marks the last day.
    """
    upto = Window.partitionBy("patron_id").orderBy("run_date")
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    # Of an address and the first one so far, the later in the alphabet may be the second.
    first_before = F.min("email_1").over(before)
    other = F.when(F.col("email_1") != first_before, F.greatest("email_1", first_before))
    running = known.select(
        "patron_id",
        "run_date",
        F.last("record", ignorenulls=True).over(upto).alias("record"),
        F.min("email_1").over(upto).alias("email_1"),
        F.least("email_2", other).alias("email_2"),
        F.sum("total").over(upto).cast(TOTAL_TYPE).alias("total"),
        F.max("latest").over(upto).alias("latest"),
        F.col("import_row").alias("stored_row"),
        F.lead(F.lit(True)).over(upto).isNull().alias("newest"),
    ).withColumn("email_2", F.min("email_2").over(upto))
    # Gifts can come years before their donor's record; until then there is no row to print.
    running = running.where(F.col("record").isNotNull() | F.col("newest"))
    state = [c for c in KNOWN if c != "import_row"]
    flat = running.select(
        "*",
        *[F.col(f"record.{c}").alias(c) for c in RECORD],
        F.array_compact(F.array("email_1", "email_2")).alias("candidates"),
        F.col("latest.ts").alias("latest_ts"),
        F.col("latest.amount").alias("latest_amount"),
    )
    printed = import_values(typed_records(flat, renamer), "patron_id", "run_date", "stored_row", "newest", *state)
    texts = F.struct(*[F.coalesce(c, F.lit("")).alias(c) for c in IMPORT_TABLE_COLUMNS])
    row = F.when(F.col("run_date").isNull(), F.col("stored_row")).when(F.col("record").isNotNull(), texts)
    rows = printed.select("patron_id", "run_date", "newest", *state, row.alias("import_row"))
    previous = F.lag("import_row").over(upto)
    action = F.when(previous.isNull(), "new").when(previous != F.col("import_row"), "changed")
    return rows.select(
        "*", F.when(F.col("import_row").isNotNull(), action).alias("action")
    ).where(F.col("run_date").isNotNull())


def _mapping_digest(renamer: TagRenamer) -> str:
    pairs = F.xxhash64("name", "mapped_name", F.col("mapped_name").isNull()).cast("decimal(20,0)")
    return str(renamer.mapping.agg(F.sum(pairs)).first()[0])


class DailyImport:
    """An import table in ``folder`` that takes in exports day by day.

    Each pass over new exports is a step: one table with what is known of the IDs it touched
    and the changes of its days. A step counts once the pointer names it, so a stop at any
    point leaves the days before it whole, and the next pass starts with the first day missing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _finished(self) -> tuple[int, dt.date | None, int, str | None]:
        current = current_version(self.spark, f"{self.folder}/finished")
        if current is None:
            return 0, None, 0, None
        return int(current.rsplit("=", 1)[1]), *self.spark.read.schema(FINISHED).parquet(current).first()

    def _stored(self, step: int) -> DataFrame:
        if not step:
            return self.spark.createDataFrame([], STORED)
        return self.spark.read.schema(STORED).parquet(f"{self.folder}/steps").where(F.col("step") <= step)

    def _known_before(self, step: int, news: DataFrame, first: dt.date, same_tags: bool) -> DataFrame:
        """``news`` with what was known before of its IDs, or of all IDs unless they keep the ``same_tags``."""
        known = self._stored(step).where("newest")
        if same_tags:
            ids = news.select(F.col("patron_id").alias("_id")).distinct()
            known = known.join(ids, F.col("patron_id").eqNullSafe(F.col("_id")), "left_semi")
        known = known.groupBy("patron_id").agg(F.max_by(F.struct(*KNOWN), "step").alias("_known"))
        known = known.select("patron_id", F.lit(None).cast("date").alias("run_date"), "_known.*")
        if not same_tags:
            news = _one_per_day(news.unionByName(_known(known.withColumn("run_date", F.lit(first)))))
        return known.unionByName(news)

    def take_in(self, constituents: DataFrame, emails: DataFrame, donations: DataFrame, renamer: TagRenamer) -> None:
        """Run every day that the exports hold and that has not been run, in order of date.

        The exports may hold all rows or only new ones. A day must be complete when it is run:
        rows that come later for such a day raise ``ValueError``, as they would be left out.
        Only IDs with new rows are worked out again, or all of them after a change of the tag mapping.
        """
        step, last_day, seen, mapping = self._finished()
        tables = [constituents, emails, donations]
        times = [t.select("exported_at", F.lit(t is constituents).alias("is_record")) for t in tables]
        times = times[0].unionByName(times[1]).unionByName(times[2])
        is_new = F.lit(True)
        if last_day is not None:
            next_day = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
            is_new = F.col("exported_at") >= F.lit(next_day)
        day = F.when(is_new, utc_date("exported_at"))
        old, new, first, last, first_record = times.agg(
            F.count_if(~is_new), F.count_if(is_new), F.min(day), F.max(day), F.min(F.when(F.col("is_record"), day))
        ).first()
        if old > seen:
            raise ValueError(f"exports hold {old} rows of days up to {last_day}, but {seen} when these days were run")
        if not new:
            return
        stages = Stages(self.spark, "daily-import")
        digest = _mapping_digest(renamer)
        tables = [t.where(is_new) for t in tables]
        if step:
            news = stages.keep(daily_news(*tables), "news")
            known = self._known_before(step, news, first, same_tags=mapping in (None, digest))
        else:
            # Without any record there is no row to print, so days before the first one need no rows of their own.
            known = daily_news(*tables, since=first_record or last)
            if not renamer.inline:  # a large mapping is joined, which reads the rows twice
                known = stages.keep(known, "news")
        days = after_each_day(known, renamer).where(F.col("newest") | F.col("action").isNotNull())
        days.write.mode("overwrite").parquet(f"{self.folder}/steps/step={step + 1}")
        stages.drop_all()
        done = self.spark.createDataFrame([(last, seen + new, digest)], FINISHED)
        done.write.mode("overwrite").parquet(f"{self.folder}/finished/step={step + 1}")
        point_to(self.spark, f"{self.folder}/finished", f"step={step + 1}")

    def changes(self) -> DataFrame:
        """Every import row that was new or changed after a day's run."""
        stored = self._stored(self._finished()[0]).where(F.col("action").isNotNull())
        return stored.select("run_date", "action", "import_row.*")

    def table(self) -> DataFrame:
        """The import table after the last run, one row per ID."""
        stored = self._stored(self._finished()[0]).where("newest")
        last = stored.groupBy("patron_id").agg(F.max_by("import_row", "step").alias("row"))
        return last.where(F.col("row").isNotNull()).select("row.*")


def incremental_import(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """New and changed import rows of each day on which rows were exported, after taking in all new days."""
    if state_dir is None:
        sources = [table_path(data_dir, t) for t in ("constituents", "constituent_emails", "donations")]
        state_dir = work_dir(spark, "incremental_import", *inputs_key(spark, *sources))
    daily = DailyImport(spark, state_dir)
    daily.take_in(
        common.constituents(spark, data_dir), common.emails(spark, data_dir), common.donations(spark, data_dir), common.renamer(spark, data_dir)
    )
    return daily.changes()
