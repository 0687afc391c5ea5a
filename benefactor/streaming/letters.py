"""Thank-you letters for gifts as they stream in, each with the donor's name and address of that day.

Gifts, constituent records and postal addresses are three streams in order of export. A gift waits
until its donor's record and address are there and the day they are from is over, so what
arrives later can't alter a letter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefactor.functions.dates import utc_date
from benefactor.functions.money import AMOUNT_TYPE
from benefactor.functions.salutation import normalize_salutation
from benefactor.functions.text import clean_text
from benefactor.operators import donations as donation_ops
from benefactor.sources.storage import Stages, inputs_key, path_exists, work_dir
from benefactor.sources.tables import table_path
from benefactor.streaming.jobs import BATCH_BYTES, stream_table

FIRST_DELIVERY = dt.date(2025, 1, 6)
NAME = ("cb_title", "first_name", "last_name", "company")
ADDRESS = ("street", "city", "postcode")
GIFT = ("gift_date", "amount")
ARRIVED = (
    "source_row long, patron_id string, day date, "
    + ", ".join(f"{c} string" for c in NAME + ADDRESS)
    + f", gift_date date, amount {AMOUNT_TYPE}, kind string, epoch long"
)
LETTER_COLUMNS = ("source_row", "patron_id", "delivered", *GIFT, *NAME, *ADDRESS)
GIFTS = (
    f"source_row long, patron_id string, delivered date, gift_date date, amount {AMOUNT_TYPE}, "
    + ", ".join(f"{c} string" for c in NAME + ADDRESS)
    + ", ready boolean, epoch long"
)


def _arrivals(rows: DataFrame, kind: str, **values: Column) -> DataFrame:
    day = utc_date("exported_at").alias("day")
    return rows.select(
        "source_row",
        clean_text("patron_id").alias("patron_id"),
        day,
        *[values.get(c, F.lit(None).cast("string")).alias(c) for c in NAME + ADDRESS],
        values.get("gift_date", F.lit(None)).cast("date").alias("gift_date"),
        values.get("amount", F.lit(None)).cast(AMOUNT_TYPE).alias("amount"),
        F.lit(kind).alias("kind"),
    ).where(F.col("patron_id").isNotNull())


def arrivals(constituents: DataFrame, addresses: DataFrame, donations: DataFrame, start: dt.date = FIRST_DELIVERY) -> DataFrame:
    """Records, addresses and gifts to thank for (paid, above 0, delivered from ``start``) as one stream."""
    names = {c: clean_text(c) for c in NAME[1:]}
    paid = donation_ops.filter_paid(donations, "exported_at")
    gifts = _arrivals(paid, "gift", gift_date=F.col("ts"), amount=F.col("amount"))
    return (
        _arrivals(constituents, "record", cb_title=normalize_salutation("salutation"), **names)
        .unionByName(_arrivals(addresses, "address", **{c: clean_text(c) for c in ADDRESS}))
        .unionByName(gifts.where((F.col("amount") > 0) & (F.col("day") >= F.lit(start))))
    )


def as_of(wanted: DataFrame, rows: DataFrame, columns: tuple[str, ...], choice: Column) -> DataFrame:
    """What ``rows`` said about an ID on the ``delivered`` day: the latest day up to it, or else the first after it.

    ``wanted`` has distinct IDs and days. Of several rows of a day the one with the smallest ``choice`` counts.
    """
    found = rows.groupBy("patron_id", "day").agg(F.min_by(F.struct(*columns), choice).alias("found"))
    days = found.unionByName(wanted.select("patron_id", F.col("delivered").alias("day"), F.lit(True).alias("asked")), allowMissingColumns=True)
    by_day = Window.partitionBy("patron_id").orderBy("day")
    before = F.last("found", ignorenulls=True).over(by_day)
    after = F.first("found", ignorenulls=True).over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    answers = days.select("patron_id", F.col("day").alias("delivered"), "asked", F.coalesce(before, after).alias("found"))
    return answers.where(F.col("asked") & F.col("found").isNotNull()).select("patron_id", "delivered", "found.*")


class Letters:
    """Letters written and gifts that still wait, in ``folder``; one batch of the streams after the other.

    Each batch replaces only its own folders, so a batch that is run again after a stop
    writes no letter twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(path)
        return rows if before is None else rows.where(F.col("epoch") < before)

    def _prepare(self, stages: Stages, gifts: DataFrame, arrived: DataFrame, end: dt.date | None) -> DataFrame:
        """``gifts`` with name and address where both are known from days before ``end``; ``ready`` tells which."""
        usable = arrived if end is None else arrived.where(F.col("day") < F.lit(end))
        due = gifts if end is None else gifts.where(F.col("delivered") < F.lit(end))
        wanted = due.select("patron_id", "delivered").distinct()
        names = as_of(wanted, usable.where("kind = 'record'"), NAME, F.col("source_row"))
        places = as_of(wanted, usable.where("kind = 'address'"), ADDRESS, -F.col("source_row"))
        # As a written table the donors are a plain scan, so the join can split an account with very many gifts.
        donors = stages.keep(names.join(places, ["patron_id", "delivered"]).withColumn("ready", F.lit(True)), "donors")
        plain = gifts.select("source_row", "patron_id", "delivered", *GIFT)
        return plain.join(donors, ["patron_id", "delivered"], "left").withColumn("ready", F.coalesce("ready", F.lit(False)))

    def take_in(self, batch: DataFrame, epoch: int) -> None:
        """Write the letters that the ``batch`` of arrivals allows, and keep the other gifts waiting."""
        batch.write.mode("overwrite").partitionBy("kind").parquet(f"{self.folder}/arrived/epoch={epoch}")
        arrived = self._read("arrived", ARRIVED, before=epoch + 1)
        new = arrived.where((F.col("kind") == "gift") & (F.col("epoch") == epoch))
        new = new.select("source_row", "patron_id", F.col("day").alias("delivered"), *GIFT)
        earlier = self._read("gifts", GIFTS, before=epoch)
        waiting = earlier.where(~F.col("ready") & (F.col("epoch") == epoch - 1)).select(*new.columns)
        first = new.agg(F.min("delivered")).first()[0]
        if first is not None:  # a delivery may be repeated after its letter was written
            written = earlier.where(F.col("ready") & (F.col("delivered") >= F.lit(first)))
            new = new.join(written.select("source_row"), "source_row", "left_anti")
        gifts = waiting.unionByName(new).dropDuplicates(["source_row"])
        last = dict(arrived.where("kind != 'gift'").groupBy("kind").agg(F.max("day")).collect())
        end = min(last.values()) if len(last) == 2 else dt.date.min
        stages = Stages(self.spark, "thank-you-letters")
        prepared = self._prepare(stages, gifts, arrived, end)
        prepared.write.mode("overwrite").partitionBy("ready").parquet(f"{self.folder}/gifts/epoch={epoch}")
        stages.drop_all()

    def written(self) -> DataFrame:
        """All letters so far."""
        return self._read("gifts", GIFTS).where("ready").select(*LETTER_COLUMNS)

    def remaining(self) -> DataFrame:
        """The letters for waiting gifts, if no more records and addresses come."""
        gifts = self._read("gifts", GIFTS)
        last = gifts.agg(F.max("epoch")).first()[0]
        waiting = gifts.where(~F.col("ready") & (F.col("epoch") == F.lit(last)))
        prepared = self._prepare(Stages(self.spark, "thank-you-letters"), waiting, self._read("arrived", ARRIVED), None)
        return prepared.where("ready").select(*LETTER_COLUMNS)


def write_letters(spark: SparkSession, sources: list[str], folder: str, start: dt.date = FIRST_DELIVERY, batch_bytes: int = BATCH_BYTES) -> Letters:
    """Read what is new in the three ``sources`` (constituents, addresses, donations) and write letters for it."""
    letters = Letters(spark, f"{folder}/letters")
    stream = arrivals(*[stream_table(spark, s, batch_bytes) for s in sources], start)
    query = (
        stream.writeStream.foreachBatch(letters.take_in)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return letters


def thank_you_letters(spark: SparkSession, data_dir: str, feed_ended: bool = True) -> DataFrame:
    """One letter per gift to thank for, however often the gift was delivered.

    While the feeds go on (``feed_ended`` false), gifts of days that more records or addresses can still join are held back.
    """
    sources = [table_path(data_dir, t) for t in ("constituents", "constituent_addresses", "donations")]
    letters = write_letters(spark, sources, work_dir(spark, "thank_you_letters", *inputs_key(spark, *sources)))
    return letters.written().unionByName(letters.remaining()) if feed_ended else letters.written()
