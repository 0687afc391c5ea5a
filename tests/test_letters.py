"""Letters wait for the donor's record and address, and are written once and never altered."""

import datetime as dt

import pytest

from benefactor.streaming.letters import Letters, write_letters

START = dt.datetime(2025, 1, 6, 9, tzinfo=dt.timezone.utc)
PEOPLE = "source_row long, patron_id string, salutation string, first_name string, last_name string, company string, exported_at timestamp"
PLACES = "source_row long, patron_id string, street string, city string, postcode string, exported_at timestamp"
GIFTS = "source_row long, patron_id string, donation_amount string, donation_date string, status string, exported_at timestamp"


def deliver(spark, folder, people=(), places=(), gifts=()):
    """Write made-up rows, given as (day, source_row, ...), as new files of the three feeds."""
    at = lambda day: START + dt.timedelta(days=day)
    for name, schema, rows in (
        ("people", PEOPLE, [(row, patron, "Dr", "Ada", last, None, at(day)) for day, row, patron, last in people]),
        ("places", PLACES, [(row, patron, street, "Elmton", "00154", at(day)) for day, row, patron, street in places]),
        ("gifts", GIFTS, [(row, patron, amount, "2024-12-24", "Paid", at(day)) for day, row, patron, amount in gifts]),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def run(spark, folder):
    return write_letters(spark, [f"{folder}/{t}" for t in ("people", "places", "gifts")], f"{folder}/state")


def seen(letters):
    return sorted((r.source_row, r.last_name, r.street) for r in letters.collect())


def test_a_gift_waits_for_record_and_address(spark, scratch):
    deliver(
        spark, scratch,
        people=[(0, 1, "1", "Ash"), (0, 2, " 1 ", "Second"), (3, 3, "1", "Elm")],
        places=[(0, 1, "1", "1 Old Road"), (0, 2, "1", "2 Old Road"), (3, 3, "9", "9 Far Lane")],
        gifts=[(-1, 1, "1", "5"), (1, 2, "1", "5"), (1, 2, "1", "5"), (1, 3, "2", "5"), (2, 4, "1", "0"), (3, 5, "1", "7"), (2, 6, None, "5")],
    )
    letters = run(spark, scratch)
    # The gift of day 3 waits, as more rows of that day may come; nobody knows donor 2 yet.
    assert seen(letters.written()) == [(2, "Ash", "2 Old Road")]
    assert seen(letters.remaining()) == [(5, "Elm", "2 Old Road")]
    # Gift 2 is delivered again, donor 1 moves, and donor 2 gets a record, later an address.
    deliver(spark, scratch, people=[(4, 4, "2", "Oak")], places=[(3, 4, "1", "3 New Road"), (4, 5, "7", "7 Far Lane")], gifts=[(1, 2, "1", "5")])
    assert seen(run(spark, scratch).written()) == [(2, "Ash", "2 Old Road"), (5, "Elm", "3 New Road")]
    deliver(spark, scratch, people=[(6, 5, "2", "Later")], places=[(5, 6, "2", "4 Mill Lane"), (6, 7, "2", "5 Mill Lane")])
    letters = run(spark, scratch)
    assert seen(letters.written()) == [(2, "Ash", "2 Old Road"), (3, "Oak", "4 Mill Lane"), (5, "Elm", "3 New Road")]
    assert seen(letters.remaining()) == []


def test_a_stop_after_writing_repeats_no_letter(spark, scratch, monkeypatch):
    deliver(spark, scratch, [(0, 1, "1", "Ash"), (2, 2, "8", "Fir")], [(0, 1, "1", "1 Old Road"), (2, 2, "8", "8 Far Lane")], [(0, 1, "1", "5"), (1, 2, "1", "6")])
    take_in = Letters.take_in

    def stop(self, batch, epoch):
        take_in(self, batch, epoch)
        raise RuntimeError("stopped before the batch was recorded")

    with monkeypatch.context() as patch:
        patch.setattr(Letters, "take_in", stop)
        with pytest.raises(Exception, match="stopped before"):
            run(spark, scratch)
    assert seen(run(spark, scratch).written()) == [(1, "Ash", "1 Old Road"), (2, "Ash", "1 Old Road")]
