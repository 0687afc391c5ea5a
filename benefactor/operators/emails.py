"""Email candidates per constituent and the Email 1 / Email 2 choice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefactor.functions.email import normalize_email
from benefactor.functions.text import clean_text


def filter_valid_emails(emails: DataFrame, *extra: Column) -> DataFrame:
    """Rows whose address standardizes to a valid one: source_row, patron_id, email.

    ``extra`` columns are carried along unchanged.
    """
    return emails.select(
        "source_row",
        clean_text(F.col("patron_id").cast("string")).alias("patron_id"),
        normalize_email(F.col("email")).alias("email"),
        *extra,
    ).where(F.col("email").isNotNull())


def collect_emails(valid: DataFrame) -> DataFrame:
    """Every distinct valid address per non-null ID, sorted by code point."""
    return (
        valid.where(F.col("patron_id").isNotNull())
        .groupBy("patron_id")
        .agg(F.array_sort(F.collect_set("email")).alias("emails"))
    )


def first_candidates(valid: DataFrame, n: int = 2, *within: str) -> DataFrame:
    """The ``n`` alphabetically first distinct addresses per ID (and per value of ``within``).

    Email 1 and Email 2 need at most the first two candidates, so the import
    keeps this bounded list rather than every address of an ID.  Distinct
    (ID, address) pairs are found first (spread over both columns, so one ID
    with very many addresses is not one task); the per-ID limit is then
    applied inside every task before the shuffle by ID.
    """
    pairs = valid.where(F.col("patron_id").isNotNull()).select("patron_id", *within, "email").distinct()
    w = Window.partitionBy("patron_id", *within).orderBy("email")
    top = pairs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return top.groupBy("patron_id", *within).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_rank", "email"))), lambda s: s["email"]
        ).alias("candidates")
    )


def pick_emails(primary_email, candidates):
    """(email1, email2) columns from the raw primary and a sorted candidate list.

    Email 1 is the valid primary, else the first candidate.  Email 2 is the
    first candidate different from Email 1, only when Email 1 exists.
    """
    cands = F.coalesce(candidates, F.array().cast("array<string>"))
    email1 = F.coalesce(normalize_email(primary_email), F.get(cands, 0))
    email2 = F.when(email1.isNotNull(), F.get(F.filter(cands, lambda e: e != email1), 0))
    return email1, email2
