"""Per-record derivations of the import table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify_constituent(first_name: Column, last_name: Column, company: Column) -> Column:
    """'Company' when only a company is named, otherwise 'Person'.

    Inputs are cleaned values (null for missing).  Any company text counts.
    """
    return F.when(
        company.isNotNull() & first_name.isNull() & last_name.isNull(), F.lit("Company")
    ).otherwise(F.lit("Person"))


def label_background(cleaned_title: Column) -> Column:
    """'Job Title: <title>', null without a title."""
    return F.concat(F.lit("Job Title: "), cleaned_title)
