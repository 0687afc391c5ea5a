"""Salutation to import title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from benefactor.functions.text import clean_text

# Salutation (cleaned, dots removed, lower-cased) to import title.
TITLE_BY_SALUTATION = {"mr": "Mr.", "mrs": "Mrs.", "ms": "Ms.", "dr": "Dr."}

# Titles the import table accepts; '' stands for no title.
ALLOWED_TITLES = ("Mr.", "Mrs.", "Ms.", "Dr.", "")


def normalize_salutation(c: Column | str) -> Column:
    """One of the four import titles, or null for anything else."""
    key = F.lower(F.translate(clean_text(c), ".", ""))
    out = None
    for raw, title in TITLE_BY_SALUTATION.items():
        out = (F.when if out is None else out.when)(key == raw, F.lit(title))
    return out
