"""Money: exact decimal parsing and currency printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from benefactor.functions.text import clean_text

AMOUNT_TYPE = "decimal(24,6)"
TOTAL_TYPE = "decimal(38,6)"

# What remains of an amount after every '$' and ',' is deleted: optional sign,
# digits with at most one decimal point, optional exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount(c: Column | str) -> Column:
    """Exact decimal amount; negatives kept; '(50.00)', 'USD 50' and junk are null."""
    s = F.translate(clean_text(c), "$,", "")
    return F.when(s.rlike(AMOUNT_PATTERN), s.try_cast(AMOUNT_TYPE))


def format_currency(c: Column | str) -> Column:
    """'$1,234.56' / '$0.00' / '$-5.00', rounded half away from zero; null stays null."""
    amount = F.col(c) if isinstance(c, str) else c
    return F.when(
        amount.isNotNull(), F.concat(F.lit("$"), F.format_number(F.round(amount, 2), 2))
    )
