"""Tag lists: split, rename, deduplicate, join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from benefactor.functions.text import clean_text, strip_edges


def split_tags(c: Column | str, already_clean: bool = False) -> Column:
    """Ordered list of trimmed, non-empty comma-separated tags; missing gives [].

    ``already_clean`` skips the missing-value test for text that was cleaned
    before: cleaning twice would turn a cleaned ``'N/A'`` into null.
    """
    c = F.col(c) if isinstance(c, str) else c
    v = c if already_clean else clean_text(c)
    pieces = F.transform(F.split(F.coalesce(v, F.lit("")), ",", -1), strip_edges)
    return F.filter(pieces, lambda t: t != F.lit(""))


def map_tags_with(tags: Column, mapping: Column) -> Column:
    """Rename each tag through a ``map<string,string>``, one hop; unmapped tags stay."""
    return F.transform(tags, lambda t: F.coalesce(F.try_element_at(mapping, t), t))


def dedupe_tags(tags: Column) -> Column:
    """Drop empty and repeated tags, keeping first-seen order."""
    return F.array_distinct(F.filter(tags, lambda t: t.isNotNull() & (t != F.lit(""))))


def concat_tags(tags: Column) -> Column:
    """Tags joined by ', '; an empty list gives null."""
    return F.when(F.size(tags) > 0, F.array_join(tags, ", "))
