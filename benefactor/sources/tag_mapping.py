"""The tag mapping in force: the newest readable snapshot, else the cleaned feed.

* The *feed* is a table of entries (``feed_pos``, ``name``, ``mapped_name``).
  Names and values are trimmed, entries with an empty side are dropped, and
  the entry with the largest ``feed_pos`` wins for a name.
* A *snapshot* is a saved JSON object from tag name to new name.  Only the
  newest snapshot (largest ``taken_at``) is considered; it is used when its
  body is a JSON object whose values are all strings, even ``{}``.  Keys and
  values get the feed's trimming, and of two keys that trim alike the later
  one in the body wins.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.functions.text import strip_edges

MAPPING_SCHEMA = "name string, mapped_name string"

_PARSED_TYPE = (
    "struct<valid:boolean, entries:array<struct<pos:int, name:string, mapped_name:string>>>"
)


def _trimmed_nonempty(c):
    t = strip_edges(F.coalesce(c, F.lit("")))
    return F.when(t != F.lit(""), t)


def clean_feed_mapping(feed: DataFrame) -> DataFrame:
    """One mapped name per trimmed tag name; the latest feed entry wins."""
    entries = feed.select(
        F.col("feed_pos").alias("pos"),
        _trimmed_nonempty(F.col("name")).alias("name"),
        _trimmed_nonempty(F.col("mapped_name")).alias("mapped_name"),
    ).where(F.col("name").isNotNull() & F.col("mapped_name").isNotNull())
    return entries.groupBy("name").agg(F.max_by("mapped_name", "pos").alias("mapped_name"))


def parse_object_body_udf():
    """Pandas UDF decoding JSON object bodies, keeping key order and repeated keys.

    Returns (valid, entries): valid is true for a JSON object whose values
    are all strings.  Built from a nested function so it is shipped to the
    Python workers by value.
    """

    def parse(bodies: pd.Series) -> pd.DataFrame:
        valid, entries = [], []
        for body in bodies:
            ok, items = False, None
            if isinstance(body, str):
                try:
                    decoded = json.loads(body, object_pairs_hook=lambda kv: ("object", kv))
                except ValueError:
                    decoded = None
                if isinstance(decoded, tuple) and decoded[0] == "object":
                    pairs = decoded[1]
                    if all(isinstance(v, str) for _, v in pairs):
                        ok = True
                        items = [
                            {"pos": i, "name": k, "mapped_name": v} for i, (k, v) in enumerate(pairs)
                        ]
            valid.append(ok)
            entries.append(items)
        return pd.DataFrame({"valid": valid, "entries": entries})

    return F.pandas_udf(parse, _PARSED_TYPE)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """At most one row: the snapshot with the largest ``taken_at``."""
    return snapshots.agg(
        F.max_by(F.struct("snapshot_id", "taken_at", "body"), "taken_at").alias("s")
    ).select("s.*").where(F.col("snapshot_id").isNotNull())


def snapshot_mapping(parsed_entries: DataFrame) -> DataFrame:
    """Mapping rows from decoded snapshot entries (``pos``, ``name``, ``mapped_name``)."""
    cleaned = parsed_entries.select(
        "pos",
        _trimmed_nonempty(F.col("name")).alias("name"),
        _trimmed_nonempty(F.col("mapped_name")).alias("mapped_name"),
    ).where(F.col("name").isNotNull() & F.col("mapped_name").isNotNull())
    return cleaned.groupBy("name").agg(F.max_by("mapped_name", "pos").alias("mapped_name"))


def resolve_tag_mapping(
    snapshots: DataFrame,
    feed: DataFrame,
    save_to: str | None = None,
) -> DataFrame:
    """The mapping in force as (``name``, ``mapped_name``) rows.

    When the feed is used and ``save_to`` is given, the cleaned feed is saved
    there as a new newest snapshot (see :func:`save_snapshot`).
    """
    spark = feed.sparkSession
    decoded = latest_snapshot(snapshots).select(parse_object_body_udf()(F.col("body")).alias("p"))
    row = decoded.select("p.valid").first()
    if row is not None and row["valid"]:
        entries = decoded.select(F.inline("p.entries"))
        return snapshot_mapping(entries)
    mapping = clean_feed_mapping(feed)
    if save_to is not None:
        save_snapshot(spark, mapping, snapshots, save_to)
    return mapping


def save_snapshot(
    spark: SparkSession, mapping: DataFrame, snapshots: DataFrame, save_to: str
) -> None:
    """Append the mapping as one snapshot row (next id, taken now) under ``save_to``.

    The body is one JSON object, so the whole mapping becomes one value; a
    mapping is a small dictionary of tag names.
    """
    next_id = snapshots.agg(F.coalesce(F.max("snapshot_id"), F.lit(0)) + 1).first()[0]
    earlier = snapshots.agg(F.max("taken_at")).first()[0]
    now = datetime.now(timezone.utc)
    if earlier is not None:
        if earlier.tzinfo is None:
            earlier = earlier.replace(tzinfo=timezone.utc)
        now = max(now, earlier + timedelta(microseconds=1))
    body = mapping.agg(
        F.to_json(
            F.map_from_entries(
                F.array_sort(F.collect_list(F.struct("name", "mapped_name")))
            )
        ).alias("body")
    )
    row = body.select(
        F.lit(next_id).cast("long").alias("snapshot_id"),
        F.lit(now).cast("timestamp").alias("taken_at"),
        F.coalesce(F.col("body"), F.lit("{}")).alias("body"),
    )
    row.write.mode("append").parquet(f"{save_to.rstrip('/')}/snapshot-{uuid.uuid4().hex[:8]}")
