"""Structured Streaming versions of the incremental jobs.

Each job reads an export table as a file stream, keeps its aggregation state
in Spark's state store under a checkpoint, and after every micro-batch
writes the changed keys to an upsert log (see :mod:`benefactor.streaming.upsert_log`).
A restart resumes from the checkpoint; a replayed batch rewrites its own
log entry, so no row is counted twice or missed.
"""

from benefactor.streaming.letters import thank_you_letters
from benefactor.streaming.upsert_log import UpsertLog
from benefactor.streaming.jobs import (
    stream_table,
    giving_rollup_stream,
    daily_totals,
    late_arrivals_stream,
    tag_counts_stream,
    run_to_end,
    donation_rollup_stream,
    daily_export_totals_stream,
    late_donation_arrivals,
    tag_report_stream,
)

__all__ = [
    "UpsertLog",
    "stream_table",
    "giving_rollup_stream",
    "daily_totals",
    "late_arrivals_stream",
    "tag_counts_stream",
    "run_to_end",
    "donation_rollup_stream",
    "daily_export_totals_stream",
    "late_donation_arrivals",
    "tag_report_stream",
    "thank_you_letters",
]
