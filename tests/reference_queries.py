"""Queries that have reference SQL: name -> (Spark job, DuckDB SQL)."""

from benefactor.plans import appeals, appeals_sql as aps
from benefactor.plans import cleaning, cleaning_sql as cs
from benefactor.plans import emails, emails_sql as es
from benefactor.plans import giving, giving_sql as gs
from benefactor.plans import history, history_sql as hs
from benefactor.plans import onboarding, onboarding_sql as os_
from benefactor.plans import records, records_sql as rs
from benefactor.plans import sign_off, sign_off_sql as so
from benefactor.plans import tags, tags_sql as ts
from benefactor import streaming
from benefactor.streaming import jobs_sql as ss

REFERENCE = {
    "clean_text": (cleaning.clean_text, cs.CLEAN_TEXT_SQL),
    "normalize_email": (cleaning.normalize_email, cs.NORMALIZE_EMAIL_SQL),
    "normalize_salutation": (cleaning.normalize_salutation, cs.NORMALIZE_SALUTATION_SQL),
    "label_background": (cleaning.label_background, cs.LABEL_BACKGROUND_SQL),
    "parse_created_date": (cleaning.parse_created_date, cs.PARSE_CREATED_DATE_SQL),
    "parse_donation_time": (cleaning.parse_donation_time, cs.PARSE_DONATION_TIME_SQL),
    "format_timestamp": (cleaning.format_timestamp_text, cs.FORMAT_TIMESTAMP_SQL),
    "parse_amount": (cleaning.parse_amount, cs.PARSE_AMOUNT_SQL),
    "format_currency": (cleaning.format_currency, cs.FORMAT_CURRENCY_SQL),
    "conform_columns": (cleaning.conform_columns, cs.CONFORM_COLUMNS_SQL),
    "normalize_key": (cleaning.normalize_key, cs.NORMALIZE_KEY_SQL),
    "split_tags": (cleaning.split_tags, cs.SPLIT_TAGS_SQL),
    "salutation_mapping_audit": (cleaning.salutation_mapping_audit, cs.SALUTATION_MAPPING_AUDIT_SQL),
    "unparsed_created_dates": (cleaning.unparsed_created_dates, cs.UNPARSED_CREATED_DATES_SQL),
    "dedupe_keep_first": (records.dedupe_keep_first, rs.DEDUPE_KEEP_FIRST_SQL),
    "classify_constituent": (records.classify_constituent, rs.CLASSIFY_CONSTITUENT_SQL),
    "mask_names_by_type": (records.mask_names_by_type, rs.MASK_NAMES_BY_TYPE_SQL),
    "raw_duplicate_ids": (records.raw_duplicate_ids, rs.RAW_DUPLICATE_IDS_SQL),
    "import_row_lineage": (records.import_row_lineage, rs.IMPORT_ROW_LINEAGE_SQL),
    "repeated_deliveries": (records.repeated_deliveries, rs.REPEATED_DELIVERIES_SQL),
    "orphan_child_rows": (records.orphan_child_rows, rs.ORPHAN_CHILD_ROWS_SQL),
    "filter_paid": (giving.filter_paid, gs.FILTER_PAID_SQL),
    "filter_parsed": (giving.filter_parsed, gs.FILTER_PARSED_SQL),
    "lifetime_total": (giving.lifetime_total, gs.LIFETIME_TOTAL_SQL),
    "latest_donation": (giving.latest_donation, gs.LATEST_DONATION_SQL),
    "join_lifetime": (giving.join_lifetime, gs.JOIN_LIFETIME_SQL),
    "join_latest": (giving.join_latest, gs.JOIN_LATEST_SQL),
    "donation_quarantine": (giving.donation_quarantine, gs.DONATION_QUARANTINE_SQL),
    "donation_status_summary": (giving.donation_status_summary, gs.DONATION_STATUS_SUMMARY_SQL),
    "yearly_paid_totals": (giving.yearly_paid_totals, gs.YEARLY_PAID_TOTALS_SQL),
    "campaign_paid_totals": (giving.campaign_paid_totals, gs.CAMPAIGN_PAID_TOTALS_SQL),
    "campaign_first_gifts": (giving.campaign_first_gifts, gs.CAMPAIGN_FIRST_GIFTS_SQL),
    "donor_retention_by_cohort": (giving.donor_retention_by_cohort, gs.DONOR_RETENTION_BY_COHORT_SQL),
    "monthly_paid_rolling": (giving.monthly_paid_rolling, gs.MONTHLY_PAID_ROLLING_SQL),
    "gift_size_bands": (giving.gift_size_bands, gs.GIFT_SIZE_BANDS_SQL),
    "refund_rate_by_campaign": (giving.refund_rate_by_campaign, gs.REFUND_RATE_BY_CAMPAIGN_SQL),
    "lapsed_donors": (giving.lapsed_donors, gs.LAPSED_DONORS_SQL),
    "yearly_donor_change": (giving.yearly_donor_change, gs.YEARLY_DONOR_CHANGE_SQL),
    "donor_upgrade_downgrade": (giving.donor_upgrade_downgrade, gs.DONOR_UPGRADE_DOWNGRADE_SQL),
    "top_donors_per_year": (giving.top_donors_per_year, gs.TOP_DONORS_PER_YEAR_SQL),
    "top_donors": (giving.top_donors, gs.TOP_DONORS_SQL),
    "donor_giving_summary": (giving.donor_giving_summary, gs.DONOR_GIVING_SUMMARY_SQL),
    "donor_rfm_scores": (appeals.donor_rfm_scores, aps.DONOR_RFM_SCORES_SQL),
    "recurring_gifts": (appeals.recurring_gifts, aps.RECURRING_GIFTS_SQL),
    "import_value_losses": (sign_off.import_value_losses, so.IMPORT_VALUE_LOSSES_SQL),
    "export_profile": (sign_off.export_profile, so.EXPORT_PROFILE_SQL),
    "donation_reconciliation": (sign_off.donation_reconciliation, so.DONATION_RECONCILIATION_SQL),
    "giving_statements": (sign_off.giving_statements, so.GIVING_STATEMENTS_SQL),
    "constituent_history": (history.constituent_history, hs.CONSTITUENT_HISTORY_SQL),
    "filter_valid_emails": (emails.filter_valid_emails, es.FILTER_VALID_EMAILS_SQL),
    "collect_emails": (emails.collect_emails, es.COLLECT_EMAILS_SQL),
    "join_emails": (emails.join_emails, es.JOIN_EMAILS_SQL),
    "pick_emails": (emails.pick_emails, es.PICK_EMAILS_SQL),
    "email_domain_counts": (emails.email_domain_counts, es.EMAIL_DOMAIN_COUNTS_SQL),
    "scan_tag_mapping": (tags.scan_tag_mapping, ts.SCAN_TAG_MAPPING_SQL),
    "resolve_tag_mapping": (tags.resolve_tag_mapping, ts.RESOLVE_TAG_MAPPING_SQL),
    "map_tags": (tags.map_tags, ts.MAP_TAGS_SQL),
    "dedupe_tags": (tags.dedupe_tags, ts.DEDUPE_TAGS_SQL),
    "concat_tags": (tags.concat_tags, ts.CONCAT_TAGS_SQL),
    "explode_tags": (tags.explode_tags, ts.EXPLODE_TAGS_SQL),
    "distinct_tag_pairs": (tags.distinct_tag_pairs, ts.DISTINCT_TAG_PAIRS_SQL),
    "tag_report": (tags.tag_report, ts.TAG_REPORT_SQL),
    "tag_cooccurrence": (tags.tag_cooccurrence, ts.TAG_COOCCURRENCE_SQL),
    "tag_mapping_coverage": (tags.tag_mapping_coverage, ts.TAG_MAPPING_COVERAGE_SQL),
    "constituent_import": (onboarding.constituent_import, os_.CONSTITUENT_IMPORT_SQL),
    "qa_report": (onboarding.qa_report, os_.QA_REPORT_SQL),
    "donation_rollup_stream": (streaming.donation_rollup_stream, ss.DONATION_ROLLUP_STREAM_SQL),
    "daily_export_totals_stream": (streaming.daily_export_totals_stream, ss.DAILY_EXPORT_TOTALS_STREAM_SQL),
    "late_donation_arrivals": (streaming.late_donation_arrivals, ss.LATE_DONATION_ARRIVALS_SQL),
    "thank_you_letters": (streaming.thank_you_letters, ss.THANK_YOU_LETTERS_SQL),
    "tag_report_stream": (streaming.tag_report_stream, ss.TAG_REPORT_STREAM_SQL),
}
