"""Catalog of the jobs that read only the source extracts, by name."""

from carryover.plans import accounts, cohort, contacts, officers, profiling, returns, service_analysis

JOBS = {
    "active_employers": cohort.active_employers,
    "active_cutoff_sweep": cohort.active_cutoff_sweep,
    "load_accounts": accounts.load_accounts,
    "load_accounts_dev": accounts.load_accounts_dev,
    "validate_accounts": accounts.validate_accounts,
    "account_acceptance_checks": accounts.account_acceptance_checks,
    "quality_score": accounts.quality_score,
    "duplicate_external_ids": accounts.duplicate_external_ids,
    "dedup_registry": accounts.dedup_registry,
    "registry_enrichment_funnel": accounts.registry_enrichment_funnel,
    "load_contacts": contacts.load_contacts,
    "current_employer_per_worker": contacts.current_employer_per_worker,
    "latest_officer_per_worker": contacts.latest_officer_per_worker,
    "decode_worker_codes": contacts.decode_worker_codes,
    "derive_relations": contacts.derive_relations,
    "linkage_rate": contacts.linkage_rate,
    "reconcile_contacts": contacts.reconcile_contacts,
    "contact_acceptance_checks": contacts.contact_acceptance_checks,
    "field_report": contacts.field_report,
    "validate_contacts": contacts.validate_contacts,
    "load_contacts_dev": contacts.load_contacts_dev,
    "load_returns": returns.load_returns,
    "load_return_families": returns.load_return_families,
    "load_return_families_rejected": returns.load_return_families_rejected,
    "return_request_fields": returns.return_request_fields,
    "quarantine_returns": returns.quarantine_returns,
    "first_invoice_per_return": returns.first_invoice_per_return,
    "validate_returns": returns.validate_returns,
    "return_filter_funnel": returns.return_filter_funnel,
    "nest_service_lines": returns.nest_service_lines,
    "pack_requests": returns.pack_requests,
    "build_requests": returns.build_requests,
    "rollup_return_service": returns.rollup_return_service,
    "late_service_lines": returns.late_service_lines,
    "invoice_coverage": returns.invoice_coverage,
    "officer_workload": officers.officer_workload,
    "officer_roster_summary": officers.officer_roster_summary,
    "orphan_officer_codes": officers.orphan_officer_codes,
    "officer_name_matches": officers.officer_name_matches,
    "provision_officers": officers.provision_officers,
    "return_period_gaps": service_analysis.return_period_gaps,
    "service_outside_spells": service_analysis.service_outside_spells,
    "wages_by_employer_state": service_analysis.wages_by_employer_state,
}
JOBS.update({name: getattr(profiling, name) for name in [
    "column_population", "text_length_profile", "phone_length_histogram", "phone_prefix_profile",
    "phone_pair_profile", "column_catalog", "search_catalog", "candidate_column_coverage", "search_values",
    "search_code_sets", "table_inventory", "key_counts", "code_value_counts", "union_delegate_counts",
    "wage_summary", "employment_date_summary", "owner_perform_counts", "spell_overlaps", "employer_headcount",
    "employer_size_bands", "id_range_coverage", "service_by_year", "orphan_references", "field_length_violations",
    "non_numeric_values", "domain_violations", "invalid_emails", "amount_overflow", "sample_column_values",
    "check_source_schema", "title_gender_shares", "unknown_codes", "duplicate_emails", "missing_required_fields",
    "contact_channel_coverage", "register_key_overlap", "approx_workers_per_employer", "approx_wage_quantiles",
    "approx_busy_officers", "approx_distinct_profile", "full_addresses", "recent_period_activity", "dependent_counts",
    "employers_by_start_year", "address_quality",
]})
