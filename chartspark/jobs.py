"""Registry of CLI jobs, in the order they appear in the help text."""

from chartspark.models import diagnosis, length_of_stay, readmission, segments
from chartspark.plans.clinical import cohort, laboratory, medication, patients, vitals
from chartspark.plans.exchange import tables as exchange
from chartspark.plans.extract import backfill, changes, polling, refresh, requests
from chartspark.plans.extract import documents as extract
from chartspark.plans.filters import saved as filters
from chartspark.plans.gateway import access, lookups, settings, validation
from chartspark.plans.history import batch, export, single
from chartspark.plans.history import visits as person_visits
from chartspark.plans.logs import latency, runs
from chartspark.plans.logs import reports as log_reports
from chartspark.plans.quality import audit, linkage, records
from chartspark.plans.search import keywords
from chartspark.plans.search import visits as search
from chartspark.plans.sections import tables as sections
from chartspark.plans.utilization import continuity, volumes, wards
from chartspark.streaming import compaction, live_logs, watch
from chartspark.streaming import logs as log_streams

JOBS = (
    extract.extract_visit_documents,
    extract.extract_documents_legacy,
    extract.extract_document_parts,
    extract.extract_visit_page,
    extract.extract_page,
    backfill.extract_paged_backfill,
    polling.extract_page_replies,
    polling.visits_missed_by_cursor,
    refresh.refresh_document_store,
    changes.compare_extracts,
    requests.extract_request_batch,
    requests.answered_page,
    single.patient_history,
    single.patient_history_reply,
    single.patient_history_by_mrn,
    single.patient_history_by_name,
    single.patient_history_v1,
    batch.patient_history_batch,
    export.patient_history_json_export,
    person_visits.last_visits_per_person,
    person_visits.past_history_with_vitals,
    sections.visit_header,
    sections.visit_sections,
    sections.visit_sections_v1,
    sections.section_chief_complaint,
    sections.section_complaint_fallback,
    sections.section_review_of_systems,
    sections.section_vital_signs,
    sections.section_diagnosis,
    sections.section_laboratory,
    sections.section_imaging,
    sections.section_medication,
    sections.section_notes,
    sections.section_procedure,
    sections.section_discharge,
    sections.section_follow_up,
    sections.section_allergy,
    sections.section_surgery,
    sections.section_radiotherapy,
    sections.section_hemodialysis,
    sections.section_nutrition,
    lookups.catalog_items,
    lookups.list_catalog_items,
    lookups.facility_settings,
    lookups.list_settings,
    lookups.get_settings,
    lookups.registration,
    lookups.registration_with_visits,
    settings.insert_settings,
    settings.update_settings,
    settings.delete_settings,
    settings.merge_setting_changes,
    settings.change_one_setting,
    validation.validate_api_requests,
    access.patient_access_report,
    filters.filter_table,
    filters.filter_by_comparison,
    filters.filter_by_membership,
    filters.filter_by_pattern,
    filters.filter_by_tree,
    filters.filter_by_raw_predicate,
    exchange.load_relation,
    exchange.load_database_table,
    exchange.load_replies,
    exchange.export_json_rows,
    log_reports.parse_log_folder,
    log_reports.search_logs_by_time,
    log_reports.tail_log_files,
    log_reports.last_error_per_service,
    log_reports.log_error_incidents,
    latency.endpoint_latency,
    runs.service_run_history,
    laboratory.abnormal_lab_rates,
    laboratory.lab_result_trends,
    laboratory.approx_lab_percentiles,
    laboratory.pending_exam_orders,
    medication.weight_at_prescription,
    medication.allergy_prescription_conflicts,
    patients.patient_summary,
    patients.top_diagnoses_per_unit,
    cohort.select_patient_cohort,
    vitals.latest_vital_signs,
    continuity.readmissions_within_30_days,
    continuity.follow_up_adherence,
    continuity.care_episodes,
    volumes.visit_payer_mix,
    volumes.approx_distinct_patients,
    wards.daily_inpatient_census,
    wards.discharge_outcomes,
    audit.source_integrity_audit,
    linkage.link_person_records,
    records.normalize_clock_times,
    records.documentation_completeness,
    search.search_visit_documents,
    keywords.build_search_index,
    keywords.update_search_index,
    keywords.search_index,
    search.retrieve_visits_by_meaning,
    diagnosis.suggest_diagnosis,
    length_of_stay.predict_length_of_stay,
    readmission.predict_readmission,
    segments.segment_patients,
    live_logs.follow_logs,
    log_streams.load_shipped_logs,
    watch.watch_visits,
    watch.watch_history_requests,
    watch.watch_setting_changes,
    watch.watch_lab_results,
    watch.watch_log_levels,
    compaction.compact_output,
    compaction.read_new_batches,
    compaction.purge_layout,
    compaction.list_unused_folders,
)
