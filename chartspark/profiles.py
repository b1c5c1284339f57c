"""Output profiles for rendering a visit as a document.

A profile declares the sections, formatting and fields to use. All profiles share one query plan.
"""

from dataclasses import dataclass, replace

# Header fields of a history document, in output order.
HEADER_FIELDS = (
    "visit_id",
    "registration_id",
    "registration_no",
    "mrn",
    "patient_name",
    "date_of_birth",
    "gender",
    "visit_date",
    "visit_time",
    "department_id",
    "service_unit_name",
    "attending_physician_name",
    "class_name",
    "gc_visit_status",
    "gc_case_type",
    "case_type_text",
    "visit_reason",
    "hospitalization_indication",
    "dpjp_name",
    "discharge_date",
    "discharge_time",
    "gc_discharge_condition",
    "discharge_condition_text",
    "gc_discharge_method",
    "discharge_method_text",
    "discharge_remarks",
    "date_of_death",
    "time_of_death",
    "los_in_day",
    "referrer_name",
    "referral_to_name",
    "is_preventive_care",
    "is_curative_care",
    "is_rehabilitation_care",
    "is_palliative_care",
)

_CORE_SECTIONS = (
    "chief_complaint",
    "review_of_systems",
    "vital_signs",
    "diagnosis",
    "laboratory",
    "imaging",
    "medication",
    "notes",
    "procedure",
    "discharge",
)


@dataclass(frozen=True)
class Profile:
    """Configuration for a document's content and the JSON response envelope for a list of them."""

    name: str
    sections: tuple[str, ...]
    header_fields: tuple[str, ...]
    section_fields: tuple[str, ...] = (
        "section_type",
        "source_id",
        "section_date",
        "section_time",
        "author_name",
        "diagnosis_type",
        "is_abnormal",
        "section_text",
    )
    # Omit reference ranges from lab results, and route and quantity from medications.
    brief: bool = False
    # Include the final diagnosis and omit the author of early diagnoses.
    final_diagnoses: bool = False
    # Keep times as entered, and set is_abnormal to null instead of false in non-lab sections.
    as_recorded: bool = False
    # If set, include procedures only for this visit ID.
    procedures_only_of: int | None = None
    sections_key: str = "sections"
    pascal_case_header: bool = True
    reply_root: str | None = "Visits"
    empty_reply: str | None = "[]"


HISTORY_V1 = Profile(
    name="v1",
    sections=(*_CORE_SECTIONS, "complaint_fallback", "follow_up"),
    header_fields=HEADER_FIELDS,
    final_diagnoses=True,
    as_recorded=True,
    sections_key="Sections",
    empty_reply='{"Visits":[]}',
)

HISTORY = Profile(
    name="v2",
    sections=(
        *_CORE_SECTIONS,
        "allergy",
        "surgery",
        "radiotherapy",
        "hemodialysis",
        "nutrition",
    ),
    header_fields=(*HEADER_FIELDS, "registration_date", "is_bpjs"),
)

EXTRACT = Profile(
    name="extract",
    sections=HISTORY.sections,
    header_fields=(
        "visit_id",
        "registration_no",
        "mrn",
        "paramedic_name",
        "registration_date",
        "is_bpjs",
    ),
    section_fields=("section_type", "section_date", "author_name", "section_text"),
    brief=True,
    pascal_case_header=False,
    reply_root=None,
    empty_reply=None,
)

# Preserves two quirks of older extracts for consumers that need backward-compatible output.
LEGACY_EXTRACT = replace(
    EXTRACT, sections=(*EXTRACT.sections, "discharge_condition"), procedures_only_of=552
)

PROFILES = {profile.name: profile for profile in (HISTORY_V1, HISTORY, EXTRACT)}


def get_profile(name: str) -> Profile:
    if name not in PROFILES:
        raise ValueError(
            f"unknown profile {name!r}; expected one of {', '.join(PROFILES)}"
        )
    return PROFILES[name]
