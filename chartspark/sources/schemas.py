"""Schema definitions for all source relations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
ID = LongType()
INTEGER = IntegerType()
BOOLEAN = BooleanType()
DATE = DateType()
AMOUNT = DecimalType(18, 2)
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


RELATION_SCHEMAS = {
    "persons": columns(
        person_id=ID, kind=TEXT, full_name=TEXT, date_of_birth=DATE, gender=TEXT
    ),
    "registrations": columns(
        registration_id=ID,
        registration_no=TEXT,
        mrn=ID,
        guest_id=ID,
        gc_triage=TEXT,
        is_pregnant=BOOLEAN,
        age_in_year=INTEGER,
    ),
    "visits": columns(
        visit_id=ID,
        registration_id=ID,
        registration_no=TEXT,
        mrn=ID,
        patient_name=TEXT,
        date_of_birth=DATE,
        gender=TEXT,
        visit_date=DATE,
        visit_time=TEXT,
        department_id=TEXT,
        service_unit_name=TEXT,
        paramedic_name=TEXT,
        class_name=TEXT,
        gc_visit_status=TEXT,
        gc_case_type=TEXT,
        case_type=TEXT,
        visit_reason=TEXT,
        hospitalization_indication=TEXT,
        is_preventive_care=BOOLEAN,
        is_curative_care=BOOLEAN,
        is_rehabilitation_care=BOOLEAN,
        is_palliative_care=BOOLEAN,
        business_partner_name=TEXT,
        customer_type=TEXT,
        physician_name=TEXT,
        discharge_date=DATE,
        discharge_time=TEXT,
        gc_discharge_condition=TEXT,
        discharge_condition=TEXT,
        gc_discharge_method=TEXT,
        discharge_method=TEXT,
        discharge_remarks=TEXT,
        date_of_death=DATE,
        time_of_death=TEXT,
        los_in_day=INTEGER,
        referrer_name=TEXT,
        referral_to_name=TEXT,
        physician_discharged_by_name=TEXT,
        recorded_at=TIMESTAMP_NTZ,
    ),
    "chart_entries": columns(
        entry_id=ID,
        kind=TEXT,
        visit_id=ID,
        mrn=ID,
        entry_date=DATE,
        entry_time=TEXT,
        paramedic_name=TEXT,
        is_deleted=BOOLEAN,
        recorded_at=TIMESTAMP_NTZ,
        chief_complaint_text=TEXT,
        hpi_summary=TEXT,
        past_medical_history=TEXT,
        family_history=TEXT,
        diagnostic_result_summary=TEXT,
        planning_summary=TEXT,
        note_text=TEXT,
        created_by_name=TEXT,
        gc_patient_note_type=TEXT,
        gc_note_type=TEXT,
        gc_paramedic_master_type=TEXT,
        gc_diagnose_type=TEXT,
        diagnose_type=TEXT,
        diagnosis_text=TEXT,
        diagnose_name=TEXT,
        final_diagnosis_text=TEXT,
        is_compound=BOOLEAN,
        compound_drug_name=TEXT,
        medication_line=TEXT,
        drug_name=TEXT,
        dose=AMOUNT,
        dose_unit=TEXT,
        dosing_frequency=TEXT,
        route=TEXT,
        number_of_dosage=TEXT,
        dosing_unit=TEXT,
        procedure_name=TEXT,
        procedure_text=TEXT,
        visit_type_name=TEXT,
        appointment_notes=TEXT,
        gc_appointment_status=TEXT,
        pre_operative_diagnosis=TEXT,
        post_operative_diagnosis=TEXT,
        anesthesia_type=TEXT,
        hemorrhage=AMOUNT,
        referral_summary=TEXT,
        cancer_staging=TEXT,
        total_dosage=AMOUNT,
        hd_method=TEXT,
        hd_duration=AMOUNT,
        total_uf=AMOUNT,
        number_of_calories=AMOUNT,
        number_of_protein=AMOUNT,
        void_reason=TEXT,
        past_medical_summary=TEXT,
        allergen=TEXT,
    ),
    "detail_lines": columns(
        parent_id=ID,
        kind=TEXT,
        is_deleted=BOOLEAN,
        ro_system=TEXT,
        is_not_examined=BOOLEAN,
        is_normal=BOOLEAN,
        is_other=BOOLEAN,
        remarks=TEXT,
        vital_sign_label=TEXT,
        vital_sign_value=TEXT,
        gc_value_type=TEXT,
        value_unit=TEXT,
        meal_time=TEXT,
        meal_plan_name=TEXT,
        item_id=ID,
        test_result=TEXT,
    ),
    "exam_orders": columns(
        transaction_id=ID,
        kind=TEXT,
        item_id=ID,
        visit_id=ID,
        mrn=ID,
        transaction_date=DATE,
        transaction_time=TEXT,
        paramedic_name=TEXT,
        item_name=TEXT,
        is_deleted=BOOLEAN,
        recorded_at=TIMESTAMP_NTZ,
    ),
    "lab_results": columns(
        charge_transaction_id=ID,
        item_id=ID,
        fraction_name=TEXT,
        text_value=TEXT,
        metric_result_value=AMOUNT,
        metric_unit=TEXT,
        result_flag=TEXT,
        reference_range=TEXT,
        gc_lab_test_result_type=TEXT,
        min_metric_normal_value=AMOUNT,
        max_metric_normal_value=AMOUNT,
        text_normal_value=TEXT,
        item_display_order=INTEGER,
        fraction_display_order=INTEGER,
        recorded_at=TIMESTAMP_NTZ,
    ),
    "imaging_headers": columns(result_id=ID, charge_transaction_id=ID),
    "item_master": columns(
        item_id=ID, gc_item_type=TEXT, item_name=TEXT, is_deleted=BOOLEAN
    ),
    "setting_parameters": columns(
        healthcare_id=TEXT, parameter_code=TEXT, parameter_value=TEXT
    ),
    "api_requests": columns(
        request_id=ID,
        received_at=TIMESTAMP_NTZ,
        endpoint=TEXT,
        mrn=ID,
        patient_name=TEXT,
        date_from=TEXT,
        date_to=TEXT,
        last_n_visits=INTEGER,
        page_limit=INTEGER,
        last_visit_id=ID,
        item_type=TEXT,
        registration_id=ID,
        healthcare_id=TEXT,
        parameter_code=TEXT,
        parameter_codes=ArrayType(TEXT),
        parameter_value=TEXT,
    ),
    "service_logs": columns(host_name=TEXT, file_name=TEXT, line_no=ID, line_text=TEXT),
}

# Columns that are never null, by relation.
NON_NULLABLE_COLUMNS = {
    "persons": ("kind", "person_id"),
    "registrations": ("registration_id", "registration_no"),
    "visits": ("visit_id", "recorded_at"),
    "chart_entries": ("entry_id", "kind", "recorded_at"),
    "detail_lines": ("kind", "parent_id"),
    "exam_orders": ("transaction_id", "kind", "recorded_at"),
    "lab_results": ("charge_transaction_id", "recorded_at"),
    "imaging_headers": ("result_id",),
    "item_master": ("item_id",),
    "setting_parameters": ("healthcare_id", "parameter_code"),
    "api_requests": ("request_id", "received_at", "endpoint"),
    "service_logs": ("host_name", "file_name", "line_no", "line_text"),
}


def get_schema(relation: str) -> StructType:
    if relation not in RELATION_SCHEMAS:
        raise ValueError(
            f"unknown relation {relation!r}; expected one of {', '.join(RELATION_SCHEMAS)}"
        )
    return RELATION_SCHEMAS[relation]


def conform_to_schema(df: DataFrame, relation: str) -> DataFrame:
    """Select and cast the relation's columns in schema order, raising if any are missing."""
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in get_schema(relation)
    ]
    if df.dtypes == expected_dtypes:
        return df
    missing = [name for name, _ in expected_dtypes if name not in df.columns]
    if missing:
        raise ValueError(f"{relation} lacks the columns {', '.join(missing)}")
    return df.select(
        *(col(name).cast(data_type).alias(name) for name, data_type in expected_dtypes)
    )


def add_missing_columns(df: DataFrame, relation: str) -> DataFrame:
    """Add a typed null column for each column of the relation that ``df`` lacks."""
    existing_columns = set(df.columns)
    missing_fields = [
        field for field in get_schema(relation) if field.name not in existing_columns
    ]
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in missing_fields
    ]
    return df.selectExpr("*", *null_exprs) if null_exprs else df
