"""Export precomputed history responses for every patient."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from chartspark.functions.clinical import is_kind
from chartspark.operators.charts import SELECTION_KEYS, load_charts
from chartspark.operators.documents import build_documents
from chartspark.operators.replies import serialize_replies
from chartspark.operators.selection import history_order, get_latest_visits
from chartspark.profiles import get_profile
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output
from chartspark.sources.scratch import materialize


def patient_history_json_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_n: int = 5,
    profile: str = "v2",
) -> DataFrame:
    """Write each patient's latest visits to ``replies`` as the JSON response that clients expect.

    ``profile`` selects the format: v2, v1 or extract. Each response is a single string, so
    ``last_n`` is required to bound its size.
    """
    if last_n < 1:
        raise ValueError(f"last_n must be positive, not {last_n}")
    output_profile = get_profile(profile)
    hospital = Hospital.at(spark, source)
    patients = hospital["persons"].where(is_kind("patient")).select("person_id")
    registrations = hospital["registrations"].select(
        "registration_id", col("mrn").alias("person_id")
    )
    # As in a history request, only positive numbers are valid MRNs.
    visits = hospital.held_visits().join(
        registrations.where(col("person_id") > 0), "registration_id"
    )
    # Apply the limit before joining to patients, so even a hot key has at most last_n rows.
    latest_visits = get_latest_visits(visits, "person_id", last_n).join(
        patients, "person_id"
    )
    doc_no = row_number().over(
        Window.partitionBy("person_id").orderBy(*history_order())
    )
    numbered_visits = latest_visits.select(
        "person_id", doc_no.alias("doc_no"), *SELECTION_KEYS
    )
    selected_visits = materialize(numbered_visits, "picks")

    document_keys = selected_visits.select("person_id", "doc_no", "visit_id")
    documents = build_documents(
        load_charts(hospital, selected_visits), output_profile
    ).join(document_keys, "visit_id")
    responses = serialize_replies(
        patients, documents, "person_id", ["doc_no"], output_profile
    )
    table = Output.under(spark, output, "replies")
    return table.publish(responses.withColumnRenamed("person_id", "mrn"))
