"""Select a patient cohort for a study or care programme and export its documents."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chartspark.operators.charts import SELECTION_KEYS, load_charts
from chartspark.operators.cohorts import evaluate_cohort_criteria
from chartspark.operators.documents import build_documents
from chartspark.operators.filters import condition
from chartspark.operators.skew import salted_join
from chartspark.plans.extract.documents import filter_extractable_visits
from chartspark.profiles import EXTRACT
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output, resolve_output_folder
from chartspark.sources.scratch import materialize

# A diagnosis of diabetes or hypertension.
CHRONIC_DIAGNOSIS = {
    "relation": "chart_entries",
    "where": [
        condition("kind", "=", "diagnosis"),
        condition("is_deleted", "=", False),
        condition("diagnose_name", "IN", ["Kencing manis", "Tekanan darah tinggi"]),
    ],
}
ADULTS_AT_RISK = (
    {
        "name": "adult",
        "relation": "registrations",
        "where": condition("age_in_year", ">=", 18),
        "on_index_visit": True,
    },
    {
        "name": "abnormal_lab",
        "relation": "laboratory",
        "where": condition("is_abnormal", "=", True),
        "days": [-30, 90],
    },
    {
        "name": "no_prior_stay",
        "relation": "visits",
        "where": condition("department_id", "=", "INPATIENT"),
        "days": [-365, -1],
        "excluded": True,
    },
)


def select_patient_cohort(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    index: Mapping[str, Any] = CHRONIC_DIAGNOSIS,
    criteria: Sequence[Mapping[str, Any]] = ADULTS_AT_RISK,
) -> DataFrame:
    """Evaluate the criteria for every patient with an index visit and export members' documents.

    See ``chartspark.operators.cohorts`` for ``index`` and ``criteria``. Writes and returns the
    ``cohort`` table, in which failed_criterion is the first unmet criterion, and reports how many
    patients each criterion excluded. The members' full extract is written to ``documents``.
    """
    hospital = Hospital.at(spark, source)
    output = resolve_output_folder(spark, output)
    evaluated_patients = materialize(
        evaluate_cohort_criteria(hospital, index, criteria), "judged"
    )
    members = evaluated_patients.where("is_member").select("mrn")
    visits = (
        filter_extractable_visits(hospital["visits"], hospital)
        .select(*SELECTION_KEYS)
        .dropna(subset="mrn")
    )
    member_visits = salted_join(
        visits, members, ["mrn"], "left_semi", spread_by="visit_id"
    )
    documents = build_documents(
        load_charts(hospital, materialize(member_visits, "chosen")), EXTRACT
    )
    Output.under(spark, output, "documents").publish(documents)

    table = Output.under(spark, output, "cohort")
    cohort = table.publish(evaluated_patients)
    counts = dict(cohort.groupBy("failed_criterion").count().collect())
    exclusion_counts = {
        criterion["name"]: counts.get(criterion["name"], 0) for criterion in criteria
    }
    table.report(members=counts.get(None, 0), turned_away=exclusion_counts)
    return cohort
