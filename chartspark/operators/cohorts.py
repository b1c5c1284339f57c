"""Select patient cohorts from declarative inclusion and exclusion criteria.

The index definition filters the records that qualify a visit, and a patient's earliest qualifying
visit is their index visit. Each of the ``criteria`` is then evaluated on the patient's records::

    {"name": "no_prior_stay", "relation": "visits", "days": [-365, -1], "excluded": true,
     "where": {"field": "department_id", "operator": "=", "value": "INPATIENT"}}

``where`` is a filter on one of the ``RELATIONS``. ``days`` is an inclusive window relative to the
index date, and either bound may be null; ``"on_index_visit": true`` checks only the index visit.
A criterion is met if a matching record exists or, when ``excluded`` is set, if none does.

Records take their patient and date from their visit, which must have taken place and have both.
Deleted records are included unless the filter excludes them; sections are never deleted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    datediff,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from chartspark.operators.charts import Charts
from chartspark.operators.filters import Filter, label_matches
from chartspark.operators.sections import candidate_sections, exams
from chartspark.operators.sections.style import Style
from chartspark.profiles import HISTORY
from chartspark.sources.hospital import Hospital
from chartspark.sources.scratch import materialize

_INDEX_RULE_NAME = "index"


def _join_registrations_to_visits(hospital: Hospital) -> DataFrame:
    visits = hospital["visits"].select("registration_id", "visit_id")
    return hospital["registrations"].join(visits, "registration_id")


RELATIONS: dict[str, Callable[[Hospital], DataFrame]] = {
    "visits": lambda hospital: hospital["visits"],
    "registrations": _join_registrations_to_visits,
    "chart_entries": lambda hospital: hospital["chart_entries"],
    "exam_orders": lambda hospital: hospital["exam_orders"],
    "laboratory": lambda hospital: exams.laboratory(
        Charts(hospital), Style.of(hospital, HISTORY)
    ),
    "sections": lambda hospital: candidate_sections(Charts(hospital), HISTORY),
}


@dataclass(frozen=True)
class Criterion:
    name: str
    relation: str
    where: Filter = None
    days: Sequence[int | None] | None = None
    on_index_visit: bool = False
    excluded: bool = False

    @classmethod
    def of(cls, fields: Mapping[str, Any]) -> "Criterion":
        try:
            return cls(**fields)
        except TypeError as exc:
            raise ValueError(f"not a criterion: {fields!r}") from exc

    def __post_init__(self) -> None:
        if self.relation not in RELATIONS:
            valid_relations = ", ".join(RELATIONS)
            raise ValueError(
                f"unknown relation {self.relation!r}; expected one of {valid_relations}"
            )
        match self.days:
            case None | [int() | None, None] | [None, int()]:
                return
            case [int(first_day), int(last_day)] if first_day <= last_day:
                return
        raise ValueError(f"days must be a first and a last day, not {self.days!r}")

    def holds(self) -> Column:
        """Return an aggregate that tests this criterion on a patient's rule matches.

        The input rows must include the index visit columns.
        """
        days_from_index = datediff("visit_date", "index_date")
        first_day, last_day = self.days or (None, None)
        is_match = col("filter_name") == self.name
        if first_day is not None:
            is_match &= days_from_index >= first_day
        if last_day is not None:
            is_match &= days_from_index <= last_day
        if self.on_index_visit:
            is_match &= (days_from_index == 0) & array_contains(
                "on_index_visit", self.name
            )
        return bool_or(is_match) != bool(self.excluded)


def evaluate_cohort_criteria(
    hospital: Hospital, index: Mapping[str, Any], criteria: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Return each patient's index visit id and date, is_member, and first failed_criterion.

    Patients without an index visit are omitted, and same-day ties go to the smallest visit id.
    Each relation is scanned once for all its criteria. Matches are deduplicated by day, which
    bounds the rows per patient even for a shared placeholder MRN.
    """
    index_rule = Criterion.of({**index, "name": _INDEX_RULE_NAME})
    rules = list(map(Criterion.of, criteria))
    if index_rule != Criterion(_INDEX_RULE_NAME, index_rule.relation, index_rule.where):
        raise ValueError("the index takes only a relation and a filter")
    if len({rule.name for rule in [index_rule, *rules]}) <= len(rules):
        raise ValueError(
            f"criteria need different names, other than {_INDEX_RULE_NAME!r}"
        )

    visit_matches = materialize(
        _match_rules_by_visit(hospital, [index_rule, *rules]), "findings"
    )
    earliest_visit = F.min(struct("visit_date", "visit_id", "met")).alias("visit")
    index_visits = (
        visit_matches.where(array_contains("met", _INDEX_RULE_NAME))
        .groupBy("mrn")
        .agg(earliest_visit)
    )
    index_visits = index_visits["mrn", "visit.*"].toDF(
        "mrn", "index_date", "index_visit_id", "on_index_visit"
    )
    daily_matches = visit_matches.select(
        "mrn", "visit_date", explode("met").alias("filter_name")
    ).distinct()
    failures = (when(~rule.holds(), rule.name) for rule in rules)
    group_keys = "mrn", "index_visit_id", "index_date"
    return (
        daily_matches.join(index_visits, "mrn")
        .groupBy(*group_keys)
        .agg(coalesce(*failures, lit(None).cast("string")).alias("failed_criterion"))
        .select(
            *group_keys,
            isnull("failed_criterion").alias("is_member"),
            "failed_criterion",
        )
    )


def _match_rules_by_visit(hospital: Hospital, rules: Sequence[Criterion]) -> DataFrame:
    """Return the visits that match at least one rule, with the matched rule names in ``met``."""
    filters_by_relation: dict[str, dict[str, Filter]] = {}
    for rule in rules:
        filters_by_relation.setdefault(rule.relation, {})[rule.name] = rule.where
    labelled_dfs = (
        label_matches(RELATIONS[name](hospital), filters)
        for name, filters in filters_by_relation.items()
    )
    matches = reduce(
        DataFrame.union, (df["visit_id", "filter_name"] for df in labelled_dfs)
    )
    matched_rules = matches.groupBy("visit_id").agg(
        collect_set("filter_name").alias("met")
    )
    return (
        hospital.held_visits()["visit_id", "mrn", "visit_date"]
        .dropna()
        .join(matched_rules, "visit_id")
    )
