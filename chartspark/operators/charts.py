"""Load a set of visits and the source rows needed to build their documents."""

import math

from pyspark.sql import DataFrame

from chartspark.codes import Codes
from chartspark.functions.clinical import (
    is_current_allergy,
    is_kind,
    is_not_deleted,
    is_state_insured,
)
from chartspark.operators.id_sets import IdSet
from chartspark.session import run_concurrently
from chartspark.sources.hospital import Hospital
from chartspark.sources.layouts import Layout, Lookup, origin
from chartspark.sources.schemas import add_missing_columns
from chartspark.sources.scratch import materialize

# Join keys that link the selected visits to the other tables.
SELECTION_KEYS = ("visit_id", "mrn", "registration_no")
CHART_RELATIONS = (
    "visits",
    "chart_entries",
    "detail_lines",
    "exam_orders",
    "lab_results",
    "imaging_headers",
)

ENTRIES_WITH_LINES = ("review", "vitals", "nutrition")

# Above this fraction of all visits, pruning the tables costs more than it saves.
_MAX_SELECTIVE_FRACTION = 0.25


def _select_current_allergies(entries: DataFrame, _: Codes) -> DataFrame:
    return entries.where(is_current_allergy()).select(
        "kind", "mrn", "allergen", *origin(entries)
    )


def _select_insured_visits(visits: DataFrame, codes: Codes) -> DataFrame:
    payer_columns = "registration_no", "business_partner_name", "customer_type"
    return visits.select(*payer_columns, *origin(visits)).where(is_state_insured(codes))


ENTRIES = Lookup(
    "entries", "chart_entries", "visit_id", lambda df, _: df.where(~is_kind("allergy"))
)
ALLERGIES = Lookup(
    "allergies", "chart_entries", "mrn", _select_current_allergies, is_costly=True
)
PAYERS = Lookup("payers", "visits", "registration_no", _select_insured_visits)
LINES = Lookup("lines", "detail_lines", "parent_id")
ORDERS = Lookup(
    "orders",
    "exam_orders",
    "visit_id",
    lambda orders, _: orders.where(is_not_deleted()),
)
RESULTS = Lookup("results", "lab_results", "charge_transaction_id")
REPORTS = Lookup("reports", "imaging_headers", "charge_transaction_id")
# Only needed by jobs that receive visit ids instead of visit rows.
VISITS = Lookup("visits", "visits", "visit_id")

# A source sorted by visit already serves every lookup efficiently except these two.
SCATTERED_LOOKUPS = ALLERGIES, PAYERS
CHART_LOOKUPS = *SCATTERED_LOOKUPS, ENTRIES, LINES, ORDERS, RESULTS, REPORTS


class Charts:
    """Selected visits, by default all that took place, with access to the hospital's tables."""

    def __init__(
        self,
        hospital: Hospital,
        visits: DataFrame | None = None,
        max_visits: float = math.inf,
    ):
        self.hospital = hospital
        self.visits = hospital.held_visits() if visits is None else visits
        self.most_visits = max_visits

    def entries(self) -> DataFrame:
        return self.hospital["chart_entries"]

    def lines(self) -> DataFrame:
        return self.hospital["detail_lines"]

    def orders(self) -> DataFrame:
        return self.hospital["exam_orders"].where(is_not_deleted())

    def lab_results(self) -> DataFrame:
        return self.hospital["lab_results"]

    def imaging_headers(self) -> DataFrame:
        return self.hospital["imaging_headers"]

    def allergies(self) -> DataFrame:
        return self.hospital["chart_entries"].where(is_current_allergy())

    def payers(self) -> DataFrame:
        """Return the visits, of any status, whose payer may apply to a selected visit."""
        return self.hospital["visits"]


def load_charts(
    hospital: Hospital, selection: DataFrame, visits: DataFrame | None = None
) -> Charts:
    """Load charts for the selected visits, pruning the tables if the selection is small enough.

    ``selection`` holds the ``SELECTION_KEYS`` of each visit and may contain duplicates. It should
    be materialized, so that Spark knows its size and broadcasts it only if it is small. The visit
    rows are looked up unless ``visits`` is provided.
    """
    hospital.open_all(*CHART_RELATIONS)
    id_sets = IdSet.per_column(selection.select(*SELECTION_KEYS))
    visit_ids = next(id_sets)
    if visits is None:
        visits = visit_ids.keep(hospital["visits"], "visit_id")
    if (
        visit_ids.is_listed
        or visit_ids.size <= _MAX_SELECTIVE_FRACTION * hospital["visits"].count()
    ):
        visits, lookup_rows = run_concurrently(
            hospital.spark,
            lambda: materialize(visits, "visits"),
            lambda: _read_pruned_lookups(Layout(hospital), visit_ids, *id_sets),
        )
        hospital = replace_relations(hospital, lookup_rows)
    return Charts(hospital, visits, visit_ids.size)


def load_charts_from_layout(
    layout: Layout, visits: DataFrame, extra_payers: DataFrame | None = None
) -> Charts:
    """Load charts for materialized visits from a layout, adding ``extra_payers`` to its payers."""
    visit_ids, *other_ids = IdSet.per_column(visits.select(*SELECTION_KEYS))
    lookup_rows = _read_pruned_lookups(layout, visit_ids, *other_ids)
    if extra_payers is not None:
        lookup_rows[PAYERS] = lookup_rows[PAYERS].union(
            _select_insured_visits(extra_payers, layout.hospital.codes)
        )
    return Charts(
        replace_relations(layout.hospital, lookup_rows), visits, visit_ids.size
    )


def replace_relations(hospital: Hospital, rows: dict[Lookup, DataFrame]) -> Hospital:
    """Return the hospital with each lookup's relation replaced by the given rows."""
    tables = {
        lookup.relation: add_missing_columns(df, lookup.relation)
        for lookup, df in rows.items()
    }
    return hospital.with_tables(**tables)


def _read_pruned_lookups(
    layout: Layout, visit_ids: IdSet, mrns: IdSet, registrations: IdSet
) -> dict[Lookup, DataFrame]:
    """Read only the rows needed for these visits' documents, with allergies unioned into entries.

    Every scan of a large table is filtered on its keys. Rows used by several steps are
    materialized, so that their table is scanned only once.
    """

    def read_entries() -> DataFrame:
        visit_entries = layout.rows(ENTRIES, visit_ids)
        allergies = layout.rows(ALLERGIES, mrns)
        return materialize(
            visit_entries.unionByName(allergies, allowMissingColumns=True), "entries"
        )

    def read_orders() -> tuple[DataFrame, IdSet]:
        orders_df = materialize(layout.rows(ORDERS, visit_ids), "orders")
        return orders_df, IdSet.of(orders_df.select("transaction_id"))

    entries, (orders, transaction_ids) = run_concurrently(
        layout.hospital.spark, read_entries, read_orders
    )
    reports = layout.rows(REPORTS, transaction_ids)
    entry_ids = entries.where(is_kind(*ENTRIES_WITH_LINES)).select("entry_id")
    # Ids can collide across kinds, so a few unrelated lines pass the filter; later joins drop them.
    parent_ids = entry_ids.union(reports.select("result_id"))
    # A small id set is collected in one pass; a large one is read repeatedly, so materialize it.
    parent_id_set = IdSet.of(
        parent_ids if visit_ids.is_listed else materialize(parent_ids, "parents")
    )
    return {
        PAYERS: layout.rows(PAYERS, registrations),
        ENTRIES: entries,
        LINES: layout.rows(LINES, parent_id_set),
        ORDERS: orders,
        RESULTS: layout.rows(RESULTS, transaction_ids),
        REPORTS: reports,
    }
