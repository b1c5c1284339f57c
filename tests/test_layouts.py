"""Tests that layouts and batched reads match the source, at a cost independent of its size."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import chain
from pathlib import Path

import pytest

from chartspark import Hospital
from chartspark.operators import name_index
from chartspark.operators.charts import ALLERGIES, ENTRIES, load_charts_from_layout
from chartspark.operators.id_sets import MAX_LISTED_IDS_CONF, IdSet
from chartspark.operators.name_index import NAME_LOOKUPS, find_persons_by_name
from chartspark.plans.extract.backfill import extract_paged_backfill
from chartspark.plans.history.batch import patient_history_batch
from chartspark.sources import layouts
from chartspark.sources.files import write_files
from chartspark.sources.layouts import ROWS_PER_FILE_CONF, Layout, Lookup
from chartspark.streaming.compaction import list_unused_folders, purge_layout
from tests.support.compare import collect_sorted_column
from tests.support.tables import (
    make_entry,
    make_line,
    order,
    result,
    count_rows_read,
    settings,
    visit,
    write_table,
)


def allergies(*mrns: int | None) -> list[dict]:
    return [
        make_entry("allergy", visit_id=None, mrn=mrn, allergen=f"a{mrn}")
        for mrn in mrns
    ]


def make_patients(*names: str | None, first: int = 1) -> list[dict]:
    numbered_names = enumerate(names, first)
    return [
        {"kind": "patient", "person_id": n, "full_name": name}
        for n, name in numbered_names
    ]


class AllergyArchiveHarness:
    """Adds, overwrites and removes allergy source files, and refreshes the layout built on them."""

    def __init__(self, spark, source: Path, output: str):
        self.hospital = Hospital(spark, str(source))
        self.layout = f"{output}/layout"
        self.files = source / "chart_entries.parquet"
        self.mrns = {}

    def write(self, name: str, mrns: Sequence[int]) -> None:
        self.mrns[name] = mrns
        write_table(self.files / f"{name}.parquet", "chart_entries", allergies(*mrns))

    def hide(self, name: str) -> None:
        (self.files / f"{name}.parquet").rename(self.files.parent / name)

    def restore(self, name: str) -> None:
        (self.files.parent / name).rename(self.files / f"{name}.parquet")

    def refreshed(self) -> Layout:
        return Layout.refreshed(self.hospital, self.layout, [ALLERGIES])

    def found(self):
        return self.refreshed().rows(
            ALLERGIES, IdSet.of(self.hospital.spark.range(5000))
        )

    def assert_found(self) -> None:
        mrns_per_file = (self.mrns[file.stem] for file in self.files.iterdir())
        assert collect_sorted_column(self.found(), "mrn") == sorted(
            chain(*mrns_per_file)
        )


@pytest.fixture
def archive(spark, tmp_path, output):
    """Return a harness with one large and two small source files loaded into one layout run."""
    archive = AllergyArchiveHarness(spark, tmp_path / "source", output)
    for name, mrns in {"old": range(2000), "east": [3000], "west": [4000]}.items():
        archive.write(name, mrns)
    archive.refreshed()
    return archive


def test_layout_tracks_added_and_removed_files_and_prunes_files_on_read(
    spark, tmp_path, output
):
    table_dir = tmp_path / "source" / "chart_entries.parquet"
    write_table(
        table_dir / "old.parquet",
        "chart_entries",
        allergies(*range(2000), *[7] * 300, None),
    )

    def refresh_layout() -> Layout:
        with settings(spark, {ROWS_PER_FILE_CONF: "100"}):
            return Layout.refreshed(
                Hospital(spark, str(table_dir.parent)), output, [ALLERGIES]
            )

    def read_allergies(layout: Layout, max_listed_ids: int = 9):
        with settings(spark, {MAX_LISTED_IDS_CONF: str(max_listed_ids)}):
            return layout.rows(ALLERGIES, IdSet.of(spark.range(7, 3000, 900)))

    layout = refresh_layout()
    for df in (read_allergies(layout), read_allergies(layout, max_listed_ids=1)):
        assert (
            collect_sorted_column(df, "mrn") == [7] * 301 + [907, 1807]
            and len(df.inputFiles()) <= 6
        )

    paths_before = set(Path(output).rglob("*"))
    assert (
        count_rows_read(spark, refresh_layout) < 10
        and set(Path(output).rglob("*")) == paths_before
    )
    for name in ("new", "newer", "newest"):
        write_table(table_dir / f"{name}.parquet", "chart_entries", allergies(2707))
        assert count_rows_read(spark, refresh_layout) < 100
    assert collect_sorted_column(read_allergies(refresh_layout()), "mrn")[301:] == [
        907,
        1807,
        2707,
        2707,
        2707,
    ]
    (table_dir / "old.parquet").unlink()
    assert collect_sorted_column(read_allergies(refresh_layout()), "mrn") == [2707] * 3


@pytest.mark.parametrize(
    "lookup, kept, passes", [(ALLERGIES, 2, 1), (ENTRIES, 3001, 3)]
)
def test_initial_load_needs_no_extra_scan_to_count_rows(
    spark, hospital_of, output, lookup, kept, passes
):
    notes = [make_entry("note", visit_id=n) for n in (*range(3000), 5, None)]
    hospital = Hospital(spark, hospital_of(chart_entries=notes + allergies(7, 7, None)))
    rows_read = count_rows_read(
        spark, lambda: Layout.refreshed(hospital, output, [lookup])
    )
    assert rows_read < (passes + 0.1) * len(notes)
    layout = Layout.refreshed(hospital, output, [lookup])
    assert layout.rows(lookup, IdSet.of(spark.range(3000))).count() == kept


@pytest.mark.parametrize("is_costly", [False, True])
def test_initial_load_writes_larger_files_to_respect_max_file_count(
    spark, hospital_of, output, monkeypatch, is_costly
):
    monkeypatch.setattr(layouts, "_MOST_FILES", 4)
    hospital = Hospital(spark, hospital_of(chart_entries=allergies(*range(2000))))
    with settings(spark, {ROWS_PER_FILE_CONF: "10"}):
        Layout.refreshed(hospital, output, [replace(ALLERGIES, is_costly=is_costly)])
    assert len(list(Path(output).rglob("rows-*/*.parquet"))) == 4


def test_detail_line_parents_are_looked_up_once_for_many_visits(spark, hospital_of):
    notes = [make_entry("note", n, visit_id=n % 9) for n in range(9000)]
    vitals = [make_entry("vitals", n, visit_id=n) for n in (*range(9), 3, 99)]
    source = hospital_of(
        visits=[visit(n) for n in range(9)],
        chart_entries=[
            *notes,
            *vitals,
            make_entry("vitals", None),
            make_entry("vitals", 50, visit_id=None),
        ],
        detail_lines=[make_line("vitals", n) for n in (3, 3, 8, 50, 99, None)]
        + [make_line("imaging", 70)],
        exam_orders=[order("imaging", 5)],
        imaging_headers=[
            {"result_id": 70, "charge_transaction_id": n} for n in (5, 5, None)
        ],
    )
    hospital, parent_ids = Hospital(spark, source), []

    def collect_parent_ids() -> None:
        parent_ids.extend(
            collect_sorted_column(
                load_charts_from_layout(Layout(hospital), hospital["visits"]).lines(),
                "parent_id",
            )
        )

    with settings(spark, {MAX_LISTED_IDS_CONF: "2"}):
        assert count_rows_read(spark, collect_parent_ids) < 2.5 * len(notes)
    assert parent_ids == [3, 3, 8, 70]


def test_refresh_is_incremental_even_on_first_file_change(spark, output, archive):
    for name, mrns in [
        ("east", [3001, 3002]),
        ("west", [4001]),
        ("east", [3003]),
        ("west", []),
    ]:
        archive.write(name, mrns)
        assert count_rows_read(spark, archive.refreshed) < 200
        archive.assert_found()

    unused_folders = {
        Path(folder).name
        for folder in collect_sorted_column(
            list_unused_folders(spark, output), "folder"
        )
    }
    assert unused_folders and not unused_folders & {
        Path(file).parent.name for file in archive.found().inputFiles()
    }


def test_purge_removes_deleted_rows_from_active_folders(spark, output, archive):
    def read_mrns_from_active_folders() -> list[int]:
        unused_folders = {
            Path(folder).name
            for folder in collect_sorted_column(
                list_unused_folders(spark, output), "folder"
            )
        }
        active_folders = [
            str(folder)
            for folder in Path(output).rglob("rows-*")
            if folder.name not in unused_folders
        ]
        return collect_sorted_column(spark.read.parquet(*active_folders), "mrn")

    archive.hide("east")
    archive.assert_found()
    pre_purge_df = archive.found()
    assert read_mrns_from_active_folders()[2000:] == [3000, 4000]
    assert purge_layout(spark, output).collect() == [("allergies", 1)]
    assert (
        read_mrns_from_active_folders()
        == collect_sorted_column(pre_purge_df, "mrn")
        == [*range(2000), 4000]
    )
    assert purge_layout(spark, output).collect() == [("allergies", 0)]

    archive.restore("east")
    archive.assert_found()
    with pytest.raises(ValueError, match="no layout"):
        purge_layout(spark, f"{output}/elsewhere")


def test_purge_retries_after_concurrent_refresh(spark, output, archive, monkeypatch):
    def refresh_then_write(*args, original_write=layouts._write_run):
        monkeypatch.undo()
        archive.write("west", [4001])
        archive.refreshed()
        return original_write(*args)

    archive.hide("east")
    archive.refreshed()
    monkeypatch.setattr(layouts, "_write_run", refresh_then_write)
    assert purge_layout(spark, output).collect() == [("allergies", 2)]
    archive.assert_found()


def test_restored_file_is_not_duplicated_and_mostly_deleted_run_is_rewritten(
    spark, archive
):
    for operation, name in [
        (archive.hide, "east"),
        (archive.restore, "east"),
        (archive.hide, "old"),
    ]:
        operation(name)
        archive.assert_found()
    assert collect_sorted_column(
        spark.read.parquet(*archive.found().inputFiles()), "mrn"
    ) == [3000, 4000]


def test_lookup_that_drops_origin_column_is_rejected(archive):
    lookup_without_origin = Lookup(
        "mrns", "chart_entries", "mrn", lambda df, _: df.select("mrn")
    )
    with pytest.raises(ValueError, match="origin"):
        Layout.refreshed(archive.hospital, archive.layout, [lookup_without_origin])


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_layout_reads_each_file_format_with_extra_source_columns(
    spark, tmp_path, output, file_format
):
    write_table(tmp_path / "rows.parquet", "chart_entries", allergies(1, 2))
    df = spark.read.parquet(f"{tmp_path}/rows.parquet").selectExpr(
        "'mine' AS file", "*"
    )
    write_files(df, f"{tmp_path}/sourcé 1/chart_entries.{file_format}", file_format)
    hospital = Hospital(spark, f"{tmp_path}/sourcé 1", file_format)
    layout = Layout.refreshed(hospital, output, [ALLERGIES])
    assert collect_sorted_column(
        layout.rows(ALLERGIES, IdSet.of(spark.range(2))), "allergen"
    ) == ["a1"]


def test_ten_commit_backfill_reads_less_than_twice_the_rows_of_single_commit(
    spark, samples
):
    def count_backfill_rows_read(pages_per_commit: int) -> int:
        source = str(samples / "sf0.01")
        return count_rows_read(
            spark,
            lambda: extract_paged_backfill(spark, source, None, 230, pages_per_commit),
        )

    assert 0 < count_backfill_rows_read(1) < 2 * count_backfill_rows_read(1000)


def test_name_index_matches_full_scan_after_incremental_refresh(
    spark, tmp_path, output
):
    # The patient names are synthetic.
    table_dir = tmp_path / "source" / "persons.parquet"
    write_table(
        table_dir / "a.parquet",
        "persons",
        make_patients("Ana Wiralok", "BUDI", "Ñoño %", "", None),
    )
    hospital = Hospital(spark, str(table_dir.parent))
    Layout.refreshed(hospital, output, NAME_LOOKUPS)
    write_table(table_dir / "b.parquet", "persons", make_patients("budi", first=6))
    layout = Layout.refreshed(hospital, output, NAME_LOOKUPS)

    patterns = [
        "udi",
        "a",
        "ana wiralok",
        "a%lok",
        "b_d",
        "ño",
        "%",
        "_____",
        "nobody",
        "_" * 40,
    ]
    patterns_df = spark.createDataFrame(zip(patterns), "pattern string").coalesce(1)
    matches = sorted(find_persons_by_name(layout, patterns_df).collect())
    assert matches == sorted(
        find_persons_by_name(Layout(hospital), patterns_df).collect()
    )
    assert [row.person_key for row in matches if row.pattern == "udi"] == ["2", "6"]


def test_updated_name_matches_only_its_new_spelling(spark, tmp_path, output):
    # The patient names are synthetic.
    table_dir = tmp_path / "source" / "persons.parquet"
    hospital = Hospital(spark, str(table_dir.parent))
    other_names = (f"Ana {n}" for n in range(500))
    write_table(table_dir / "a.parquet", "persons", make_patients("Budi", *other_names))
    for spelling in ("Budi", "Buddy"):
        write_table(
            table_dir / "b.parquet", "persons", make_patients(spelling, first=900)
        )
        layout = Layout.refreshed(hospital, output, NAME_LOOKUPS)
    patterns_df = spark.createDataFrame(
        zip(["budi", "buddy"]), "pattern string"
    ).coalesce(1)
    assert sorted(find_persons_by_name(layout, patterns_df).collect()) == [
        ("1", "budi"),
        ("900", "buddy"),
    ]


@pytest.mark.parametrize("lookup", [name_index.GRAMS, name_index.GRAM_COUNTS])
def test_building_ngram_lookup_reads_each_name_once(spark, hospital_of, output, lookup):
    # The patient names are synthetic.
    hospital = Hospital(
        spark, hospital_of(persons=make_patients("Ana", "Budi", "Citra"))
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def derive_with_row_count(persons_df, codes):
        return lookup.derive(
            persons_df.mapInArrow(count_rows, persons_df.schema), codes
        )

    Layout.refreshed(hospital, output, [replace(lookup, derive=derive_with_row_count)])
    assert rows_read.value == 3
