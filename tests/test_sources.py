import gzip
import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import assert_true, col

from tests.helpers import (
    collect_by_key,
    read_csv_lines,
    make_input_df,
    collect_sorted_rows,
    write_inputs,
)
from wardlens.plans import exports
from wardlens.session import create_small_dataframe
from wardlens.sources.csv_files import (
    MULTI_LINE_SETTING,
    read_inferred_csv,
    write_export,
)
from wardlens.sources.outputs import OutputFolder
from wardlens.sources.tables import read_table, read_tables
from wardlens.storage.scratch import (
    ScratchWorkspace,
    materialize,
    create_scratch_folder,
    temporary_tables,
)
from wardlens.storage.versioned import VersionedTable

# Synthetic chart notes covering values that CSV must quote or could corrupt.
EDGE_CASE_TEXTS = [
    " 7 ",
    "007",
    "NaN",
    "null",
    "a,b",
    '"',
    '""',
    '"a" b',
    "\\",
    'a\\"',
    "#1",
    "é📈",
]
EDGE_CASE_TEXTS += [
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    " ",
    "\t",
    "\0",
    "\ufeff1",
    "x" * 50_000,
]


def exported_values(spark, export_dir, values):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 5, 999_999)
    records = [
        dict(
            row_id=row_id, itemid=1, charttime=dst_gap_time, value=value, valueuom=value
        )
        for row_id, value in enumerate(values)
    ]
    write_export(
        make_input_df(spark, "chartevents", records), export_dir / "CHARTEVENTS.csv.gz"
    )
    rows = collect_sorted_rows(exports.chart_log(spark, export_dir))
    assert [row[:4] for row in rows] == [
        (row_id, None, 1, dst_gap_time.replace(microsecond=0))
        for row_id in range(len(values))
    ]
    return [row[4] for row in rows]


def test_export_round_trips_edge_case_values(spark, tmp_path):
    values = exported_values(spark, tmp_path, [*EDGE_CASE_TEXTS, "", None])
    assert values == [*EDGE_CASE_TEXTS, None, None]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text('a ,"\\\n\r#', min_size=1, max_size=6), min_size=150, max_size=200)
)
def test_export_round_trips_special_characters(spark, tmp_path_factory, values):
    assert exported_values(spark, tmp_path_factory.mktemp("export"), values) == values


def test_read_table_matches_columns_by_name_and_ignores_extras(spark, tmp_path):
    csv_text = 'ROW_ID,"ICD9_CODE",HADM_ID\r\n1,07290,5\r\n2,"",6\r\n'
    (tmp_path / "DIAGNOSES_ICD.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    assert collect_sorted_rows(read_table(spark, tmp_path, "diagnoses_icd")) == [
        (5, "07290"),
        (6, None),
    ]


def test_concept_entry_line_numbers_follow_file_order(spark, tmp_path, fragmented):
    lines = [
        "Name,ITEMID,LINKSTO",
        *(f"c{n},{50 - n},chartevents" for n in range(1, 40)),
    ]
    (tmp_path / "concept_entries.csv").write_text("\n".join(lines))
    entries = read_table(spark, tmp_path, "concept_entries")
    assert collect_sorted_rows(entries, "line_no", "name") == [
        (n, f"c{n}") for n in range(1, 40)
    ]


def test_errors_list_all_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="admissions .*; d_items "):
        read_tables(spark, tmp_path, "admissions", "d_items")
    (tmp_path / "patients.csv").write_text("SUBJECT_ID\n1\n")
    with pytest.raises(
        ValueError, match="patients.csv lacks these columns: gender, dob"
    ):
        read_table(spark, tmp_path, "patients")


def test_read_table_fails_on_malformed_row(spark, tmp_path):
    # Synthetic data with an unparseable ID.
    (tmp_path / "d_items.csv").write_text("ITEMID,LABEL\n1,a\none,b\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_table(spark, tmp_path, "d_items").collect()


def test_schema_inference_treats_only_decimal_numbers_as_numeric(spark, tmp_path):
    lines = [
        "whole,real,temp.f,day,blank,odd",
        "1,1,98F,2201-01-01,,NaN",
        ",2.5e1,99,2201-01-02,,1",
    ]
    (tmp_path / "forms.csv").write_text("\n".join(lines))
    types = [
        data_type
        for _, data_type in read_inferred_csv(spark, tmp_path / "forms.csv").dtypes
    ]
    assert types == ["bigint", "double", "string", "string", "string", "string"]


def test_rerun_overwrites_only_its_own_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    output = OutputFolder(spark, tmp_path)
    output.write_csv(blocks=spark.range(9))
    df = create_small_dataframe(
        spark, [(1, 1 / 3), (2, None), (3, math.nan), (4, 1e10)], "id int, x double"
    )
    assert collect_sorted_rows(output.publish("blocks", df, decimals=5))[0] == (
        1,
        1 / 3,
    )
    expected = ["1,0.33333", "2,", "3,", "4,10000000000.00000"]
    assert read_csv_lines(tmp_path / "blocks.csv") == ("id,x", expected)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "stage")


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = VersionedTable(
        spark, tmp_path, ["key"], "key int, value int", compact_after=2
    )
    assert collect_sorted_rows(table.read()) == []
    for batch_id in range(6):
        previous_snapshot = table.read()
        table.upsert(
            create_small_dataframe(
                spark, [(0, batch_id), (batch_id + 1, batch_id)], table.schema
            ),
            batch_id,
        )
        assert table.holds_batch(batch_id) and not table.holds_batch(batch_id + 1)
        assert {(0, batch_id), (batch_id + 1, batch_id)} <= set(
            collect_sorted_rows(table.read())
        )
    assert collect_sorted_rows(table.read()) == [
        (0, 5),
        *((key, key - 1) for key in range(1, 7)),
    ]
    assert collect_sorted_rows(previous_snapshot)[0] == (0, 4)
    superseded_paths = VersionedTable(spark, tmp_path).release_superseded()
    assert len(superseded_paths) == 6 and all(
        Path(path).exists() for path in superseded_paths
    )
    assert table.release_superseded() == [] and len(list(tmp_path.iterdir())) == 2
    assert table.read().count() == 7


def test_scratch_tables_are_deleted_on_context_exit(spark):
    def first_file_exists(files):
        return Path(files[0].removeprefix("file://")).exists()

    with ScratchWorkspace(spark) as workspace:
        released_df = workspace.store(spark.range(1))
        retained_df = workspace.store(spark.range(2))
        materialized_df = materialize(spark.range(3))
        files = [df.inputFiles() for df in (released_df, retained_df, materialized_df)]
        workspace.release(released_df, materialized_df)
        assert list(map(first_file_exists, files)) == [False, True, True]
    with temporary_tables():
        files.append(materialize(materialized_df).inputFiles())
    assert list(map(first_file_exists, files)) == [False, False, True, False]


def test_inventories_profile_each_export_column(spark, tmp_path, configure):
    # Synthetic patient data.
    write_inputs(
        tmp_path, **dict.fromkeys(set(exports.CLINICAL_TABLES) - {"patients"}, ())
    )
    (tmp_path / "patients.csv").write_text("SUBJECT_ID,GENDER,DOB\n1,F,\n2,F,\n3,,\n")
    (tmp_path / "registry_patients.csv").write_text("pin,weight\n1d,70.5\n2,\n3,60\n")
    (tmp_path / "registry_daily.csv").write_text("day\n1\n-4\n")
    clinical = collect_by_key(
        exports.clinical_table_inventory(spark, tmp_path), "table_name", "column_name"
    )
    assert clinical["patients", "gender"][2:] == ("string", 3, 2, 1)
    assert clinical["admissions", "hadm_id"][2:] == ("bigint", 0, 0, 0)
    registry = collect_by_key(
        exports.registry_csv_inventory(spark, tmp_path), "column_name"
    )
    assert {name: row[-4:] for name, row in registry.items()} == {
        "pin": (3, None, None, None),
        "weight": (2, 60, 70.5, 130.5),
        "day": (2, -4, 1, -3),
    }
    configure("spark.sql.files.maxPartitionBytes", "16")
    configure(MULTI_LINE_SETTING, "false")
    patients = read_table(spark, tmp_path, "patients")
    assert patients.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(patients, "subject_id") == [(1,), (2,), (3,)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, ["id"])
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(5).filter(assert_true(col("id") < 4, "stopped").isNull())
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.upsert(spark.range(3))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_read_or_build_rebuilds_only_if_incomplete_or_refreshed(spark, tmp_path):
    incomplete_dir = Path(tmp_path, "0000000001-full")
    incomplete_dir.mkdir()
    # Simulate a truncated Parquet file.
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")
    table = VersionedTable(spark, tmp_path)
    assert not table.exists()
    assert table.read_or_build(lambda: spark.range(1)).count() == 1
    assert table.read_or_build(lambda: spark.range(2)).count() == 1
    assert table.read_or_build(lambda: spark.range(3), refresh=True).count() == 3
