import csv
from collections import Counter

import pyarrow.parquet as pq
import pytest

from riskloom.functions.frames import create_local_dataframe
from riskloom.operators import deliveries, validation
from riskloom.plans import acquisition
from riskloom.plans.training_run import TrainingRun
from riskloom.plans.validation import (
    check_file_headers,
    quarantine_card_rows,
    validate_card_files,
    validate_or_raise,
)
from riskloom.profiles import Profile, numbered_names
from riskloom.sources import csv_files
from riskloom.sources.datasets import Dataset, read_canonical_rows
from riskloom.sources.storage import Location
from riskloom.sources.tables import SCHEMAS
from riskloom.streaming.ingestion import ingest_card_files_stream
from tests.helpers import INF, NAN, add_rows, collect_rows, read_table_rows

PROFILE = Profile(
    "small",
    "id",
    ("amount", "v1"),
    source_features=("Amount", "V1"),
    source_target="Class",
    non_negative=("amount",),
    min_rows=3,
    positive_rate=(0.1, 0.5),
)
SCHEMA = "id int, amount double, v1 double, y_true int"
VALID_ROWS = [
    {"id": i, "amount": -0.0, "v1": -1.0, "y_true": int(i == 3)} for i in range(4)
]

# Synthetic input files, some deliberately malformed.
FILES = {
    "good one+1.csv": '"V1",Class,Amount\n1,0,2\n\n3,"1", 4\n5,0,6,surplus\n',
    "dirty.csv": 'Amount,V1,Class,memo,Amount\n-1,nan,2,"a, b",9\n"1,5",,0\n7\n',
    "lacking.csv": "amount,V1\n1,2\n3,4\n5,6\n",
    "bare.csv": "Class,Amount,V1\n",
}


@pytest.fixture
def csv_dir(tmp_path):
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    for name, content in FILES.items():
        (input_dir / name).write_text(content)
    return input_dir


@pytest.mark.parametrize(
    ("change", "errors"),
    [
        ({}, []),
        ({"amount": -1.0}, ["negative_value"]),
        ({"amount": -INF}, ["bad_feature"]),
        ({"v1": NAN, "y_true": None}, ["bad_feature", "bad_target"]),
        ({"y_true": 1}, ["implausible_positive_rate"]),
    ],
)
def test_validation_report_lists_all_errors(spark, change, errors):
    report = validation.build_validation_report(
        create_local_dataframe(
            spark, [VALID_ROWS[0] | change, *VALID_ROWS[1:]], SCHEMA
        ),
        PROFILE,
    ).first()
    assert (report.errors, report.passed, report.n_rows) == (errors, not errors, 4)


def test_report_is_written_before_validation_error_is_raised(spark, tmp_path):
    invalid_schema_df = create_local_dataframe(spark, [], SCHEMA).withColumnRenamed(
        "y_true", "label"
    )
    with pytest.raises(validation.ValidationError, match="missing_column"):
        validate_or_raise(
            invalid_schema_df, PROFILE, Location(spark, str(tmp_path / "report"))
        )
    report = spark.read.json(str(tmp_path / "report")).first()
    assert report.errors == [
        "extra_column",
        "implausible_positive_rate",
        "missing_column",
        "too_few_rows",
    ]


def test_selects_features_by_name(spark):
    df = create_local_dataframe(spark, VALID_ROWS, SCHEMA).select("v1", "id", "amount")
    assert validation.select_features(df, PROFILE).columns == ["amount", "v1"]
    with pytest.raises(KeyError, match="amount.*v1"):
        validation.select_features(df.select("id"), PROFILE)


def test_reorders_source_columns_only_when_all_are_present(spark):
    df = create_local_dataframe(
        spark, [], "row string, Class string, V1 string, Amount string"
    )
    assert validation.select_source_columns(df, PROFILE).columns == [
        "Amount",
        "V1",
        "Class",
    ]
    assert validation.select_source_columns(df.drop("V1"), PROFILE).columns == [
        "row",
        "Class",
        "Amount",
    ]


def test_every_payment_is_either_clean_or_quarantined(spark, tiny_data, tmp_path):
    quarantine_card_rows(spark, tiny_data, str(tmp_path))
    ids = [
        i
        for name in ("clean", "quarantine")
        for i in pq.read_table(tmp_path / name)["txn_id"].to_pylist()
    ]
    assert sorted(ids) == sorted(
        row["txn_id"] for row in read_table_rows(tiny_data, "card_txns")
    )


def test_reads_csv_exports_with_and_without_headers(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Amount,V1,Class\n7e0,n/a,1\n")
    export_df = csv_files.read_export(spark, str(tmp_path / "export.csv"), PROFILE)
    assert collect_rows(export_df.drop(PROFILE.id_column)) == [
        {"amount": 7, "v1": None, "y_true": 1}
    ]
    # The lines after the first are deliberately malformed.
    (tmp_path / "plain.csv").write_text("10,1,0.5,2\n\nx,2,1e999, 3 \n11,1,0.5\n")
    headerless_df = csv_files.read_headerless(
        csv_files.read_lines(spark, str(tmp_path / "plain.csv"))
    )
    assert headerless_df.columns[3:] == ["reasons", "tx_id", "time_step", "f1", "f2"]
    assert sorted(map(tuple, headerless_df.drop("file_name", "line").collect())) == [
        (1, [], 10, 1, 0.5, 2),
        (3, ["tx_id:bad_cell", "f1:bad_cell"], None, 2, None, 3),
        (4, ["line:wrong_width"], 11, 1, 0.5, None),
    ]


def test_reads_wide_typed_table_using_source_column_names(spark, tmp_path):
    profile = Profile(
        "wide",
        "id",
        numbered_names("f", 60),
        source_features=numbered_names("Field ", 60),
        source_target="bad",
    )
    schema = "id string, bad bigint, " + ", ".join(
        f"`{name}` float" for name in profile.source_features
    )
    valid_row = dict.fromkeys(profile.source_features, 0.5) | {"id": "a", "bad": 1}
    add_rows(
        tmp_path, "wide", [valid_row, valid_row | {"id": "b", "Field 7": NAN}], schema
    )
    rejected_df = validation.with_rejection_reasons(
        read_canonical_rows(spark, str(tmp_path), profile), profile
    ).filter("rejected")
    assert [(row.id, row.f1, row.reasons) for row in rejected_df.collect()] == [
        ("b", 0.5, ["f7:non_finite"])
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"{i}\n" for i in range(1, 3001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    lines = collect_rows(csv_files.read_lines(session, str(tmp_path)))
    assert len(lines) == 3000 and all(
        row["line"] == str(row["line_no"]) for row in lines
    )


def test_validates_each_file_using_its_own_header(spark, csv_dir, tmp_path):
    reports_df = validate_card_files(spark, "", str(tmp_path), PROFILE, str(csv_dir))
    cell_errors = ["negative_value", "non_finite", "not_numeric", "null_value"]
    assert {
        row.file_name: (row.n_rows, row.errors) for row in reports_df.collect()
    } == {
        "good one+1.csv": (3, []),
        "dirty.csv": (
            3,
            ["bad_target", "extra_column", "implausible_positive_rate", *cell_errors],
        ),
        "lacking.csv": (
            3,
            ["extra_column", "implausible_positive_rate", "missing_column"],
        ),
        "bare.csv": (0, ["implausible_positive_rate"]),
    }
    assert len(list(tmp_path.glob("validation_reports/file_name=*/*.json"))) == len(
        FILES
    )
    unscorable = (
        check_file_headers(spark, "", PROFILE, str(csv_dir))
        .filter("NOT scorable")
        .collect()
    )
    assert [tuple(row)[:3] for row in unscorable] == [
        ("lacking.csv", ["Amount", "Class"], ["amount"])
    ]


def add_lines(data_dir, lines):
    rows = [dict(zip(("file_name", "line_no", "line"), line)) for line in lines]
    add_rows(data_dir, "card_csv_lines", rows, SCHEMAS["card_csv_lines"])


@pytest.mark.parametrize("split_bytes", ["128m", "100"])
def test_reports_handle_null_file_names_and_duplicate_or_empty_lines(
    spark, tmp_path, split_bytes
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    add_lines(tmp_path, [])
    assert (
        validate_card_files(
            spark, str(tmp_path), str(tmp_path / "out"), PROFILE
        ).count()
        == 0
    )

    # Synthetic lines, deliberately incomplete.
    null_name_lines = [(None, 1, "Amount,V1,Class"), (None, 2, "1,2,0")]
    duplicate_lines = [
        ("twice.csv", 1, "Amount,V1,Class"),
        ("twice.csv", 2, "1,2,1"),
        ("twice.csv", 3, "1,2,0"),
    ] * 2
    incomplete_lines = [
        ("gaps.csv", 1, None),
        ("gaps.csv", 2, None),
        ("gaps.csv", 3, " "),
        ("gaps.csv", None, "1"),
    ]
    add_lines(tmp_path, null_name_lines + duplicate_lines + incomplete_lines)
    reports_df = validate_card_files(
        spark, str(tmp_path), str(tmp_path / "out"), PROFILE
    )
    assert {
        row.file_name: (row.n_rows, row.n_positives, row.errors)
        for row in reports_df.collect()
    } == {
        None: (0, 0, ["implausible_positive_rate"]),
        "twice.csv": (4, 2, ["implausible_positive_rate"]),
        "gaps.csv": (0, 0, ["implausible_positive_rate", "missing_column"]),
    }
    assert len(list(tmp_path.glob("out/validation_reports/file_name=*/*.json"))) == 3


@pytest.mark.parametrize(("n_files", "most"), [(40, 20), (800, 150)])
def test_report_write_parallelism_scales_with_file_count(
    spark, tmp_path, n_files, most
):
    add_lines(tmp_path, [(f"{i}.csv", 1, "Amount,V1,Class") for i in range(n_files)])
    validate_card_files(spark, str(tmp_path), str(tmp_path / "out"), PROFILE)
    reports_per_task = Counter(
        path.name.split("-")[1]
        for path in tmp_path.glob("out/validation_reports/*/*.json")
    )
    assert (
        reports_per_task.total() == n_files and max(reports_per_task.values()) <= most
    )


@pytest.mark.parametrize(("row_groups", "shuffled"), [(1, True), (8, False)])
def test_large_file_is_parsed_in_balanced_partitions(
    spark, tmp_path, monkeypatch, capsys, row_groups, shuffled
):
    partition_sizes = []
    original_validation_reports = deliveries.validation_reports

    def record_partition_sizes(cells_df, *args):
        partition_sizes.extend(cells_df.rdd.glom().map(len).collect())
        cells_df.explain()
        return original_validation_reports(cells_df, *args)

    monkeypatch.setattr(deliveries, "validation_reports", record_partition_sizes)
    lines = [
        ("long.csv", 1, "Amount,V1,Class"),
        *(("long.csv", i, f"{i},1,{int(i % 4 == 0)}") for i in range(2, 4002)),
    ]
    for group in range(row_groups):
        add_lines(tmp_path, lines[group::row_groups])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    report = validate_card_files(
        session, str(tmp_path), str(tmp_path / "out"), PROFILE
    ).first()
    assert (
        report.passed
        and report.n_rows == sum(partition_sizes) == 4000
        and max(partition_sizes) <= 1200
    )
    assert ("REPARTITION" in capsys.readouterr().out) == shuffled


def test_acquired_files_are_rewritten_as_part_files_with_headers(
    spark, csv_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "LINES_PER_PART", 4)
    stale_partition = tmp_path / "raw" / "file_name=old.csv"
    previous_df = create_local_dataframe(
        spark, [{"file_name": "old.csv", "V1": "1"}], "file_name string, V1 string"
    )
    Location(spark, str(stale_partition.parent)).write_csv(previous_df, ["file_name"])
    assert stale_partition.exists()
    report_df = acquisition.acquire_card_files(
        spark, "", str(tmp_path), PROFILE, str(csv_dir), "bare.csv,absent.csv"
    )
    assert {row.file_name for row in report_df.filter("NOT passed").collect()} == {
        "bare.csv",
        "absent.csv",
    }

    def read_parts(name):
        files = sorted((tmp_path / "raw" / f"file_name={name}").glob("*/part-*"))
        return [list(csv.reader(file.read_text().splitlines())) for file in files]

    header = ["Amount", "V1", "Class"]
    assert read_parts("good one+1.csv") == [
        [header, ["2", "1", "0"]],
        [header, [" 4", "3", "1"], ["6", "5", "0"]],
    ]
    assert read_parts("dirty.csv") == [
        [header, ["-1", "nan", "2"], ["1,5", "", "0"]],
        [header, ["7", "", ""]],
    ]
    assert read_parts("lacking.csv") == [
        [["amount", "V1"], ["1", "2"], ["3", "4"]],
        [["amount", "V1"], ["5", "6"]],
    ]
    assert read_parts("bare.csv") == [[header]]
    assert not stale_partition.exists()


def test_stream_ingests_each_file_exactly_once(spark, csv_dir, tmp_path):
    assert (
        ingest_card_files_stream(
            spark, "", str(tmp_path), PROFILE, str(csv_dir)
        ).count()
        == 3
    )
    (csv_dir / "later[2].csv").write_text("Amount,V1,Class\n8,9,1\n")
    loaded = ingest_card_files_stream(
        spark, "", str(tmp_path), PROFILE, str(csv_dir)
    ).collect()
    assert sorted(tuple(row)[1:] for row in loaded) == [
        (2, 2, 1, 0),
        (2, 8, 9, 1),
        (4, 4, 3, 1),
        (5, 6, 5, 0),
    ]
    assert pq.read_table(tmp_path / "refused_files")["file_name"].to_pylist() == [
        "lacking.csv"
    ]
    assert pq.read_table(tmp_path / "refused_lines").num_rows == 6


def test_training_run_parses_string_columns_once(spark, tmp_path):
    # Synthetic rows with one deliberately unparseable value.
    raw_rows = [
        {"id": i, "Amount": f" {i}.5", "V1": "1e3" if i else "n/a", "Class": str(i % 2)}
        for i in range(8)
    ]
    add_rows(
        tmp_path,
        PROFILE.name,
        raw_rows,
        "id bigint, Amount string, V1 string, Class string",
    )
    dataset = Dataset.from_tables(spark, str(tmp_path), PROFILE)
    run = TrainingRun(dataset, PROFILE, Location(spark, str(tmp_path / "out")))
    assert run.validate()["n_rows"] == 7
    assert not set(run.rows.inputFiles()) & set(dataset.rows.inputFiles())
    assert collect_rows(run.rows.orderBy("id")) == collect_rows(
        dataset.rows.orderBy("id")
    )
    assert pq.read_table(tmp_path / "out/quarantine")["id"].to_pylist() == [0]


def test_all_finite_avoids_long_predicate_chain_on_wide_rows(spark, capsys):
    names = numbered_names("f", 165)
    overrides = [
        ("f1", -1e308),
        ("f1", None),
        ("f80", NAN),
        ("f164", INF),
        ("f165", -INF),
        ("f165", None),
    ]
    rows = [
        {"id": i, **dict.fromkeys(names, 1.0), name: value}
        for i, (name, value) in enumerate(overrides)
    ]
    df = create_local_dataframe(
        spark, rows, ", ".join(["id int", *(f"{name} double" for name in names)])
    ).localCheckpoint()
    finite_df = df.filter(validation.all_finite(names)).select("id")
    finite_df.explain("formatted")
    assert capsys.readouterr().out.count(" AND ") < 10
    assert collect_rows(finite_df) == [{"id": 0}]
