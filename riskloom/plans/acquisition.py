"""Ingestion jobs that convert each source's data to its canonical schema."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import extend, create_local_dataframe, aggregate_by
from riskloom.functions.text import string
from riskloom.jobs import job
from riskloom.operators import deliveries
from riskloom.operators.duplicates import deduplicate
from riskloom.operators.joins import lookup_join
from riskloom.operators.validation import cast_to_canonical
from riskloom.profiles import CARD_DELIVERY, CHAIN, CREDIT, LABEL, Profile
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import (
    append_lines,
    read_headerless,
    read_lines,
    write_cells,
)
from riskloom.sources.datasets import read_labelled_transfers
from riskloom.sources.storage import Location, resolve_output_dir, materialize
from riskloom.sources.tables import SCHEMAS, read_table, ensure_parallelism


def read_card_csv_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None
) -> DataFrame:
    """Read raw card CSV lines from ``csv_dir`` if given, otherwise from the ``card_csv_lines`` table."""
    return (
        read_lines(spark, csv_dir)
        if csv_dir
        else read_table(spark, data_dir, "card_csv_lines")
    )


@job(fails_when="NOT passed")
def acquire_card_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD_DELIVERY,
    csv_dir: str | None = None,
    expected_files: str = "",
) -> DataFrame:
    """Rewrite source CSV files in canonical column order, and fail those with too few rows.

    A file missing a declared column is copied unchanged so that validation can report it. Any missing file from the
    comma-separated ``expected_files`` is reported as empty and failed.
    """
    out = resolve_output_dir(spark, out_dir)
    lines_df = read_card_csv_lines(spark, data_dir, csv_dir)
    placeholder_rows = (
        {"file_name": name, "line_no": 1} for name in expected_files.split(",") if name
    )
    with_placeholders_df = lines_df.unionByName(
        create_local_dataframe(spark, placeholder_rows, SCHEMAS["card_csv_lines"])
    )
    headers_df = materialize(
        deliveries.parse_file_headers(with_placeholders_df, profile)
    )
    fields_df = deliveries.extract_declared_fields(lines_df, headers_df, profile)
    report_df = (out / "acquisition_report").write_report(
        deliveries.acquisition_report(fields_df, headers_df, profile)
    )
    write_cells(fields_df.filter("canonical"), profile.source_columns, out / "raw")
    passthrough_df = lookup_join(
        lines_df,
        report_df.filter("NOT canonical").select("file_name"),
        ["file_name"],
        spread_by="line_no",
    )
    header = string(",".join(profile.source_columns))
    header_only_df = report_df.filter("canonical AND n_rows = 0").selectExpr(
        "file_name", "1L AS line_no", f"{header} AS line"
    )
    append_lines(passthrough_df.unionByName(header_only_df), out / "raw")
    return report_df


@job()
def acquire_credit_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CREDIT,
) -> DataFrame:
    """Cast the raw credit export to the canonical numeric schema. Invalid rows are kept for downstream validation."""
    out = resolve_output_dir(spark, out_dir)
    typed_df = cast_to_canonical(
        read_table(spark, data_dir, "credit_accounts"), profile, profile.id_column
    )
    accounts_df = materialize(
        typed_df.selectExpr(
            profile.id_column,
            *(f"nanvl({name}, NULL) AS {name}" for name in profile.features),
            f"try_cast({LABEL} AS INT) AS {LABEL}",
        )
    )
    run_concurrently(
        spark,
        lambda: _write_table_and_report(accounts_df, profile, out),
        lambda: (out / "unreadable_targets").write_csv(
            accounts_df.filter(f"{LABEL} IS NULL")
        ),
    )
    return accounts_df


@job()
def acquire_chain_transfers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CHAIN,
) -> DataFrame:
    """Join ledger transfers with their classes and write the labelled rows as the canonical table."""
    transfers_df = materialize(
        read_labelled_transfers(spark, data_dir).selectExpr(
            profile.id_column, "time_step", *profile.columns
        )
    )
    _write_table_and_report(transfers_df, profile, resolve_output_dir(spark, out_dir))
    return transfers_df


@job()
def acquire_chain_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CHAIN,
    csv_dir: str | None = None,
) -> DataFrame:
    """Build the canonical chain table from headerless transfer files and their class files, with a report per file.

    Input comes from the ``features`` and ``classes`` subdirectories of ``csv_dir`` if given, otherwise from the
    ``chain_csv_lines`` and ``chain_class_lines`` tables. Lines with an invalid value or field count are quarantined
    with their rejection reasons. Valid lines are deduplicated by id, keeping the first occurrence. A transfer is
    labelled if its class records agree on class 1 (illicit) or 2.
    """
    out = resolve_output_dir(spark, out_dir)
    transfer_lines_df, class_lines_df = (
        (
            read_lines(spark, f"{csv_dir}/{subdir}")
            if csv_dir
            else read_table(spark, data_dir, table)
        )
        for subdir, table in (
            ("features", "chain_csv_lines"),
            ("classes", "chain_class_lines"),
        )
    )
    parsed_df = read_headerless(
        ensure_parallelism(transfer_lines_df),
        (profile.id_column, "time_step"),
        profile.features,
    )
    parsed_df = (out / "parsed_lines").write_table(
        extend(parsed_df, line="if(size(reasons) > 0, line, NULL)")
    )
    rejected_df = parsed_df.filter("size(reasons) > 0").select(
        "file_name", "line_no", "line", "reasons"
    )
    (out / "quarantine").write_table(rejected_df)

    valid_df = extend(
        parsed_df.filter("size(reasons) = 0").drop("line", "reasons"),
        origin="struct(file_name, line_no)",
    )
    deduplicated_df = deduplicate(valid_df, [profile.id_column], "origin")
    labelled_df = materialize(
        deduplicated_df.join(
            _get_consistent_labels(class_lines_df, profile), profile.id_column
        )
    )
    _write_table_and_report(
        labelled_df.selectExpr(profile.id_column, "time_step", *profile.columns),
        profile,
        out,
    )
    line_counts_df = aggregate_by(
        parsed_df,
        ["file_name"],
        n_lines="count(*)",
        n_refused="count_if(size(reasons) > 0)",
        n_bad_cells="sum(size(array_remove(reasons, 'line:wrong_width')))",
    )
    label_counts_df = aggregate_by(
        labelled_df, ["file_name"], n_labelled="count(*)", n_illicit=f"sum({LABEL})"
    )
    return (out / "file_report").write_report(
        line_counts_df.join(label_counts_df, "file_name", "left").fillna(0)
    )


def _get_consistent_labels(lines_df: DataFrame, profile: Profile) -> DataFrame:
    pattern = "r'^ *([0-9]+) *, *(1|2|unknown) *$'"
    classes_df = lines_df.filter(f"line RLIKE {pattern}").selectExpr(
        f"try_cast(regexp_extract(line, {pattern}, 1) AS BIGINT) AS {profile.id_column}",
        f"regexp_extract(line, {pattern}, 2) AS tx_class",
    )
    resolved_df = aggregate_by(
        classes_df,
        [profile.id_column],
        tx_class="if(min(tx_class) = max(tx_class), min(tx_class), NULL)",
    )
    return resolved_df.filter("tx_class != 'unknown'").selectExpr(
        profile.id_column, f"int(tx_class = '1') AS {LABEL}"
    )


def _write_table_and_report(df: DataFrame, profile: Profile, out: Location) -> None:
    """Write a canonical table as CSV, plus a report comparing its row count with the profile's minimum."""
    report_df = aggregate_by(
        df,
        [],
        n_rows="count(*)",
        min_rows=str(profile.min_rows),
        enough_rows=f"count(*) >= {profile.min_rows}",
        n_unreadable_targets=f"count_if({LABEL} IS NULL)",
        positive_rate=f"avg(int({LABEL} = 1))",
    )
    run_concurrently(
        out.spark,
        lambda: (out / "raw").write_csv(df),
        lambda: (out / "acquisition_report").write_json(report_df),
    )
