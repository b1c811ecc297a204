"""Data quality checks that validate files, columns, rows and whole datasets against their profiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import union_all
from riskloom.functions.text import string
from riskloom.jobs import job
from riskloom.operators import deliveries, validation
from riskloom.plans.acquisition import read_card_csv_lines
from riskloom.profiles import CARD, CARD_DELIVERY, CREDIT, PROFILES, Profile
from riskloom.session import run_concurrently
from riskloom.sources.datasets import read_canonical_rows
from riskloom.sources.storage import Location, resolve_output_dir, materialize_and_count
from riskloom.sources.tables import read_table, repartition_if_skewed

# Each report gets its own directory and file. They are so small that Spark would otherwise write them all in one task.
REPORTS_PER_TASK = 100


@job(fails_when="NOT scorable")
def check_file_headers(
    spark: SparkSession,
    data_dir: str,
    profile: Profile = CARD_DELIVERY,
    csv_dir: str | None = None,
) -> DataFrame:
    """Report each delivered file's missing and unexpected columns, and whether a model could score it."""
    headers_df = deliveries.parse_file_headers(
        read_card_csv_lines(spark, data_dir, csv_dir), profile
    )
    return headers_df.select(
        "file_name", "missing_columns", "extra_columns", "in_order", "scorable"
    )


@job(fails_when="NOT passed")
def validate_card_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD_DELIVERY,
    csv_dir: str | None = None,
) -> DataFrame:
    """Validate each delivered file against the strict schema, and write a per-file JSON report of all failures."""
    lines_df = read_card_csv_lines(spark, data_dir, csv_dir)
    headers_df, n_files = materialize_and_count(
        deliveries.parse_file_headers(lines_df, profile)
    )
    fields_df = deliveries.extract_declared_fields(
        repartition_if_skewed(lines_df, "file_name", "line_no"), headers_df, profile
    )
    n_partitions = max(
        1,
        min(n_files, spark.sparkContext.defaultParallelism),
        n_files // REPORTS_PER_TASK,
    )
    reports_df = deliveries.validation_reports(
        fields_df, headers_df, profile
    ).repartition(n_partitions, "file_name")
    return (resolve_output_dir(spark, out_dir) / "validation_reports").write_report(
        reports_df, ["file_name"]
    )


@job()
def column_check_counts(
    spark: SparkSession, data_dir: str, profile: Profile = CREDIT
) -> DataFrame:
    """Count the values that fail each check, per column of the untyped credit export."""
    return validation.count_cell_checks(
        read_table(spark, data_dir, "credit_accounts"), profile
    )


@job(fails_when="NOT passed")
def validate_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile | None = None,
) -> DataFrame:
    """Validate all three datasets, or only the given one, against each profile's schema and bounds."""
    out = resolve_output_dir(spark, out_dir)

    def validate(dataset_profile: Profile) -> DataFrame:
        report_df = validation.build_validation_report(
            read_canonical_rows(spark, data_dir, dataset_profile), dataset_profile
        )
        profile_report_df = report_df.selectExpr(
            f"{string(dataset_profile.name)} AS profile", "*"
        )
        return (out / dataset_profile.name / "validation_report").write_report(
            profile_report_df
        )

    return union_all(
        run_concurrently(
            spark, *(partial(validate, p) for p in ([profile] if profile else PROFILES))
        )
    )


def validate_or_raise(df: DataFrame, profile: Profile, report_dir: Location) -> None:
    """Write a canonical table's validation report, then raise ``ValidationError`` if any check failed."""
    report = report_dir.write_report(
        validation.build_validation_report(df, profile)
    ).first()
    if not report.passed:
        raise validation.ValidationError(
            f"{profile.name} failed validation: {', '.join(report.errors)}"
        )


@job()
def quarantine_card_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = CARD,
) -> DataFrame:
    """Split the card payments into a clean table and a quarantine table with all rejection reasons."""
    out = resolve_output_dir(spark, out_dir)
    payments_df = read_table(spark, data_dir, "card_txns")
    rejected_df, _ = run_concurrently(
        spark,
        lambda: quarantine(payments_df, profile, out),
        lambda: (out / "clean").write_table(
            payments_df.filter(validation.is_valid(profile))
        ),
    )
    return rejected_df.select(profile.id_column, "reasons")


def quarantine(
    df: DataFrame, profile: Profile, out: Location, check_label: bool = True
) -> DataFrame:
    """Write invalid rows to the quarantine table with all their columns and rejection reasons, and return them."""
    rejected_df = (
        validation.with_rejection_reasons(df, profile, check_label)
        .filter("rejected")
        .drop("rejected")
    )
    return (out / "quarantine").write_table(rejected_df)
