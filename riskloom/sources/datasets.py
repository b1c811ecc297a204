"""Readers for the three datasets in canonical form, saved predictions and stored card models."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.calendar import utc_midnight
from riskloom.functions.frames import extend
from riskloom.functions.numbers import double
from riskloom.functions.text import string, string_array_literal
from riskloom.models.bundle import Bundle
from riskloom.models.trees import TreeEnsemble
from riskloom.operators.scaling import Scaler
from riskloom.operators.validation import (
    require_columns,
    cast_features,
    cast_to_canonical,
)
from riskloom.profiles import CARD, CHAIN, CREDIT, LABEL, Profile
from riskloom.sources.csv_files import read_export
from riskloom.sources.storage import Location
from riskloom.sources.tables import read_table, table_location

LAST_TRAIN_STEP = int(CHAIN.current_from) - 1

Period = Literal["all", "old", "current"]

_SOURCE_TABLES = {
    CARD.name: ("card_txns",),
    CREDIT.name: ("credit_accounts",),
    CHAIN.name: ("chain_features", "chain_classes"),
}


def get_source_tables(profile: Profile) -> tuple[str, ...]:
    """Return a profile's source table names. A custom profile has a single table named after it."""
    return _SOURCE_TABLES.get(profile.name, (profile.name,))


@dataclass(frozen=True)
class Dataset:
    """Canonical training rows, a fingerprint for change detection, and whether reading them requires text parsing."""

    rows: DataFrame
    fingerprint: str
    parses_text: bool = False

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        profile: Profile,
        period: Period = "all",
    ) -> "Dataset":
        """Load a dataset from the profile's source tables in ``data_dir``."""
        fingerprints = [
            table_location(spark, data_dir, name).fingerprint()
            for name in get_source_tables(profile)
        ]
        period_key = [] if period == "all" else [period, str(profile.current_from)]
        dtypes = dict(read_table(spark, data_dir, get_source_tables(profile)[0]).dtypes)
        parses_text = "string" in map(dtypes.get, profile.source_columns)
        return cls(
            read_canonical_rows(spark, data_dir, profile, period),
            "-".join(fingerprints + period_key),
            parses_text,
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, path: str, profile: Profile) -> "Dataset":
        """Load a dataset from CSV files that share a schema, such as the output of an acquisition job."""
        return cls(
            read_export(spark, path, profile),
            Location(spark, path).fingerprint(),
            parses_text=True,
        )


def label_transfers(features_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Return the ledger transfers with a known class, setting ``y_true`` to 1 for the illicit class ``1``."""
    labels_df = classes_df.filter("tx_class != 'unknown'").select("tx_id", "tx_class")
    return extend(
        features_df.join(labels_df, "tx_id"), **{LABEL: "int(tx_class = '1')"}
    ).drop("tx_class")


def read_labelled_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chain tables in ``data_dir`` and join them with ``label_transfers``."""
    return label_transfers(
        *(read_table(spark, data_dir, name) for name in get_source_tables(CHAIN))
    )


def read_canonical_rows(
    spark: SparkSession, data_dir: str, profile: Profile, period: Period = "all"
) -> DataFrame:
    """Read the ID, feature and label columns of a profile's dataset, including invalid rows.

    A table with non-canonical column names or types is treated as a source export and cast to the canonical schema.
    """
    if profile.name == CHAIN.name:
        df = read_labelled_transfers(spark, data_dir)
    else:
        df = read_table(spark, data_dir, get_source_tables(profile)[0])
    df, dtypes = filter_by_period(df, profile, period), dict(df.dtypes)
    is_canonical = dtypes.get(LABEL) == "int" and all(
        dtypes.get(name) == "double" for name in profile.features
    )
    if not is_canonical and set(profile.source_columns) <= set(dtypes):
        return cast_to_canonical(df, profile, profile.id_column)
    require_columns(df, profile.columns)
    return df.selectExpr(profile.id_column, *profile.columns)


def read_feature_rows(
    spark: SparkSession,
    data_dir: str,
    profile: Profile,
    period: Period,
    table_path: str | None = None,
) -> DataFrame:
    """Read typed features for a period's rows, labelled or not, or from Parquet at ``table_path`` if given."""
    if table_path:
        df = Location(spark, table_path).read_table()
    else:
        df = filter_by_period(
            read_table(spark, data_dir, get_source_tables(profile)[0]), profile, period
        )
    return cast_features(df, profile, *{profile.id_column}.intersection(df.columns))


def filter_by_period(df: DataFrame, profile: Profile, period: Period) -> DataFrame:
    """Filter source rows to the given period. Days start at midnight UTC."""
    if period == "all":
        return df
    if profile.arrival_column is None or profile.current_from is None:
        raise ValueError(
            f"profile {profile.name} needs arrival_column and current_from to tell old rows from current"
        )
    require_columns(df, [profile.arrival_column])
    literal_builders = {
        "timestamp": utc_midnight,
        "date": lambda day: f"DATE {string(day)}",
    }
    cutoff = literal_builders.get(dict(df.dtypes)[profile.arrival_column], double)(
        str(profile.current_from)
    )
    return df.filter(
        f"{profile.arrival_column} {'<' if period == 'old' else '>='} {cutoff}"
    )


def read_run_scores(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the predictions that previous training runs saved for the given split."""
    return read_table(spark, data_dir, "eval_scores").filter(f"split = {string(split)}")


def load_bundles(
    spark: SparkSession, data_dir: str, *required: str
) -> dict[str, Bundle]:
    """Load the ``champion`` and ``challenger`` card models, if present, and any ``required`` ones.

    Raise ``LookupError`` if a required model is missing.
    """
    bundles_df = read_table(spark, data_dir, "model_bundles").filter(
        f"array_contains({string_array_literal(['champion', 'challenger', *required])}, bundle_name)"
    )
    bundles = {
        row.bundle_name: _bundle_from_record(row.asDict(recursive=True))
        for row in bundles_df.collect()
    }
    if missing := [name for name in required if name not in bundles]:
        raise LookupError(f"no stored model named {', '.join(missing)}")
    return bundles


def _bundle_from_record(record: dict) -> Bundle:
    if null_fields := [name for name, value in record.items() if value is None]:
        raise LookupError(
            f"the stored model {record['bundle_name']} lacks {', '.join(null_fields)}"
        )
    return Bundle(
        trees=TreeEnsemble.from_record(
            CARD.features, record["base_margin"], record["trees"]
        ),
        scaler=Scaler(
            center={"time_s": record["time_center"], "amount": record["amount_center"]},
            spread={"time_s": record["time_scale"], "amount": record["amount_scale"]},
        ),
        threshold=record["threshold"],
        version=record["model_version"],
    )
