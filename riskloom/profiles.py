"""Dataset profiles: the columns, quality bounds, training settings and release gates for each dataset."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from pathlib import Path
from typing import Any

LABEL = "y_true"


def _require_one_of(setting: str, value: str, *allowed: str) -> None:
    if value not in allowed:
        raise ValueError(
            f"{setting} must be one of {', '.join(allowed)}, not {value!r}"
        )


def numbered_names(prefix: str, count: int) -> tuple[str, ...]:
    """Return the names ``prefix1`` through ``prefix<count>``."""
    return tuple(f"{prefix}{i}" for i in range(1, count + 1))


@dataclass(frozen=True)
class SplitSettings:
    """Train/validation/test split settings. ``test_size`` and ``val_size`` are fractions of the whole table."""

    strategy: str = "stratified"
    test_size: float = 0.15
    val_size: float = 0.15
    reference_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        _require_one_of("split strategy", self.strategy, "stratified", "temporal")
        if (
            min(self.test_size, self.val_size) < 0
            or self.test_size + self.val_size >= 1
        ):
            raise ValueError(
                "test_size and val_size must be non-negative and leave rows for training"
            )


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted tree settings. A ``positive_weight`` of ``"auto"`` balances the two classes."""

    n_trees: int = 400
    max_depth: int = 4
    learning_rate: float = 0.05
    positive_weight: float | str = "auto"
    row_share: float = 0.8
    feature_share: float = 0.8
    l2_penalty: float = 1.0
    min_child_weight: float = 1.0
    n_bins: int = 255
    passes_per_tree: int = 1
    seed: int = 42

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= 8 or not 2 <= self.n_bins <= 255:
            raise ValueError(
                "max_depth must be within 1 to 8 and n_bins within 2 to 255"
            )
        if min(self.n_trees, self.passes_per_tree) < 1 or self.l2_penalty <= 0:
            raise ValueError("n_trees, passes_per_tree and l2_penalty must be positive")
        if isinstance(self.positive_weight, str):
            _require_one_of(
                "a positive_weight that is no number", self.positive_weight, "auto"
            )


@dataclass(frozen=True)
class ThresholdPolicy:
    """Settings for choosing the decision threshold on the validation split."""

    strategy: str = "recall"
    min_recall: float = 0.85
    cost_fn: float = 10.0
    cost_fp: float = 1.0

    def __post_init__(self) -> None:
        _require_one_of("threshold strategy", self.strategy, "recall", "cost", "max_f1")


@dataclass(frozen=True)
class Profile:
    """Schema and job configuration for one dataset.

    A canonical table has a unique ``id_column``, the ``features`` as doubles and the label in ``y_true``.
    ``source_features`` and ``source_target`` are the names that source systems and callers use for the same columns.
    Rows whose ``arrival_column`` (a timestamp, date or step) is at or after ``current_from`` are current; earlier
    rows are old.
    """

    name: str
    id_column: str
    features: tuple[str, ...]
    source_features: tuple[str, ...] = ()
    source_target: str = LABEL
    scaled: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    coded: tuple[str, ...] = ()
    time_column: str | None = None
    arrival_column: str | None = None
    current_from: str | None = None
    min_rows: int = 0
    positive_rate: tuple[float, float] = (0.0, 1.0)
    benchmarks: Mapping[str, float] = field(default_factory=dict)
    staging_f1: float = 0.74
    promotion_margin: float = 0.02
    retrain_share: float = 0.30
    split: SplitSettings = SplitSettings()
    boosting: BoostingSettings = BoostingSettings()
    threshold: ThresholdPolicy = ThresholdPolicy()
    calibration: str = "none"

    def __post_init__(self) -> None:
        _require_one_of("calibration", self.calibration, "none", "isotonic")
        if invalid_names := [
            name for name in (self.id_column, *self.features) if not name.isidentifier()
        ]:
            raise ValueError(
                f"canonical column names must be plain identifiers: {invalid_names}"
            )
        if unknown := {*self.scaled, *self.non_negative, *self.coded} - set(
            self.features
        ):
            raise ValueError(f"not features of profile {self.name}: {sorted(unknown)}")
        if len(self.source_features) not in (0, len(self.features)):
            raise ValueError("source_features must name every feature")

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature and label columns, in canonical order."""
        return (*self.features, LABEL)

    @property
    def source_columns(self) -> tuple[str, ...]:
        """The source system's names for ``columns``."""
        return (*(self.source_features or self.features), self.source_target)

    @property
    def model_name(self) -> str:
        """The name under which this profile's models are registered."""
        return f"{self.name}-main"

    def narrowed(self, features: tuple[str, ...]) -> "Profile":
        """Return a copy restricted to the given features, for jobs that should not read the others."""
        source_names = dict(zip(self.columns, self.source_columns))
        features_by_role = {
            role: tuple(name for name in getattr(self, role) if name in features)
            for role in ("scaled", "non_negative", "coded")
        }
        return replace(
            self,
            features=features,
            source_features=tuple(map(source_names.get, features)),
            **features_by_role,
        )

    def changed(self, **overrides: Any) -> "Profile":
        """Return a copy with overrides applied. Nested settings take a mapping: ``changed(boosting={"seed": 7})``."""
        if unknown := set(overrides) - {setting.name for setting in fields(self)}:
            raise ValueError(f"unknown profile settings: {sorted(unknown)}")
        for name, value in overrides.items():
            if isinstance(value, Mapping) and is_dataclass(
                section := getattr(self, name)
            ):
                overrides[name] = replace(section, **value)
            elif isinstance(value, list):
                overrides[name] = tuple(value)
        return replace(self, **overrides)


CARD = Profile(
    name="card",
    id_column="txn_id",
    features=("time_s", "amount", *numbered_names("v", 28)),
    source_features=("Time", "Amount", *numbered_names("V", 28)),
    source_target="Class",
    scaled=("time_s", "amount"),
    non_negative=("time_s", "amount"),
    time_column="time_s",
    arrival_column="txn_ts",
    current_from="2024-01-29",
    min_rows=200_000,
    positive_rate=(0.0005, 0.05),
    benchmarks={
        "roc_auc": 0.96,
        "avg_precision": 0.80,
        "recall_fraud": 0.78,
        "precision_fraud": 0.60,
    },
    boosting=BoostingSettings(positive_weight=24.0),
)

# A single delivery or export of card payments is smaller than the full history and may have a higher fraud rate.
CARD_DELIVERY = CARD.changed(min_rows=1000, positive_rate=(0.005, 0.10))

CREDIT = Profile(
    name="credit",
    id_column="account_id",
    features=numbered_names("x", 23),
    source_target="y",
    scaled=numbered_names("x", 23),
    coded=("x2", "x3", "x4", "x6", "x7", "x8", "x9", "x10", "x11"),
    arrival_column="loaded_on",
    current_from="2024-01-29",
    min_rows=25_000,
    positive_rate=(0.05, 0.5),
    benchmarks={
        "roc_auc": 0.74,
        "avg_precision": 0.50,
        "recall_fraud": 0.55,
        "precision_fraud": 0.30,
    },
    staging_f1=0.45,
    threshold=ThresholdPolicy(min_recall=0.65),
)

CHAIN = Profile(
    name="chain",
    id_column="tx_id",
    features=numbered_names("f", 165),
    scaled=numbered_names("f", 165),
    arrival_column="time_step",
    current_from="35",
    min_rows=40_000,
    positive_rate=(0.05, 0.20),
    benchmarks={
        "roc_auc": 0.95,
        "avg_precision": 0.90,
        "recall_fraud": 0.60,
        "precision_fraud": 0.80,
    },
    threshold=ThresholdPolicy(min_recall=0.65),
)

PROFILES = (CARD, CREDIT, CHAIN)


def load_profile(
    name_or_profile: str | Profile, config_file: str | None = None
) -> Profile:
    """Resolve a profile or profile name, applying overrides from the ``[name]`` table of an optional TOML file.

    The file may also declare new profiles, which need at least ``id_column`` and ``features``.
    """
    config = (
        tomllib.loads(Path(config_file).read_text(encoding="utf-8"))
        if config_file
        else {}
    )
    name, known_profiles = (
        (name_or_profile, PROFILES)
        if isinstance(name_or_profile, str)
        else (name_or_profile.name, [name_or_profile])
    )
    profiles_by_name = {profile.name: profile for profile in known_profiles}
    if name not in profiles_by_name and name not in config:
        raise KeyError(
            f"unknown profile {name!r}; choose from {sorted({*profiles_by_name, *config})}"
        )
    settings = dict(config.get(name, {}))
    for key in {"features", "source_features"} & set(settings):
        settings[key] = _expand_column_names(settings[key])
    if name not in profiles_by_name and (
        missing := {"id_column", "features"} - set(settings)
    ):
        raise ValueError(f"profile {name!r} must declare {sorted(missing)}")
    base = profiles_by_name.get(name) or Profile(
        name, settings["id_column"], settings["features"]
    )
    if settings.get("scaled") == "all":
        settings["scaled"] = settings.get("features", base.features)
    return base.changed(**settings)


def _expand_column_names(entries: list[str | dict[str, Any]]) -> tuple[str, ...]:
    """Expand a list whose entries are names or ``{prefix, count}`` series."""
    return tuple(
        name
        for entry in entries
        for name in ([entry] if isinstance(entry, str) else numbered_names(**entry))
    )
