import pytest

from riskloom.profiles import CARD, CHAIN, CREDIT, load_profile


@pytest.fixture
def config(tmp_path):
    path = tmp_path / "profiles.toml"
    path.write_text("""
        [card]
        calibration = "isotonic"
        boosting = { n_trees = 50 }

        [claims]
        id_column = "claim_id"
        features = ["age", { prefix = "c", count = 3 }]
        scaled = "all"

        [unfinished]
        id_column = "id"
    """)
    return str(path)


def test_loads_built_in_profiles_by_name():
    assert [load_profile(name) for name in ("card", "credit", "chain")] == [
        CARD,
        CREDIT,
        CHAIN,
    ]
    assert [len(profile.features) for profile in (CARD, CREDIT, CHAIN)] == [30, 23, 165]


def test_config_overrides_only_specified_settings(config):
    profile = load_profile("card", config)
    assert (
        profile.calibration,
        profile.boosting.n_trees,
        profile.boosting.positive_weight,
    ) == ("isotonic", 50, 24)


def test_config_defines_new_profile(config):
    profile = load_profile("claims", config)
    assert profile.features == profile.scaled == ("age", "c1", "c2", "c3")


def test_raises_on_unknown_profile_incomplete_profile_or_missing_config(
    config, tmp_path
):
    with pytest.raises(KeyError, match="unknown profile"):
        load_profile("cards", config)
    with pytest.raises(ValueError, match="features"):
        load_profile("unfinished", config)
    with pytest.raises(FileNotFoundError):
        load_profile("card", str(tmp_path / "absent.toml"))


@pytest.mark.parametrize(
    "changes",
    [
        {"calibration": "sigmoid"},
        {"threshold": {"strategy": "accuracy"}},
        {"split": {"test_size": 0.9}},
        {"boosting": {"max_depth": 9}},
        {"boosting": {"positive_weight": "balanced"}},
        {"scaled": ["nothing"]},
        {"colour": "red"},
    ],
    ids=str,
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        CARD.changed(**changes)
