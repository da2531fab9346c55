"""Tests for loading settings. All URLs and secrets are dummy values."""

from pathlib import Path

import pytest

from tonewire.settings import Settings, load_settings


def write_settings_file(tmp_path, text):
    path = tmp_path / "settings.toml"
    path.write_text(text)
    return str(path)


def test_example_file_matches_defaults():
    example_path = Path(__file__).parents[1] / "settings.example.toml"
    assert load_settings(str(example_path), {}) == load_settings(None, {}) == Settings()


def test_environment_overrides_settings_file(tmp_path):
    path = write_settings_file(
        tmp_path, 'replay_rate = 5\n[paths]\nmodel = "a"\nlog = "b"\n'
    )
    environment = {
        "TONEWIRE_SETTINGS": path,
        "TONEWIRE_PATHS_MODEL": "007",
        "TONEWIRE_TRAINING_L2": "0.5",
        "TONEWIRE_TRAINING_BALANCE_CLASSES": "false",
    }
    settings = load_settings(None, environment)
    assert (settings.replay_rate, settings.paths.model, settings.paths.log) == (
        5,
        "007",
        "b",
    )
    assert (settings.training.l2, settings.training.balance_classes) == (0.5, False)


def test_prefixed_env_vars_override_generic_database_env_vars():
    environment = {
        "DATABASE_URL": "a",
        "DATABASE_USER": "b",
        "TONEWIRE_DATABASE_USER": "c",
    }
    database = load_settings(None, environment).database
    assert (database.url, database.user) == ("a", "c")


def test_unknown_setting_raises(tmp_path):
    with pytest.raises(ValueError, match="modle"):
        load_settings(write_settings_file(tmp_path, '[paths]\nmodle = "a"\n'), {})


@pytest.mark.parametrize("value", ["fast", "2.5", "true"])
def test_invalid_type_error_includes_setting_name(value):
    with pytest.raises(ValueError, match="replay_rate"):
        load_settings(None, {"TONEWIRE_REPLAY_RATE": value})


def test_repr_omits_secrets():
    env_vars = ("DATABASE_URL", "DATABASE_PASSWORD", "TONEWIRE_FEED_TOKEN")
    assert "made-up-secret" not in repr(
        load_settings(None, dict.fromkeys(env_vars, "made-up-secret"))
    )
