"""Environments, each defined by a ``<name>.yml`` file in a configuration folder."""

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import yaml

from ridelake.sources.databases import Sources, build_sources_from_config
from ridelake.sources.location import Location
from ridelake.sources.stage import Stage
from ridelake.sources.warehouse import Warehouse

DEFAULT_CONFIG_DIR = Path(__file__).parent / "config"

_REQUIRED_KEYS = {"environment", "database", "stage", "quality_rules"}
_OPTIONAL_KEYS = {"seed_from", "sources"}


@dataclass(frozen=True)
class Environment:
    """A named warehouse with its stage, quality rules, optional seed environment and data sources."""

    name: str
    database: str
    warehouse: Warehouse
    stage: Stage
    quality_rules: Path
    seed_from: str | None
    sources: Sources


def list_environments(config_dir: str | Path = DEFAULT_CONFIG_DIR) -> list[str]:
    """Return the names of the environments defined in a configuration folder."""
    config_paths = sorted(Path(config_dir).glob("*.yml"))
    return [path.stem for path in config_paths if "environment" in _read_config(path)]


def open_environment(
    name: str, root: Location, config_dir: str | Path = DEFAULT_CONFIG_DIR
) -> Environment:
    """Load an environment from its configuration file. Its tables are stored in ``<root>/<database>``."""
    config_path = Path(config_dir) / f"{name}.yml"
    environment = build_environment(_read_config(config_path), root, config_dir)
    if environment.name != name:
        raise ValueError(f"{config_path} describes environment {environment.name!r}")
    return environment


def build_environment(
    config: Mapping, root: Location, config_dir: str | Path = DEFAULT_CONFIG_DIR
) -> Environment:
    """Validate a parsed configuration and build an environment from it."""
    if mismatched_keys := (config.keys() - _OPTIONAL_KEYS) ^ _REQUIRED_KEYS:
        raise ValueError(
            f"environment {config.get('environment')!r} has missing or unknown keys: {sorted(mismatched_keys)}"
        )
    if not str(config["database"]).isidentifier():
        raise ValueError(
            f"the database of environment {config['environment']!r} must be a plain name"
        )

    database_dir = root / config["database"]
    return Environment(
        name=config["environment"],
        database=config["database"],
        warehouse=Warehouse(database_dir),
        stage=Stage(database_dir.resolve(config["stage"])),
        quality_rules=Path(config_dir) / config["quality_rules"],
        seed_from=config.get("seed_from"),
        sources=build_sources_from_config(config.get("sources") or {}, root),
    )


def _read_config(path: Path) -> dict:
    return yaml.safe_load(path.read_text(encoding="utf-8")) or {}
