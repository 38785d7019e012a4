"""Reference SQL (DuckDB dialect) stating what some jobs return, over the feed tables
registered as views under their feed names.  Tests run each statement and compare it
with the Spark job of the same name."""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
