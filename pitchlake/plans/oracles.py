"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is plain DuckDB SQL over the input tables
registered as views under their names (``match_records``, ``competitions``,
``landing_lines``).  Tests run both sides and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def oracle(name: str) -> str:
    return resources.files("pitchlake.plans").joinpath("sql", f"{name}.sql").read_text()


def all_oracles() -> dict[str, str]:
    folder = resources.files("pitchlake.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
