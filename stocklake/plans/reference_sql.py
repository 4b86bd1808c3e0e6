"""Reference SQL of the batch queries, for checking them with an independent engine.

Each file in ``sql/`` states in plain DuckDB SQL what one query returns, over
the landed tables registered as views under their names.
"""

from __future__ import annotations

from importlib import resources

_FOLDER = resources.files(__package__).joinpath("sql")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in _FOLDER.iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return _FOLDER.joinpath(f"{name}.sql").read_text()
