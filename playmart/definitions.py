"""Reference SQL definitions of the library's outputs, in the DuckDB dialect.

Each package stores its definitions in a ``sql`` directory, one file per output. They favor clarity
over scalability, and the tests validate the Spark jobs against them. A file declares its
dependencies in ``-- uses:`` comments. The second form overrides one of the dependency's inputs::

    -- uses: fct_team_game, dim_player
    -- uses: fct_team_game as rebuilt with stg_pbp=corrected_plays
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (\w+(?:, \w+)*)$", re.MULTILINE)
_USES_OVERRIDE_PATTERN = re.compile(
    r"^-- uses: (\w+) as (\w+) with (\w+)=(\w+)$", re.MULTILINE
)


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Return a self-contained query for ``name`` over the source views, with dependencies inlined as CTEs."""
    sql_dirs = [*_PACKAGE_DIR.glob("*/sql"), *extra_dirs]
    return _assemble_query(
        name,
        {path.stem: path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")},
        {},
    )


def _assemble_query(
    name: str, sql_files: Mapping[str, Path], overrides: Mapping[str, str]
) -> str:
    ctes = {
        cte_name: _assemble_query(replacement, sql_files, {})
        for cte_name, replacement in overrides.items()
    }

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = sql_files[cte_name].read_text()
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        for dependency, alias, original, replacement in _USES_OVERRIDE_PATTERN.findall(
            sql
        ):
            ctes[alias] = _assemble_query(
                dependency, sql_files, {original: replacement}
            )
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
