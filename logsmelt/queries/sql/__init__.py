"""Unoptimized DuckDB SQL reference implementations of the queries, used by the tests to verify results.

Each `<query>.sql` reads the extract tables as views. `{{name}}` expands to the contents of `shared/<name>.sql`.
"""

import re
from importlib.resources import files


def equivalent_sql() -> dict[str, str]:
    """Return a mapping of query name to fully expanded SQL."""
    file_names = sorted(
        file.name for file in files(__package__).iterdir() if file.name.endswith(".sql")
    )
    return {
        name.removesuffix(".sql"): _expand_sql_template(name) for name in file_names
    }


def _expand_sql_template(path: str) -> str:
    template = files(__package__).joinpath(path).read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: _expand_sql_template(f"shared/{match[1]}.sql"),
        template,
    )
