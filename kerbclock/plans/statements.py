"""Reference DuckDB SQL for each query, written against views named after the input tables."""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql(name: str) -> str:
    """Read ``sql/<name>.sql``, recursively replacing each ``${other}`` with that file's SQL."""
    text = files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{load_sql(match[1])}\n", text).strip()
