"""Reference implementations of the queries in plain DuckDB SQL, over the same tables.

The statements are written for clarity, not scale; tests compare each query with its reference SQL.
A ``${name}`` placeholder expands to the named statement as a subquery.
"""

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Load the SQL statement ``name``, recursively inlining the statements it references."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
