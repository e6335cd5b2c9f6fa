"""Reference implementations of the queries in plain DuckDB SQL, over views named after the input tables.

The statements favour readability over performance. They define the expected results, and the tests check the
Spark code against them. In a file, ``${other}`` expands to ``other.sql`` as a subquery.
"""

from importlib import resources
from re import sub


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained statement, recursively inlining its ``${...}`` references."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", text
    )
