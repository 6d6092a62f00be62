"""Reference implementations of the plans in plain DuckDB SQL over the same tables.

The statements share no code with the Spark jobs and are not tuned for scale; tests use them to cross-check results.
A ``{{name}}`` placeholder expands to the common table expressions in ``shared/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def load_statements() -> dict[str, str]:
    """Load and expand all available SQL statements, keyed by plan name."""
    sql_files = sorted(
        (file.name, file) for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")
    )
    return {
        name.removesuffix(".sql"): expand_template(file.read_text("utf-8"))
        for name, file in sql_files
    }


def expand_template(template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return expand_template(
            (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text("utf-8").strip()
        )

    return re.sub(r"\{\{(\w+)\}\}", expand_placeholder, template)
