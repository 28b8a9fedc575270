"""Reference SQL for the jobs, in DuckDB's dialect, used to verify results independently.

Each statement is in the ``sql`` directory next to its job. Within a statement, ``{{name}}`` expands to another
statement, and ``::{{figure}}`` rounds a quotient to two decimal places, half away from zero.
"""

import re
from pathlib import Path

# DuckDB divides in doubles. The first cast removes floating-point error so that the second rounds halves correctly.
# This holds up to about a million; above that, the SQL can differ from the job's exact result by a cent.
_FIGURE_CAST = "DECIMAL(31, 9)::DECIMAL(22, 2)"


def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {
        path.stem: path
        for path in sorted(Path(__file__).parents[1].glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load a statement and expand its placeholders into a self-contained query over the warehouse tables."""
    template = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: (
            _FIGURE_CAST if match[1] == "figure" else f"({load_statement(match[1])})"
        ),
        template,
    )
