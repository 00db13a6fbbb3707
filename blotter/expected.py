"""Reference DuckDB SQL for validating query results on small datasets.

Each query's reference SQL is stored in `sql/<query>.sql` in the query's package. It reads each input
from a view of the same name and favors clear correctness over performance. Shared steps are stored
in `sql/_<step>.sql` and inlined as subqueries through `{step}` placeholders.
"""

from __future__ import annotations

import re
from pathlib import Path


def get_expected_sql() -> dict[str, str]:
    """Return the expanded reference SQL for each query that has it, keyed by query name."""
    templates = {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{([a-z_]+)\}",
            lambda match: f"(\n{expand('_' + match[1])})",
            templates[name],
        )

    return {name: expand(name) for name in templates if not name.startswith("_")}
