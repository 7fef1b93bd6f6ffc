"""DuckDB SQL stating what some jobs return, used to check them.

Each ``<name>.sql`` file states the result of the job of that name over views
named after the input tables (``invoice_lines``, ``retention_policies``).
A ``{fragment}`` placeholder expands to the text of ``<fragment>_fragment.sql``
(shared steps such as the cleaning rules or the snapshot), recursively.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_sql(name: str) -> str:
    """SQL text of ``name`` with every fragment placeholder expanded."""
    text = _read(name)

    def expand(m: re.Match) -> str:
        return "(" + load_sql(f"{m.group(1)}_fragment").strip().rstrip(";") + ")"

    return _PLACEHOLDER.sub(expand, text)
