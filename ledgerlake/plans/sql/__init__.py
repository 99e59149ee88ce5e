"""DuckDB statements of what the ledger queries return.

Each ``<query>.sql`` file states one query's result in plain SQL over the raw
tables registered as views under their own names.  A ``{name}`` placeholder
stands for the whole statement of another file, so later marts can build on
earlier ones.  The tests run these statements with DuckDB and compare them
with the Spark results row for row.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z0-9_]+)\}")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def query_sql(name: str) -> str:
    """The SQL text of ``name``, with placeholders expanded."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _PLACEHOLDER.sub(lambda m: "\n" + query_sql(m.group(1)) + "\n", text)
