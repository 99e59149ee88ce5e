"""Log message formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_message(subject: Column | str, text: Column | str) -> Column:
    """``'<subject>: <text>'``, with both parts kept verbatim."""
    s = F.col(subject) if isinstance(subject, str) else subject
    t = F.col(text) if isinstance(text, str) else text
    return F.concat(s, F.lit(": "), t)
