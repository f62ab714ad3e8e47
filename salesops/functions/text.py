"""String predicates and conversions."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, replace

# HTML special characters and their entities. Replace the ampersand first to avoid double escaping.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def is_non_empty(column: str) -> Column:
    """Return whether the string is neither null nor empty. The result is never null."""
    return expr(f"{column} IS NOT NULL AND {column} <> ''")


def is_in_sql(expression: str, values: Sequence[int | str | date | None]) -> str:
    """Build a null-safe SQL IN predicate that never evaluates to null. `values` may include None.

    Long lists are much faster to pass to Spark as SQL text than as individual literals.
    """
    literals = ", ".join(_sql_literal(value) for value in values if value is not None)
    predicate = (
        f"{expression} IS NOT NULL AND {expression} IN ({literals})"
        if literals
        else "false"
    )
    return (
        f"({predicate} OR {expression} IS NULL)" if None in values else f"({predicate})"
    )


def to_json_sql(fields: Sequence[str]) -> str:
    """Build SQL that serializes the `fields` expressions as a JSON object, including nulls."""
    return f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'false'))"


def has_status(*statuses: str) -> Column:
    """Return whether `status` is in `statuses`, ignoring case but not whitespace, as the CRM does.

    The result is never null, so negating it keeps rows with a null status.
    """
    pattern = "|".join(map(re.escape, statuses))
    return coalesce(col("status").rlike(rf"(?i)\A({pattern})\z"), lit(False))


def parse_canonical_int(column: str) -> Column:
    """Parse a canonical decimal string as BIGINT; null for input such as '007', ' 7' or 'x'."""
    cast_sql = f"try_cast({column} AS BIGINT)"
    return expr(f"CASE WHEN CAST({cast_sql} AS STRING) = {column} THEN {cast_sql} END")


def digest(parts: Sequence[str]) -> str:
    """Build SQL for a 64-bit hash of the `parts` expressions, null if any of them is null."""
    all_non_null = " AND ".join(f"{part} IS NOT NULL" for part in parts)
    return f"IF({all_non_null}, xxhash64({', '.join(parts)}), NULL)"


def escape_html(text: Column) -> Column:
    """Escape HTML special characters in `text`."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def _sql_literal(value: int | str | date) -> str:
    if isinstance(value, int):
        return f"{value}L"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
