"""Text cell functions: missing-value tokens, Unicode stripping, blank tests.

All of them build native Column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a spreadsheet reader treats as a missing value (besides empty cells).
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Every character Python's str.isspace() accepts; stripping uses exactly these.
UNICODE_SPACES = "".join(
    chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()
)


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The token list as one SQL ``IN`` list, so a test on a named column is a
# single expression built in one call (Catalyst turns it into a hash lookup).
_TOKENS_SQL = ", ".join(_sql_string(t) for t in MISSING_TOKENS)


def is_missing(col: Column | str) -> Column:
    """True when a cell is null, empty or one of the missing-value tokens.

    ``col`` is a Column or the name of a column.
    """
    if isinstance(col, str):
        name = "`" + col.replace("`", "``") + "`"
        return F.expr(f"({name} IS NULL OR {name} = '' OR {name} IN ({_TOKENS_SQL}))")
    return col.isNull() | (col == F.lit("")) | col.isin(*MISSING_TOKENS)


def to_text(col: Column | str, missing: str | None = "nan") -> Column:
    """The cell as text, with a missing cell replaced by ``missing``; ``col`` may be a column name."""
    value = F.col("`" + col.replace("`", "``") + "`") if isinstance(col, str) else col
    return F.when(is_missing(col), F.lit(missing)).otherwise(value)


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.btrim(col, F.lit(UNICODE_SPACES))


def is_blank(col: Column) -> Column:
    """True when the text is empty after stripping; null stays null."""
    return F.length(strip(col)) == 0


def is_not_blank(col: Column) -> Column:
    return F.length(strip(col)) > 0
