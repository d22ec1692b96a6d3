"""String helpers for airport labels, names and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that replaces a blank code or airline name during cleaning.
UNKNOWN = "Unknown"


def parse_airport_label(label: Column | str) -> dict[str, Column]:
    """``city``, ``state`` and ``airport_name`` of a label such as ``Alder, CO: Alder Field``.

    Absent pieces are null, pieces after a further separator are dropped and nothing is trimmed.
    """
    state_and_name = _second_field(label, ", ")
    return {
        "city": F.substring_index(label, ", ", 1),
        "state": F.substring_index(state_and_name, ": ", 1),
        "airport_name": _second_field(state_and_name, ": "),
    }


def has_non_ascii(text: Column | str) -> Column:
    """Check whether a string contains a non-ASCII (multi-byte) character."""
    return F.octet_length(text) != F.length(text)


def strip_non_ascii(col_name: str) -> Column:
    """Remove non-ASCII characters from the column: ``Zürich`` becomes ``Zrich``."""
    stripped = F.regexp_replace(col_name, r"[^\x00-\x7F]", "")
    return F.when(has_non_ascii(col_name), stripped).otherwise(F.col(col_name))


def is_known(col_name: str) -> Column:
    """Check that the column is not null, empty or the ``UNKNOWN`` placeholder."""
    return F.col(col_name).isNotNull() & ~F.col(col_name).isin("", UNKNOWN)


def _second_field(text: Column | str, separator: str) -> Column:
    # Unlike split, substring_index avoids compiling a regex for every row.
    prefix = F.substring_index(text, separator, 2)
    return F.when(
        F.contains(text, F.lit(separator)), F.substring_index(prefix, separator, -1)
    )
