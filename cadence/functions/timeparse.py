"""ISO 8601 parsing of event times.

Event times arrive as text. Only a full date and time with a 'T' separator,
whole seconds and an optional fraction of up to 6 digits is read; the offset is
`Z`, `+HH:MM` or `-HH:MM`, and text without one is UTC. Everything else is
null, never an error, so one bad clock cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TIME = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
_OFFSET = r"(Z|[+-]\d{2}:\d{2})"

ISO_LOCAL_OR_OFFSET = rf"^{_DATE_TIME}{_OFFSET}?\z"
ISO_WITH_OFFSET = rf"^{_DATE_TIME}{_OFFSET}\z"


def parse_iso_instant(text: Column) -> Column:
    """The UTC instant named by ISO 8601 text, or null."""
    has_offset = text.rlike(rf"{_OFFSET}\z")
    zoned = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_LOCAL_OR_OFFSET), F.try_to_timestamp(zoned))


def is_strict_iso_instant(text: Column) -> Column:
    """True when text has an explicit offset and names a real instant."""
    return F.coalesce(
        text.rlike(ISO_WITH_OFFSET) & F.try_to_timestamp(text).isNotNull(), F.lit(False)
    )


def utc_wall_time(instant: Column) -> Column:
    """An instant as zoneless UTC wall time; the session zone must be UTC."""
    return instant.cast("timestamp_ntz")
