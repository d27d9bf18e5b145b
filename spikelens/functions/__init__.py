"""Column expressions shared by the operators. All are JVM-side built-ins."""

from spikelens.functions.labels import (
    CLASS_NAMES,
    LOG_CAPTION,
    LOG_NAMES,
    archive_name,
    decode_class,
    format_prediction,
    label_moves,
    log_name,
    member_name,
    pct_change,
)
from spikelens.functions.text import (
    event_id,
    extract_field,
    is_decimal_text,
    parse_iso_date,
    parse_yyyymmdd,
    strip_blanks,
)

__all__ = [
    "CLASS_NAMES",
    "LOG_CAPTION",
    "LOG_NAMES",
    "archive_name",
    "decode_class",
    "event_id",
    "extract_field",
    "format_prediction",
    "is_decimal_text",
    "label_moves",
    "log_name",
    "member_name",
    "parse_iso_date",
    "parse_yyyymmdd",
    "pct_change",
    "strip_blanks",
]
