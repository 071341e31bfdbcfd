"""Column expressions shared by operators, batch jobs and streams."""

from skein.functions.logs import log_fields, parse_access_log, status
from skein.functions.tokens import MODES, strip_non_ascii, tokens
from skein.functions.units import tenths_celsius_to_fahrenheit

__all__ = [
    "MODES",
    "log_fields",
    "parse_access_log",
    "status",
    "strip_non_ascii",
    "tenths_celsius_to_fahrenheit",
    "tokens",
]
