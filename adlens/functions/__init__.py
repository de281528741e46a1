"""Column-level helpers: text tests, strict number parsing, times, JSON maps and geohash."""

from adlens.functions.geohash import GEOHASH_ALPHABET, geohash
from adlens.functions.maps import clean_decimal_map, substitute_params
from adlens.functions.numbers import parse_decimal_text, parse_double, parse_int
from adlens.functions.text import control_trim, is_blank, is_blank_expr, is_empty, utf16_length
from adlens.functions.times import format_epoch_millis, request_time

__all__ = [
    "GEOHASH_ALPHABET", "clean_decimal_map", "control_trim", "format_epoch_millis", "geohash",
    "is_blank", "is_blank_expr", "is_empty", "parse_decimal_text", "parse_double", "parse_int",
    "request_time", "substitute_params", "utf16_length",
]
