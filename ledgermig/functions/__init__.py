"""Scalar column functions of the migration."""

from ledgermig.functions.keys import coerce_key
from ledgermig.functions.numeric import (
    case_value, has_digit_prefix, in_codes, null_default, round_by_column,
    scale_amount, signed_amount, update_where,
)
from ledgermig.functions.records import format_record, number_text
from ledgermig.functions.text import (
    decode_inner_flags, decode_trailing_flag, field, is_bad_decimal, is_bad_long,
    split_fields, strict_decimal, strict_long,
)
from ledgermig.functions.time import epoch_seconds, is_bad_time, strip_iso_markers, to_epoch_seconds

__all__ = [
    "coerce_key", "case_value", "has_digit_prefix", "in_codes", "null_default",
    "round_by_column", "scale_amount", "signed_amount", "update_where", "format_record",
    "number_text", "decode_inner_flags", "decode_trailing_flag", "field", "is_bad_decimal",
    "is_bad_long", "split_fields", "strict_decimal", "strict_long", "epoch_seconds",
    "is_bad_time", "strip_iso_markers", "to_epoch_seconds",
]
