"""Column expressions: text normalisation, parsing, labels and exact money rounding.

All of them are built from ``pyspark.sql.functions`` so they run inside the JVM
and fuse into whole-stage code generation.
"""

from retailflow.functions.money import (
    cents,
    from_cents,
    ratio_2dp,
    ratio_round,
    round_half_even,
)
from retailflow.functions.parse import finite, label_flag, parse_date, parse_number, plain_number
from retailflow.functions.text import capitalize_words, lower_whole_words, null_tokens_to_null, strip_space, title_case

__all__ = [
    "cents",
    "from_cents",
    "ratio_2dp",
    "ratio_round",
    "round_half_even",
    "finite",
    "label_flag",
    "parse_date",
    "parse_number",
    "plain_number",
    "capitalize_words",
    "lower_whole_words",
    "null_tokens_to_null",
    "strip_space",
    "title_case",
]
