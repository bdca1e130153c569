"""Column expressions used by the graph operators."""

from .columns import (INFINITY, contains_text, exact_difference_is_zero, latest_row,
                      null_as_text, sentence, trim_chars, within_tolerance)

__all__ = ["INFINITY", "contains_text", "exact_difference_is_zero", "latest_row",
           "null_as_text", "sentence", "trim_chars", "within_tolerance"]
