"""Column expressions shared by many jobs."""

from netframe.functions.text import (
    collapse_spaces, lower_trim, upper_trim, valid_currency,
)

__all__ = ["lower_trim", "upper_trim", "collapse_spaces", "valid_currency"]
