"""Column expressions shared by the operators."""

from gustline.functions.cleaning import clamp, cleaned_columns, reading_date

__all__ = [
    "clamp",
    "cleaned_columns",
    "reading_date",
]
