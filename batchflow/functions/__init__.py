"""Column expressions shared by the operators: text splitting, trimming,
strict integer parsing and JSON rendering."""
from batchflow.functions.text import (
    ASCII_WS,
    ASCII_WS_CHARS,
    ASCII_WS_RUN,
    is_int_text,
    parse_int32,
    render_or_null,
    require_int32,
    split_fields,
    split_space,
    split_tab,
    split_ws,
    trim_control,
)

__all__ = [
    "ASCII_WS",
    "ASCII_WS_CHARS",
    "ASCII_WS_RUN",
    "is_int_text",
    "parse_int32",
    "render_or_null",
    "require_int32",
    "split_fields",
    "split_space",
    "split_tab",
    "split_ws",
    "trim_control",
]
