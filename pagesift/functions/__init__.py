"""Column functions (Column -> Column) used by every job."""

from .text import (
    absolute_url,
    clean_spaces,
    clean_text,
    clean_url,
    iso_timestamp,
    label_resolution,
    label_size,
    nfc,
    nfc_array,
    parse_iso_timestamp,
    pipe_join,
    pipe_to_array,
    safe_int,
    split_list,
    strip,
    url_slug,
)

__all__ = [
    "absolute_url", "clean_spaces", "clean_text", "clean_url", "iso_timestamp",
    "label_resolution", "label_size", "nfc", "nfc_array", "parse_iso_timestamp",
    "pipe_join", "pipe_to_array", "safe_int", "split_list", "strip", "url_slug",
]
