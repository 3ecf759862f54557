"""Column expressions shared by every job."""

from loginlens.functions.payload import payload_field, payload_long, payload_fields
from loginlens.functions.text import (
    bounded,
    fill_missing,
    is_text,
    in_texts,
    like_text,
    norm,
    starts_text,
    contains_text,
)
from loginlens.functions.times import event_ts, day_offset

__all__ = [
    "payload_field",
    "payload_long",
    "payload_fields",
    "bounded",
    "fill_missing",
    "is_text",
    "in_texts",
    "like_text",
    "norm",
    "starts_text",
    "contains_text",
    "event_ts",
    "day_offset",
]
