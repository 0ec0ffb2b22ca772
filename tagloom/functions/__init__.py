"""Column expressions shared by the operators."""

from tagloom.functions.text import (
    decode_list,
    encode_list,
    fold,
    triplet_label,
    user_label,
    user_labels_json,
)

__all__ = ["decode_list", "encode_list", "fold", "triplet_label", "user_label", "user_labels_json"]
