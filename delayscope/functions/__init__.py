"""Column-level helpers: time conversions and JSON encoding/decoding.

Everything here builds Spark ``Column`` expressions, so it stays inside
whole-stage code generation; nothing calls into Python per row.
"""
