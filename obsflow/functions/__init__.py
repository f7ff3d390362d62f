"""Column expressions used across the pipeline."""

from obsflow.functions.scalar import (  # noqa: F401
    abs_zscore, calendar_parts, clean_number, cyclical_encode, is_present, normal_tail,
    parse_compact_date, parse_iso_date, residual, round_even, round_significant,
    snap_to_levels, unit_label,
)
