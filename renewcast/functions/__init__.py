"""Column-level helpers: day arithmetic, rounding, bounded broadcasts."""
