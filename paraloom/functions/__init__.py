"""Column expressions and a few small executor-side helpers."""
