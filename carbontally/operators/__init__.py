"""DataFrame -> DataFrame operators; each works on batch and streaming input
unless its docstring says it needs a whole table (sorts, limits, anti-joins
against a stream)."""
