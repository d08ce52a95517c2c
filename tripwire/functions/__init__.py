"""Column-level helpers: text forms, number parsing, periods, predicates and payloads."""
