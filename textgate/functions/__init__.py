"""Column expressions: matching, payload traversal, strict JSON, tokens and UTC time slots."""
