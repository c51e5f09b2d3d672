"""Column functions on record bytes, JSON payloads and routing."""
