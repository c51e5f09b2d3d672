"""Log operators: bounds, scans, ordered sequences, loads, publishing and state."""
