"""Column functions: site labels, local time, strict JSON reads and scoring."""
