"""Table I/O: declared schemas, source readers, job state and scratch storage."""
