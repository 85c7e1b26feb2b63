"""Table readers and writers, and the distributed relay fetch source."""
