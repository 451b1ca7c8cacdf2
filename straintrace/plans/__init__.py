"""End-to-end batch jobs. Each publishes to a versioned output folder and returns its main table."""
