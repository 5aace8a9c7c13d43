"""DataFrame operators: report metrics, validation, cleaning, constraint checks and ordering."""
