"""Default values for job parameters."""

from datetime import UTC, datetime

# Jobs take the run time as an argument instead of reading the system clock, so reruns are
# reproducible. Scheduled runs pass their own run time.
AS_OF = datetime(2026, 1, 1, tzinfo=UTC)

# Random seed for the train/test split and k-means initialization.
SEED = 42
