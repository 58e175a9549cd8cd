"""Reading landed inputs and reading or writing stored tables."""
