"""Table jobs: functions from DataFrame to DataFrame."""
