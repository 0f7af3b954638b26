"""Models trained on run history: durations, failure risk, error codes and error causes."""
