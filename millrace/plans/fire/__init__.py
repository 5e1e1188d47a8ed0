"""Fire department dispatches: one row for each unit sent to a call."""
