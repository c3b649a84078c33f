"""Sources and sinks: input tables, text formats, stored tables, models and submissions."""
