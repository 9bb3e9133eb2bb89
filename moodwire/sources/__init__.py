"""Sources and sinks: landed posts, the message log, and the stored tables."""
