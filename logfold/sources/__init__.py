"""Sources and sinks: message-log dumps and streams, published record logs,
quarantine folders and stored keyed tables."""
