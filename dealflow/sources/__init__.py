"""Sources and sinks: tables, the event topic, mart exports and published events."""
