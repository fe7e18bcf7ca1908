"""Table sources, declared schemas, rule-sheet files and report sinks."""
