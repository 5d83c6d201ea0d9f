"""Table-level operators: records, link extraction, graph cleaning and ranking."""
