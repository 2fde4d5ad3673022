"""Table-level operators: scope, dedupe, matching, diffs, links, reports."""
