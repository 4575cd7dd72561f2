"""Song catalog maintenance: diagnostics for unmatched plays, and entity resolution."""
