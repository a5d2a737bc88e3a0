"""DataFrame operators: nesting, documents, change detection, analysis, search."""
