"""DataFrame operators: selection, ordering and splits, profiles, headings, feed."""
