"""Reusable DataFrame operators: event pairing, calendars, interval sums, window features, labels,
splits, scaling, encodings and blocked pairwise comparisons."""
