"""Jobs that modify the lake: loads, merges, key maintenance and retention."""
