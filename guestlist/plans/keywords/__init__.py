"""Topic keywords and hot topics."""
