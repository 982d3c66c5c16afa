"""Plans: how operators combine into jobs, and the stored dataset that jobs read and write."""
