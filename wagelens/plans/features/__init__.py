"""Feature vectors for job postings with an observed salary."""
