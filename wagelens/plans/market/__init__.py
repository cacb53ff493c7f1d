"""Job market analysis of raw postings: skills, employers and trends."""
