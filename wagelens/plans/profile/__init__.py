"""Profile the raw postings: size, missing values, duplicates, frequent values and pay."""
