"""Business rules as DataFrame transformations. Dates and times are always passed as arguments."""
