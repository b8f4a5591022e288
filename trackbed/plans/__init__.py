"""Railway analyses, implemented as DataFrame transformations. They do not write any tables."""
