"""Settlement steps implemented as DataFrame transformations.

Each processes all locations and items at once. The plans handle reading and publishing.
"""
