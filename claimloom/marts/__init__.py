"""Data marts. In each package, `jobs` defines the table dependencies and entry points, `sql`
expresses the same results in SQL, and the other modules are plain DataFrame transformations.
"""
