"""Predefined queries: each takes a SparkSession and a folder of source tables, and returns a DataFrame.

They connect the operators, models and jobs to a :class:`~tillbook.sources.folder.FolderSource`. Queries that
write tables use the given ``root``, or a new directory in the shared workspace by default.
Queries expressible in SQL have an equivalent in ``sql/<query>.sql``, and the tests check that the results match.
"""
