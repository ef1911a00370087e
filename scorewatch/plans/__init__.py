"""Jobs: each reads the library's tables from a folder, runs operators, and returns or writes the result.

Every job function takes ``(spark, root)`` where ``root`` is the folder that
holds the input tables, plus keyword parameters with the production defaults.
"""
