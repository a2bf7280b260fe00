"""lodestar: corpus statistics, product popularity and k-center clustering on Spark.

Every operator takes and returns Spark DataFrames.  Nothing is collected to the
driver except results whose size is bounded by a parameter (k centers, a top-H
list, one report row).

Subpackages:

* ``sources``   -- parsers for raw text lines, invoice feeds and point files.
* ``functions`` -- column expressions (tokenizing, Euclidean distance).
* ``operators`` -- table-level operators (word counts, popularity, distance
  joins, farthest-first traversal, coresets, greedy covers, sketches).
* ``plans``     -- whole jobs bound to a folder of tables (one function per job).
* ``streaming`` -- Structured Streaming versions of the counting jobs.
"""

__all__ = ["session"]
