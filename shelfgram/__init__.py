"""Character n-gram TF-IDF scoring of product catalogs on Spark.

A catalog arrives as raw tab-separated lines. The library parses and cleans
them, keeps the items that have an open stock row, fits a bigram weight for
every (class, gram) where a class plays the part of a document, and scores each
item's name against its own class. Every step is a DataFrame operation made of
built-in Spark expressions, so Catalyst plans the whole run.

Subpackages:

* ``functions``  column expressions: field splitting, name cleaning, n-grams
* ``sources``    readers and writers for line tables, text and LZO files
* ``operators``  DataFrame -> DataFrame steps: filters, joins, counts, scores
* ``plans``      whole jobs over a folder of input tables
* ``streaming``  the same jobs over a stream of catalog lines
"""

ITEM_COLUMNS = ("item_id", "name", "class_id", "class_name")
