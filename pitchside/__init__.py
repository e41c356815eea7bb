"""pitchside: head-to-head match analytics as Spark DataFrame jobs.

The library turns landed API responses and HTML schedule pages into a merged
match log, derives leak-free pre-match ratings and venue form, trains and
evaluates three-class outcome models, scores knockout pairings and reduces
recorded brackets and stage-odds documents to reports. Every operator is a
``DataFrame -> DataFrame`` function that handles any number of leagues at
once; the jobs in :mod:`pitchside.plans` wire them to stored tables.
"""

__version__ = "0.1.0"
