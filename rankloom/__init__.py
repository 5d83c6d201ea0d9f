"""rankloom: link-graph analytics on Spark.

From a dump of HTML pages it extracts the links inside each page's body, cleans them
into a directed graph (no repeats, self-links or links to missing pages), ranks the
pages with PageRank (dangling pages spread their rank over all pages) and reports
the best-ranked pages.  Every stage is a DataFrame function, so stages compose, and
saved graphs and rank snapshots can be validated, ranked or resumed.
"""

__version__ = "0.1.0"
