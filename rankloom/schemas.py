"""Row types of the tables the jobs exchange.

A link graph is static, directed and keyed by page name.  Names compare exactly
(binary collation); a page with no links carries an empty array, never a null.
"""

from pyspark.sql import types as T

# One text line of a dump, adjacency file or rank file.
LINES = T.StructType([T.StructField("value", T.StringType(), True)])

# A page record split from a dump line.
PAGES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("page", T.StringType(), False),
        T.StructField("html", T.StringType(), True),
    ]
)

# Result of parsing one page's HTML: whether it is well-formed XML and the raw hrefs
# of the anchors inside its body division, in document order.
BODY_LINKS = T.StructType(
    [
        T.StructField("well_formed", T.BooleanType(), False),
        T.StructField("hrefs", T.ArrayType(T.StringType(), False), False),
    ]
)

ADJACENCY = T.StructType(
    [
        T.StructField("page", T.StringType(), False),
        T.StructField("links", T.ArrayType(T.StringType(), False), False),
    ]
)

RANKED = T.StructType(
    [
        T.StructField("page", T.StringType(), False),
        T.StructField("links", T.ArrayType(T.StringType(), False), False),
        T.StructField("rank", T.DoubleType(), False),
    ]
)

TOP = T.StructType(
    [
        T.StructField("page", T.StringType(), False),
        T.StructField("rank", T.DoubleType(), False),
    ]
)
