"""scorebook: American-football results analytics on Spark.

The library turns a landed scoreboard feed into a validated star schema of
games, teams and seasons, and answers questions over it with DataFrame
operations: which scorelines have happened, how franchises fared across
renames and seasons, and what each season's results were week by week.

Layout:
    sources/    readers and writers (feed tables, JSON pages, warehouse, snapshot, JDBC)
    functions/  column expressions (round rules, score parsing, display text)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs, each a function of (spark, root)
    streaming/  Structured Streaming versions of the feed and warehouse jobs
"""

__version__ = "0.1.0"
