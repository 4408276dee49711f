"""logtally: log and stream analytics on Spark DataFrames.

Routes a mixed stream of Java, PHP and nginx log lines by family, parses each
family into typed columns, attaches the owning system of every application and
keeps daily totals that stay right across late data, restarts and replays.
Also provides running and windowed word counts, consumer position tracking,
click event encoding and binary logistic regression over a labelled file.

Subpackages:
  functions  column expressions shared by the operators (splitting, trimming, hashing)
  sources    readers and writers at the edges: tables, Kafka, text files, JDBC
  operators  DataFrame -> DataFrame building blocks
  plans      named queries over a folder of tables, one function per query
  streaming  Structured Streaming jobs and the exactly-once totals stores
"""

__version__ = "0.1.0"
