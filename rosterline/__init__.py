"""rosterline: Spark-native jobs for user-profile data and the learning around it.

The package flattens and validates profile-service responses, publishes and
consumes them as a topic, keeps a keyed profile table with per-column
last-write-wins changes, prepares and augments profile pictures, trains and
applies a two-class picture classifier, and searches word vectors by cosine
similarity.  Everything is expressed with DataFrame, Structured Streaming and
MLlib operators; Python runs inside tasks only for pixel work.

Layout:
    sources/    readers for tables, the topic and landed files
    functions/  Column expressions (keys, text, JSON, addresses)
    operators/  DataFrame -> DataFrame transforms
    plans/      end-to-end jobs taking (spark, root) and returning a DataFrame
    streaming/  Structured Streaming queries and sinks
"""

__version__ = "0.1.0"
