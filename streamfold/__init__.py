"""streamfold: event-stream and changelog-table analytics on Spark.

Topics arrive as record tables ``(partition, offset, ts, key, value)``.  The
library turns them into typed streams, folds changelogs into current and
versioned tables, joins events to tables as they stood at event time, counts
words and windowed page views, and runs the same jobs as resumable
Structured Streaming queries.

Every operator is a plain function from DataFrames to a DataFrame, so jobs
compose with ``DataFrame.transform`` and stay inside Catalyst.
"""

__version__ = "0.1.0"
