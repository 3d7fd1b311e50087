"""thermoflow: keyed sensor-reading analytics on Spark DataFrames and Structured Streaming.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``sources``   read typed readings and raw topic messages, parse text lines;
* ``functions`` Column expressions shared by the operators (parsing, number text);
* ``operators`` windows, frames, alerts, lateness, changelogs, ordering and list edits;
* ``sinks``     writers for files, topics, relational tables, key-value hashes and search indexes;
* ``streaming`` the same jobs as checkpointed Structured Streaming queries;
* ``plans``     named end-to-end jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
