"""Writers for files, topics, relational tables, key-value hashes and search indexes.

Payloads are built as Spark columns. Network writes run per partition through a client
the caller supplies, so one connection serves a whole partition and tests can pass a
recording client instead of a server.
"""
