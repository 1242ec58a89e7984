"""Replay mixed requests with set-based operations, giving the same result as sequential execution.

Every row has a lifetime: ``since`` is the request that created it and ``until`` is the request
that removed it. With these, any request can be validated against the state of the tables at its
position in the feed.

The keys referenced by each request type are materialized before being joined to a stored table.
Otherwise Spark would estimate them to be as large as the feed and shuffle the table for each type.

Two arguments recur throughout this package: a measured upper bound on the number of rows per key,
and a mapping from each append-only table to all of its rows, each with its ``since``.
"""
