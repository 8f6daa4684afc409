"""Continuously running jobs over the refresh feed and the landing folder.

Each job is a Structured Streaming query with its progress and state in a
checkpoint folder.  ``run_*`` functions start the query with an
``availableNow`` trigger (process what has arrived, then stop); deployed with
a processing-time trigger instead, the same query runs continuously.  A restart
resumes from the checkpoint, so no row is lost or counted twice.
"""
