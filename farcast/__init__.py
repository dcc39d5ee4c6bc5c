"""farcast: far-future weather reports borrowed from a baseline year of station readings.

Built on Spark DataFrames: sources parse raw text tables, functions are column
expressions, operators are DataFrame transforms, plans are end-to-end jobs and streaming
holds the incremental versions of the feed and request jobs.
"""
