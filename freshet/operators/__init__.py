"""DataFrame transformations, independent of the system clock and storage paths.

Most are lazy. Those that check a table's size before broadcasting it, or checkpoint a result
for reuse, run that step eagerly.
"""
