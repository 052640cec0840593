"""DataFrame-to-DataFrame transformations.

An ``events`` argument is a wide DataFrame of all topics, such as the silver table or the union of
the bronze tables. A ``messages`` or ``lines`` argument has ``topic`` and JSON ``payload`` columns.
"""
