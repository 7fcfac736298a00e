"""DataFrame-to-DataFrame transformations.

By convention, a ``log`` parameter is the raw activity log, and ``events`` excludes guest activity.
"""
