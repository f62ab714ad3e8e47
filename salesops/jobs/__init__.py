"""Job entry points that read from a `Store`, apply the plans and commit the results atomically.

Row-level failures are recorded as data; only job-level failures raise. An interrupted job
commits nothing and is safe to rerun.
"""
