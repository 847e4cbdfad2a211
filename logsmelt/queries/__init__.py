"""Entry points that run each job and report as a function of `(spark, data_dir)` on an extract of the tables.

Reports read the extract directly. Jobs that write run in a sandbox lake, so they can be tested on real data without
modifying it; they return the resulting contents of the sandbox tables.
"""
