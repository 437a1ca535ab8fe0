"""Query plans over stored tables: each reads the tables it needs from a folder
and composes operators into one lazily evaluated DataFrame (or a job that
writes result tables)."""
