"""Jobs that read inputs and write to an output directory. Each is also a subcommand of ``python -m planara``.

A job overwrites only its own tables and files within that directory, so it is safe to rerun after an
interruption.
"""
