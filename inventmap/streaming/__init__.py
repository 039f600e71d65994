"""Streaming jobs that incrementally update warehouse tables as files arrive in an input table.

Each run resumes from the checkpoint in ``output_dir``, processes the files added since the previous run,
and returns the table. Late rows are never dropped, so no watermarks are used.
"""
