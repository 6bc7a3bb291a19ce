"""Streaming jobs that incrementally update an output table as files are added to an input table.

Each job takes a session, the input location, an ``output_dir`` and a ``Pace``, and returns its
table once the stream has caught up. Restarting with the same ``output_dir`` resumes from the checkpoint.

Releases can arrive years late, so there is no watermark and late data is never dropped. State is kept
in the output tables rather than in a state store, where it could never be evicted.
"""
