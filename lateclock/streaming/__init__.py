"""Structured Streaming jobs.

Each job reads an input table as a file stream and incrementally updates tables in its `output`
directory. Rerunning with the same directory resumes from the checkpoint. No watermark is set,
because corrections can arrive days later and late rows must not be dropped.
"""
