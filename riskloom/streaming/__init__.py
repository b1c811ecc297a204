"""Streaming jobs. Each processes the available data and stops; a rerun in the same directory resumes from there.

Most must count a row however late it arrives, so no watermark could ever evict their state. They keep it in
Parquet tables instead of executor memory, and store each micro-batch under its batch id, which makes replays
idempotent. The jobs in ``live`` drop late rows in exchange for bounded state.
"""
