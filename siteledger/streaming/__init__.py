"""Incremental processing of the change log: watermark recovery, the
changes after it, and the Structured Streaming form of the change job."""
