"""Structured Streaming jobs. Each processes all available files, stops, and resumes from its checkpoint on the next run.

None of them sets a watermark, because restatements and late log records must be processed however late they arrive.
"""
