"""Structured Streaming jobs that update tables as files, records and corrections arrive.

Each job stores its tables and checkpoint under one target directory. When restarted on that
directory, it resumes without losing or duplicating input. No job uses a watermark, so late data is
never dropped.
"""
