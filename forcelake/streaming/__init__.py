"""Structured Streaming versions of the jobs.

Each ``start_*`` function returns a running query. With an ``interval`` it runs indefinitely; otherwise
it processes the available data and stops. In both cases, restarting from the same checkpoint resumes
without losing or duplicating rows. No query uses a watermark, because uploads can arrive months late
and one device with clock skew would cause all other devices' rows to be dropped as late.
"""
