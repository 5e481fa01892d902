"""Structured Streaming jobs over the rating feed and the request stream.

Each job writes its output and checkpoint to one folder. When restarted on that folder, it resumes
without losing or duplicating rows. With a trigger `interval` such as "1 minute", a job keeps
running; without one, it processes the available input and stops.
"""
