"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job takes a source directory, an output directory for its tables and checkpoints, and a
`TriggerConfig`. By default it processes all available data, stops and returns its result; rerunning
with the same output directory resumes from the checkpoint. Bookings can arrive more than a year
late and must still be counted, so watermarks only close windows and fire timers, and never drop
rows. Results don't depend on arrival order, batch size or restarts.
"""
