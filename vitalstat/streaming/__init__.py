"""Structured Streaming over the demographic feed: files arriving in a folder.

Sources read new CSV files with the declared feed schema. Running tables are written whole
after every batch, to a new folder each time, so a replayed batch does no harm. Rows can be
checked as they arrive and passed on or set aside. Windowed counts
are appended as their windows close. State lives in the checkpoint, so a restarted query
resumes without rereading processed files or counting rows twice.
"""
