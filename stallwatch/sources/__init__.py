"""Readers and writers at the edges of the job: tables, event files, history."""
