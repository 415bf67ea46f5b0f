"""Structured Streaming jobs that keep delay statistics, airspace counts and the
prepared table current as flight records and export files arrive.

Each job keeps its progress and running state in a checkpoint folder, so a
stopped job resumes where it left off: no record is lost or counted twice.
"""
