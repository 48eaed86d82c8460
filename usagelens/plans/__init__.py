"""Whole runs: mart build, entity and usage loads, and the dashboard export.

Each plan writes its tables into one output folder and reads them back, so
the lineage is cut at every written table and a lost executor only re-runs
the stage it was in.
"""
