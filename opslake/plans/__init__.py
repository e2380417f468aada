"""Business logic, as transformations that take DataFrames or a model and return DataFrames.

They use no storage paths and modify no tables, so reports, jobs and streams can share them.
"""
