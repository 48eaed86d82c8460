"""DataFrame operators of the usage-analytics model.

Every operator takes DataFrames and returns a lazy DataFrame; nothing here
runs an action, so a job made of several operators is planned as one.
"""
