"""The jobs, in one package for each kind of data.

A package's `jobs` module holds its entry points. Each takes a session and the folder of the input
tables, and returns its result as a DataFrame. Those that store something take an `output_dir`;
without one they use a new folder in the cluster's shared storage. The other modules of a package
hold the logic, as functions of DataFrames.
"""
