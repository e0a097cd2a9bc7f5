"""Reports, pipelines and procedures, each a function from DataFrames to DataFrames."""
