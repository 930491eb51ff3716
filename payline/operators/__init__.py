"""DataFrame -> DataFrame steps of the dividend pipeline.

Each operator is a plain function over DataFrames, so steps compose with
``DataFrame.transform`` and Catalyst sees one logical plan end to end.
"""
