"""Reports and analyses, implemented as functions from typed DataFrames to a DataFrame.

Inputs come unfiltered from :mod:`daytally.sources.typed`; each plan filters for the tickets, sales,
postings or orders that it needs. Plans that only compare totals also accept the cheaper
pre-aggregated rows from :mod:`daytally.sources.summed`.
"""
