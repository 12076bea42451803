"""cadastra: Spark jobs for a property-market data platform.

Raw listing exports, fetched listing pages, knowledge-graph triples, the
postal registry, saved market-indicator responses and land-sale features
become clean listing, agency, town and indicator tables, plus the search,
ranking and comparison reports built on them.  Every job is a DataFrame
transformation; the ``plans`` package wires them to table folders.
"""

__version__ = "0.1.0"
