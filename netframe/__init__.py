"""netframe: table, graph and chart analytics for a payment network on Spark.

The package turns raw payment tables (transfers, accounts, institutions,
currency quotes, an account change log and a real-time feed) into clean
tables, account graphs, graph metrics and small chart-ready summaries.
Everything is expressed with the DataFrame API so that Catalyst plans the
work and it scales out with the cluster.

Layout:
    sources/    reading and writing tables, the payment table loaders
    functions/  column expressions shared by many jobs (text normalisation)
    operators/  generic table, graph, chart and dashboard operators
    plans/      the payment-network jobs built from those operators
    streaming/  Structured Streaming jobs over the export and the feed
"""

__version__ = "0.1.0"
