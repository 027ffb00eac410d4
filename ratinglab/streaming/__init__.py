"""Structured Streaming pipelines that update tables as ratings and requests arrive.

`consumers` defines source-agnostic stream processing, `feeds` reads stored tables as streams, and
`jobs` runs each consumer on a feed until all available data has been processed.
"""
