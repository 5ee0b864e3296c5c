"""Structured Streaming jobs that update stored tables as source files arrive.

Late data is never dropped, so no job uses a watermark. Results do not depend on arrival order or micro-batch
boundaries. Aggregation-only jobs use Spark's state store. Jobs that also join large tables process each
micro-batch against stored tables instead, because Spark applies skew join optimization only to queries
without streaming state.
"""
