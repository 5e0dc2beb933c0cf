"""samovar: chat-log, rating and table-numerics analytics as Spark DataFrame jobs."""

__version__ = "0.1.0"
