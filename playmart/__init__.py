"""A Spark warehouse that loads a music service's JSON logs and song files into a star schema."""

__version__ = "0.1.0"
