"""Turn messy CSV and nested JSON deliveries into a validated star-schema warehouse on Spark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
