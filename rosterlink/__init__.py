"""Link an external provider's enrollment records to a school district's students using Spark."""

__version__ = "0.1.0"
