"""Relational building blocks that Spark lacks as single built-ins."""
