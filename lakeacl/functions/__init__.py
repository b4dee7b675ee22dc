"""Column expressions shared by the operators; all built-in Spark functions, no UDFs."""

from lakeacl.functions import acl, text, urls

__all__ = ["acl", "text", "urls"]
