"""Readers for the audit log, the archive and the inventories, each with its declared schema."""

from custodia.sources.tables import read_table, table_path
from custodia.sources.audit_log import read_audit_log, select_segments

__all__ = ["read_table", "table_path", "read_audit_log", "select_segments"]
