"""Writers for results, quarantines and audit line lists."""

from cellscope.sinks.writers import publish_together, read_published, write_csv, write_lines

__all__ = ["write_csv", "write_lines", "publish_together", "read_published"]
