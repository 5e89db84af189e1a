"""Directory layout used by the jobs under a single storage root."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Folders:
    """Storage paths for each stage. Override individual paths with ``dataclasses.replace``."""

    landing: str
    """Incoming CSV files, in one folder per run date."""
    raw: str
    """The landed raw table."""
    quarantine: str
    """Rejected files and malformed lines from the extract stage."""
    daily_quarantine: str
    """Rejected files and malformed lines from daily runs, partitioned by run date and verdict."""
    staging: str
    """Cleaned rows staged for the upsert."""
    processed: str
    """Cleaned Parquet output of each daily run."""
    rejected: str
    """Daily batches rejected by the guarded load."""
    load_log: str
    """Audit table with one row per guarded load."""
    warehouse: str
    """The fact table."""
    removed: str
    """Rows removed from the fact table by repair jobs."""
    reports: str
    """The dated CSV reports."""
    streams: str
    """Checkpoints and tables, in one folder per streaming job."""

    @classmethod
    def under(cls, root: str) -> "Folders":
        """Return the default layout: one subfolder of ``root`` named after each field."""
        return cls(*(f"{root.rstrip('/')}/{field.name}" for field in fields(cls)))
