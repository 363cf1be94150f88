"""Bronze, Silver and Gold refreshes of delimited files on Apache Spark."""

from layerwise.contract import Banding, Field, Kind, Score, TableContract

__all__ = ["Banding", "Field", "Kind", "Score", "TableContract"]
