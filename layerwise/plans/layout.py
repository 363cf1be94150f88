"""Output paths and step error handling shared by the full refresh jobs."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, fields

from layerwise.errors import RefreshError

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Layout:
    """The output directories of a refresh."""

    bronze: str
    silver: str
    quarantine: str
    gold: str
    summary: str

    @classmethod
    def under(cls, root: str) -> "Layout":
        """Create a layout with each output at `<root>/<field name>`."""
        return cls(*(f"{root.rstrip('/')}/{field.name}" for field in fields(cls)))


@contextmanager
def refresh_step(layer: str) -> Iterator[None]:
    """Time the step that builds a layer, and wrap any failure in a `RefreshError` for that layer."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as cause:
        raise RefreshError(layer, cause) from cause
    log.info("The %s step took %.1f s", layer, time.monotonic() - start_time)
