"""Exceptions raised when a job rejects its input."""


class EmptyInputError(ValueError):
    """A landing folder or stored layer contains no rows."""


class SchemaError(ValueError):
    """Required columns are missing, or column names are duplicated."""


class FractionError(ValueError):
    """An integer column contains a fractional value."""


class QualityGateError(ValueError):
    """A pre-write data quality check failed. `checks` contains the results of all checks."""

    def __init__(self, message: str, checks: list):
        super().__init__(message)
        self.checks = checks


class RefreshError(RuntimeError):
    """A refresh failed at `layer`. Downstream layers were not modified."""

    def __init__(self, layer: str, cause: Exception):
        super().__init__(f"The refresh stopped at the {layer} layer: {cause}")
        self.layer = layer
