"""Models trained on the trip fact table: pickup clusters, fares, completion and hourly demand."""


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit. No partial result is returned."""
