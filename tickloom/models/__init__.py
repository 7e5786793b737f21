"""Models fitted to prices, returns and volatility."""


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""
