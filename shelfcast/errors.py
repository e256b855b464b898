"""Errors raised by checks and readers; each failure mode has its own type."""


class ShelfcastError(Exception):
    """Base class of the library's errors."""


class InputMissingError(ShelfcastError):
    """An input file or folder does not exist."""


class InputUnreadableError(ShelfcastError):
    """An input exists but cannot be read in the expected format."""


class MissingColumnsError(ShelfcastError):
    """An input or intermediate table lacks required columns."""


class ValidationError(ShelfcastError):
    """A data check failed (negative units, repeated keys, leakage, ...)."""
