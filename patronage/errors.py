"""User-facing exceptions. The CLI reports them without a stack trace."""


class PatronageError(Exception):
    """Base class for this library's exceptions."""


class InputError(PatronageError):
    """An input is missing, lacks a required column or has no usable data."""


class FitError(PatronageError):
    """A model cannot be fitted to the given customers, or the fit does not converge."""


class SettingsError(PatronageError, ValueError):
    """A setting is outside its valid range."""
