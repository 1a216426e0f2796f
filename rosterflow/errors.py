"""Errors that abort a job before it overwrites any output."""


class InputError(ValueError):
    """The input is missing, empty or invalid in a way that would make the output misleading."""
