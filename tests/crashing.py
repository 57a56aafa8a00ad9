"""Fault injection for crashing a job at a specific step."""

from contextlib import AbstractContextManager
from unittest.mock import patch


class Crash(Exception):
    """Simulated application crash."""


def inject_crash(
    target: object, func_name: str, after: bool = False
) -> AbstractContextManager:
    """Return a context manager that makes a function raise ``Crash`` before or after running."""
    original_func = getattr(target, func_name)

    def raise_crash(*args, **kwargs):
        if after:
            original_func(*args, **kwargs)
        raise Crash(func_name)

    return patch.object(target, func_name, raise_crash)
