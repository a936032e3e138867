"""Runs one job: ``python -m eventide JOB INPUT OUTPUT [name=value ...]``.

INPUT is the folder holding the feeds, OUTPUT the new folder for the results;
names and values are parameters of the job, such as ``n=10`` or ``size="2 hours"``.
"""

from __future__ import annotations

import sys
from ast import literal_eval
from inspect import signature

from eventide.plans import ads, customers, logins, marketing, payments, publishing, streams, traffic, trending, weblog
from eventide.session import build_session

MODULES = (ads, customers, logins, marketing, payments, publishing, streams, traffic, trending, weblog)


def jobs() -> dict:
    """All jobs that write their results, by name."""
    functions = [f for module in MODULES for f in vars(module).values() if getattr(f, "__module__", None) == module.__name__]
    return {f.__name__: f for f in functions if callable(f) and {"spark", "output"} <= set(signature(f).parameters)}


def value_of(text: str):
    try:
        return literal_eval(text)
    except (SyntaxError, ValueError):
        return text


def main(arguments: list[str]) -> None:
    found = jobs()
    if len(arguments) < 3 or arguments[0] not in found:
        sys.exit(f"{__doc__}\nJobs: {', '.join(sorted(found))}")
    job, source, output, *more = arguments
    params = {name: value_of(value) for name, _, value in (part.partition("=") for part in more)}
    found[job](build_session(f"eventide {job}"), source, output, **params)


if __name__ == "__main__":
    main(sys.argv[1:])
