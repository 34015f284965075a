"""Batch jobs by name, for the command line."""

from __future__ import annotations

from riverbed.plans import accounts, feeds, logins, lookups, messages, metrics, shop, staff, words

_MODULES = (shop, feeds, logins, lookups, messages, metrics, staff, words, accounts)


def batch_jobs() -> dict:
    """Every public job function of the plan modules: (spark, data_dir, ...) -> DataFrame."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if (code is not None and getattr(fn, "__module__", "") == module.__name__
                    and not name.startswith("_") and list(code.co_varnames[:2]) == ["spark", "data_dir"]):
                jobs[name] = fn
    return dict(sorted(jobs.items()))
